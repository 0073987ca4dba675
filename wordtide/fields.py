"""Field definitions: the metadata schema of a catalog and the role of each field."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote

from wordtide.errors import FieldError
from wordtide.functions import text
from wordtide.functions.dates import TIME_AXES, compile_date_format
from wordtide.functions.free_dates import DATE_ORDERS

log = logging.getLogger(__name__)

DATATYPES = ("categorical", "time", "searchstring", "etc")

# Maps each storage type to its Spark type and the regex a string must match to be cast to it.
STORAGE_TYPES = {
    "character": ("string", None),
    "text": ("string", None),
    "integer": ("bigint", text.INTEGER),
    "decimal": ("decimal(9,4)", text.DECIMAL),
    "float": ("double", text.FLOAT),
}

# Built-in catalog and result columns, and keys with a special meaning in requests.
RESERVED_NAMES = frozenset(
    "filename doc_id line_no record completed n_texts n_rows n_versions nwords nbigrams "
    "distinct_words distinct_bigrams max_word_id top_word_id series_no rank_no draw_no search hits "
    "score word_count text_count total_words total_texts "
    "word hasword unigram bigram bigram1 bigram2 word1 word2 words1 words2 topic".split()
)

# In requests, appending this suffix to a categorical field's name selects its values' ranks.
ID_SUFFIX = "__id"

# Field descriptions fit in one small file. Exceeding this limit indicates bad input, such as data
# values used as JSON keys.
MAX_FIELDS = 1_000_000


@dataclass(frozen=True)
class Field:
    """A catalog field, stored in tables as `column`. Any `name` except `filename` is allowed.

    `datatype` is the field's role: `categorical` and `time` fields are public, `searchstring` is
    the label shown in search results, and `etc` is only stored. If `is_unique` is false, the field
    holds a list. A time field with `derived` (resolution, aggregate) pairs is replaced by one
    integer field per pair. `shape` is a validation regex for values, used when the storage type's
    default is too lenient. `date_formats` lists additional accepted date formats, and `free_form`
    enables parsing of undeclared ones; see `wordtide.functions.dates.parse_date`.
    """

    name: str
    datatype: str = "categorical"
    storage_type: str = "character"
    is_unique: bool = True
    derived: tuple[tuple[str, str | None], ...] = ()
    shape: str | None = None
    date_formats: tuple[str, ...] = ()
    free_form: str | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.name, str) or self.name == "filename":
            raise FieldError(f"{self.name!r} cannot name a field")
        if self.datatype not in DATATYPES:
            raise FieldError(
                f"field '{self.name}' has the unknown datatype {self.datatype!r}"
            )
        if not self.is_date and self.stored_as not in STORAGE_TYPES:
            raise FieldError(
                f"field '{self.name}' has the unknown type {self.storage_type!r}"
            )
        if not isinstance(self.is_unique, bool):
            raise FieldError(f"'unique' must be true or false for field '{self.name}'")
        if self.free_form not in (None, *DATE_ORDERS):
            raise FieldError(
                f"'free_form' must be one of {DATE_ORDERS} for field '{self.name}'"
            )
        for date_format in self.date_formats:
            compile_date_format(date_format)

    @property
    def column(self) -> str:
        """The name of the field's column."""
        return column_name(self.name)

    @property
    def stored_as(self) -> str:
        """The effective storage type. Categorical fields are always stored as strings."""
        return "character" if self.datatype == "categorical" else self.storage_type

    @property
    def is_public(self) -> bool:
        """Whether the field is exposed in search forms."""
        return self.datatype in ("categorical", "time")

    @property
    def is_date(self) -> bool:
        """Whether the field is replaced by its `time_axes`."""
        return self.datatype == "time" and bool(self.derived)

    def time_axes(self) -> dict[str, tuple[str, str | None]]:
        """Map derived names like `pub_date_week_year` to supported (resolution, aggregate) pairs."""
        pairs = [pair for pair in self.derived if self.is_date and pair in TIME_AXES]
        return {"_".join(filter(None, (self.name, *pair))): pair for pair in pairs}

    @classmethod
    def from_description(cls, entry: Mapping[str, Any]) -> Field:
        """Build a field from a `{"field", "datatype", "type", "unique", "derived"}` mapping."""
        try:
            specs = filter(None, entry.get("derived") or ())
            derived = tuple(
                (spec["resolution"], spec.get("aggregate")) for spec in specs
            )
            for pair in set(derived) - set(TIME_AXES):
                log.warning(
                    "field '%s': skipping the unknown derivation %s",
                    entry["field"],
                    pair,
                )
            return cls(
                entry["field"],
                entry["datatype"],
                entry.get("type", "character"),
                entry.get("unique", True),
                derived,
                entry.get("shape"),
                tuple(entry.get("formats") or ()),
                entry.get("free_form"),
            )
        except (AttributeError, KeyError, TypeError) as error:
            raise FieldError(f"unreadable field description: {entry!r}") from error

    def description(self) -> dict[str, Any]:
        """Serialize the field to a dict; the inverse of `from_description`."""
        entry: dict[str, Any] = {
            "field": self.name,
            "datatype": self.datatype,
            "type": self.storage_type,
            "unique": self.is_unique,
        }
        if self.derived:
            entry["derived"] = [
                {"resolution": r, "aggregate": a} for r, a in self.derived
            ]
        if self.shape:
            entry["shape"] = self.shape
        if self.date_formats:
            entry["formats"] = list(self.date_formats)
        if self.free_form:
            entry["free_form"] = self.free_form
        return entry


def column_name(name: str) -> str:
    """Return a column name that needs no quoting and is unique among field and built-in columns.

    Most names are unchanged. The rest are minimally percent-encoded: `dc.title` becomes
    `dc%2Etitle`, `topic` becomes `%74opic` and, as Spark ignores case, `Genre` becomes `%47enre`.
    """

    def is_safe(index: int, character: str) -> bool:
        if index == 0 and (character in "_*$" or name in RESERVED_NAMES):
            return False
        if index == len(name) - 1 and name.endswith(ID_SUFFIX):
            return False
        upper = character.upper()
        return character not in "%.`" and (len(upper) > 1 or upper.lower() == character)

    parts = (
        c if is_safe(i, c) else f"%{c.encode().hex('%').upper()}"
        for i, c in enumerate(name)
    )
    return "".join(parts) or "%"


def key_column(name: str) -> str:
    """Return a supplement's join key column: a document identifier or a field's column."""
    return name if name in ("filename", "doc_id") else column_name(name)


def field_name(column: str) -> str:
    """Decode a name produced by `column_name`. Other column names are returned unchanged."""
    name = "" if column == "%" else unquote(column)
    return name if column_name(name) == column else column


def find_column(name: str, columns: Collection[str]) -> str:
    """Resolve `name` to a field's value or ID column, falling back to `name` itself."""
    if column_name(name) in columns:
        return column_name(name)
    base_column = column_name(name.removesuffix(ID_SUFFIX))
    return (
        f"{base_column}{ID_SUFFIX}"
        if name.endswith(ID_SUFFIX) and base_column in columns
        else name
    )


def catalog_fields(declared: Iterable[Field]) -> list[Field]:
    """Return the prepared catalog's fields, expanding each declared date into its time axes."""
    fields: list[Field] = []
    for field in declared:
        if field.is_date:
            fields += [Field(name, "time", "integer") for name in field.time_axes()]
        else:
            fields.append(field)
    duplicates = [name for name, n in Counter(f.name for f in fields).items() if n > 1]
    if duplicates:
        raise FieldError(f"fields are declared more than once: {', '.join(duplicates)}")
    return fields


def merge_field_schemas(schemas: Iterable[Sequence[Field]]) -> list[Field]:
    """Merge the schemas of several catalogs into one that fits all of their records.

    A field keeps its first declared role. It becomes a list if it is one in any schema, and text
    if its types conflict. A date field gets the union of its time axes across catalogs.
    """
    declared = [field for fields in schemas for field in fields]
    merged: dict[str, Field] = {}
    for field in (expanded for f in declared for expanded in catalog_fields([f])):
        existing = merged.setdefault(field.name, field)
        if STORAGE_TYPES[existing.stored_as][0] != STORAGE_TYPES[field.stored_as][0]:
            role = "categorical" if existing.datatype == "time" else existing.datatype
            existing = replace(existing, datatype=role, storage_type="text", shape=None)
        merged[field.name] = replace(
            existing, is_unique=existing.is_unique and field.is_unique
        )

    date_fields: dict[str, Field] = {}
    for field in (f for f in declared if f.is_date and f.name not in merged):
        existing, axes = date_fields.get(field.name, field), field.time_axes()
        unchanged_axes = [
            axes[f.name] for f in catalog_fields([field]) if merged[f.name] == f
        ]
        derived = (
            *(existing.derived if field.name in date_fields else ()),
            *unchanged_axes,
        )
        formats = (*existing.date_formats, *field.date_formats)
        date_fields[field.name] = replace(
            existing,
            derived=tuple(dict.fromkeys(derived)),
            date_formats=tuple(dict.fromkeys(formats)),
            free_form=existing.free_form or field.free_form,
        )
    date_field_by_axis = {
        name: f for f in date_fields.values() for name in f.time_axes()
    }
    return list(
        dict.fromkeys(
            date_field_by_axis.get(name, field) for name, field in merged.items()
        )
    )


def parse_fields(content: str) -> list[Field]:
    """Parse and validate a JSON array of field descriptions."""
    try:
        entries = json.loads(content)
    except ValueError as error:
        raise FieldError(
            f"the field descriptions are not valid JSON: {error}"
        ) from error
    if not isinstance(entries, list):
        raise FieldError("the field descriptions must be one JSON array")
    fields = [Field.from_description(entry) for entry in entries]
    catalog_fields(fields)
    return fields


def format_fields(fields: Sequence[Field]) -> str:
    """Serialize fields to a JSON array; the inverse of `parse_fields`."""
    return json.dumps(
        [field.description() for field in fields], ensure_ascii=False, indent=2
    )
