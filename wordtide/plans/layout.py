"""Table schemas and properties of a stored corpus, and full catalog writes.

    catalog      doc_id, filename, the fields, completed, n_texts, nwords, nbigrams
    vocabulary   word_id, word, freq and the match keys
    unigrams     doc_id, word_id, freq
    bigrams      doc_id, word1_id, word2_id, freq
    categories   field_name, category, n_docs, category_id
    withdrawn    filename, doc_id
    unpurged     filename, doc_id (withdrawn documents whose counts are still stored)

The store also contains supplement tables and job reports, such as rejected rows. Its properties
hold the declared `fields`, `supplements`, `token_pattern` and `vocabulary_size`. See
`wordtide.placement` for row ordering and `changes` for incremental catalog writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wordtide import placement
from wordtide.corpus import read_current_catalog
from wordtide.fields import Field, catalog_fields
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators.categories import rank_categories
from wordtide.operators.encoding import WordCodec
from wordtide.operators.supplements import join_supplement
from wordtide.operators.vocabulary import DEFAULT_SIZE
from wordtide.store import Store, Tables
from wordtide.tables import TableWriteSpec


@dataclass(frozen=True)
class Supplement:
    """Additional corpus fields from a lookup table, joined on the catalog field `key`."""

    name: str
    key: str
    fields: Sequence[Field]

    @property
    def table(self) -> str:
        """Name of the table that stores the supplement's rows."""
        return f"{self.name}_supplement"

    @property
    def flag(self) -> str:
        """Name of the catalog column that indicates whether a document has a matching row."""
        return f"has_{self.name}"


def declare_fields(store: Store, fields: Sequence[Field]) -> None:
    """Set the field descriptions used to parse catalog records."""
    store.properties["fields"] = [field.description() for field in fields]


def declared_fields(store: Store) -> list[Field]:
    """Return the field descriptions used to parse catalog records."""
    return [
        Field.from_description(entry) for entry in store.properties.get("fields", ())
    ]


def register_supplement(store: Store, supplement: Supplement) -> None:
    """Register a supplement, replacing any existing one with the same name."""
    entry = {
        "key": supplement.key,
        "fields": [field.description() for field in supplement.fields],
    }
    store.properties.setdefault("supplements", {})[supplement.name] = entry


def supplements(store: Store) -> list[Supplement]:
    """Return the corpus's supplements in join order."""
    return [
        Supplement(
            name, entry["key"], [Field.from_description(f) for f in entry["fields"]]
        )
        for name, entry in store.properties.get("supplements", {}).items()
    ]


def described_fields(store: Store) -> list[Field]:
    """Return the declared fields followed by the supplement fields."""
    supplement_fields = [
        field for supplement in supplements(store) for field in supplement.fields
    ]
    return [*declared_fields(store), *supplement_fields]


def stored_fields(store: Store) -> list[Field]:
    """Return all declared, derived and supplement fields of the stored catalog."""
    return catalog_fields(described_fields(store))


def categorical_columns(store: Store) -> list[str]:
    """Return the column names of the fields that have a category dictionary."""
    return [
        field.column
        for field in stored_fields(store)
        if field.datatype == "categorical"
    ]


def token_pattern(store: Store) -> str:
    """Return the regular expression used to tokenize the corpus's texts."""
    return store.properties.get("token_pattern", TOKEN_PATTERN)


def vocabulary_size(store: Store) -> int | None:
    """Return the maximum vocabulary size, or None if there is no limit."""
    return store.properties.get("vocabulary_size", DEFAULT_SIZE)


def registry(store: Store) -> DataFrame:
    """Return every `(filename, doc_id)` pair ever assigned, including withdrawn documents."""
    active_docs = store.read("catalog").select("filename", "doc_id")
    return (
        active_docs.unionByName(store.read("withdrawn"))
        if "withdrawn" in store
        else active_docs
    )


def word_codec(store: Store, summed: bool = True) -> WordCodec:
    """Create a codec from the corpus's vocabulary and token pattern."""
    return WordCodec(store.read("vocabulary"), token_pattern(store), summed)


def should_store_bigrams(store: Store) -> bool:
    """Return whether to store bigrams for new texts: True unless the corpus is unigram-only."""
    return "bigrams" in store or "unigrams" not in store


def read_base_records(store: Store) -> DataFrame:
    """Read the current catalog without supplement columns."""
    supplement_cols = [
        name
        for supplement in supplements(store)
        for name in (
            supplement.flag,
            *(f.column for f in catalog_fields(supplement.fields)),
        )
    ]
    return read_current_catalog(store).drop(*supplement_cols)


def with_supplements(store: Store, records: DataFrame) -> DataFrame:
    """Rejoin all supplements, so a corrected join key (e.g. author) gets matching attributes."""
    for supplement in supplements(store):
        records = join_supplement(
            records, store.read(supplement.table), supplement.key, supplement.flag
        )
    return records


def stage_catalog(
    store: Store, records: DataFrame, beside: Tables | None = None
) -> None:
    """Stage a full catalog overwrite, including supplements and category dictionaries.

    `records` has no supplement columns, as returned by `read_base_records`. The tables in `beside`
    are written at the same time.
    """

    def build_catalog_spec() -> TableWriteSpec:
        return placement.bucket_full_catalog(
            store, with_supplements(store, records), records.count()
        )

    catalog = store.stage({"catalog": build_catalog_spec, **(beside or {})})["catalog"]
    store.forget("arrivals", "categories")
    if category_cols := categorical_columns(store):
        store.stage({"categories": rank_categories(catalog, category_cols)})
