"""Parsing and validation of count requests: measures, filters, comparison sets and groups.

Filters (`limits`) are given as a mapping whose entries are combined with AND:

    {"genre": ["news", "editorial"]}        the field equals any listed value, ignoring case
    {"year": {"$gte": 1860, "$lt": 1900}}   also $eq, $ne, $gt, $lte and $grep
    {"$or": [{...}, {...}]}                 also $and, nested to any depth
    {"word": ["war", "peace"]}              count only these unigrams, or these bigrams
    {"word1": "public"}                     count only bigrams with this first word; also word2
    {"hasword": ["harbor", "the railway"]}  only documents that contain all of these terms
    {"topic": [2, 3]}                       only words assigned to these topics

A scalar is treated as a single-element list, and an empty list applies no filter. A filter or
group prefixed with `*` applies to the search set only. If a corpus field has the same name as a
reserved key, such as `topic`, the field takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

from wordtide.errors import RequestError
from wordtide.fields import find_column
from wordtide.functions.collation import Collation
from wordtide.functions.measures import TEXT_COUNT, TOTAL_TEXTS, Measure, find_measure

OPERATORS = ("$eq", "$ne", "$gt", "$gte", "$lt", "$lte", "$grep")
TOPIC = "topic"

# Word-level grouping keys, mapped to the word's position in its n-gram.
WORD_GROUPS = {"unigram": 1, "bigram1": 1, "bigram2": 2}

# Accepted JSON `method` values for count, document and field-listing requests.
COUNT_METHODS = (
    "data",
    "json",
    "return_json",
    "tsv",
    "return_tsv",
    "DataFrame",
    "return_pickle",
)
DOCUMENT_METHODS = ("search_results", "return_books")
FIELDS_METHOD = "returnPossibleFields"

_TERM_KEYS = ("word", "unigram", "bigram")
_POSITION_KEY = re.compile(r"(?:words?|bigram)([12])")

Value = str | int | float

# A unigram or bigram. None is a wildcard that matches any word.
Term = tuple[str | None, ...]


@dataclass(frozen=True)
class FieldLimit:
    """A filter of (operator, values) predicates, all of which one value of `field` must satisfy."""

    field: str
    tests: tuple[tuple[str, tuple[Value, ...]], ...]


@dataclass(frozen=True)
class Limits:
    """Metadata filters combined with AND, or with OR if `needs_all` is false."""

    parts: tuple[FieldLimit | Limits, ...] = ()
    needs_all: bool = True

    def field_limits(self) -> Iterator[FieldLimit]:
        """Recursively yield the single-field filters."""
        for part in self.parts:
            yield from part.field_limits() if isinstance(part, Limits) else [part]


@dataclass(frozen=True)
class Selection:
    """The criteria that select a set of word occurrences.

    An occurrence must match one of `terms` (if any) and the `topic` filter (if any), and appear
    in a document that satisfies `limits` and contains every term in `required`.
    """

    limits: Limits = Limits()
    terms: tuple[Term, ...] = ()
    required: tuple[Term, ...] = ()
    topic: FieldLimit | None = None

    @classmethod
    def from_limits(cls, limits: object, columns: Collection[str] = ()) -> Selection:
        """Parse and validate filters for a catalog with these `columns`, ignoring `*` prefixes."""
        metadata_filters = []
        required_terms = []
        topic_predicates = []
        terms: list[Term] = []
        words_by_position: dict[int, list[str]] = {1: [], 2: []}
        for starred_key, value in _resolve_limit_columns(limits, columns).items():
            key = starred_key.removeprefix("*")
            if key in _TERM_KEYS:
                terms += _parse_terms(value, longest=2)
            elif position_match := _POSITION_KEY.fullmatch(key):
                words_by_position[int(position_match[1])] += [
                    word for (word,) in _parse_terms(value, longest=1)
                ]
            elif key == "hasword":
                required_terms += _parse_terms(value, longest=2)
            elif key == TOPIC:
                topic_predicates += _parse_field_limit(key, value).tests
            else:
                metadata_filters.append(_parse_metadata_limit(key, value))
        if len({len(term) for term in terms}) > 1:
            raise RequestError("one search cannot mix single words and phrases")
        if any(words_by_position.values()):
            if terms:
                raise RequestError("search either for whole terms or by word position")
            terms = list(
                product(words_by_position[1] or [None], words_by_position[2] or [None])
            )
        topic_filter = (
            FieldLimit(TOPIC, tuple(topic_predicates)) if topic_predicates else None
        )
        return cls(
            Limits(tuple(metadata_filters)),
            tuple(terms),
            tuple(required_terms),
            topic_filter,
        )

    @property
    def gram_size(self) -> int:
        """The number of words in each term, or 0 if there are no search terms."""
        return len(self.terms[0]) if self.terms else 0


class Series(NamedTuple):
    """A chart series: a search set, plus a comparison set if any measure requires one."""

    search: Selection
    comparison: Selection | None


@dataclass(frozen=True)
class CountRequest:
    """A validated count request with field names resolved to column names.

    `shared_groups` apply to both the search and comparison sets. `headings` holds the names of
    all groups as spelled in the request.
    """

    series: tuple[Series, ...]
    groups: tuple[str, ...]
    headings: tuple[str, ...]
    shared_groups: tuple[str, ...]
    measures: tuple[Measure, ...]
    collation: Collation
    numbers_series: bool
    keep_unlisted: bool

    @classmethod
    def create(
        cls,
        *,
        groups: object,
        measures: object,
        limits: object = None,
        compare_limits: object = None,
        collation: object = Collation.INSENSITIVE,
        keep_unlisted: bool = False,
        columns: Collection[str] = (),
    ) -> CountRequest:
        """Build a validated request for a catalog with these `columns`; see `wordtide.count`."""
        requested_groups = _parse_names(groups, "groups")
        resolved_groups = [
            _resolve_starred_column(group, columns) for group in requested_groups
        ]
        group_cols = tuple(group.removeprefix("*") for group in resolved_groups)
        if len(set(group_cols)) < len(group_cols):
            raise RequestError("a group is named twice")
        parsed_measures = parse_measures(measures)
        needs_comparison = any(measure.needs_comparison for measure in parsed_measures)
        series = tuple(
            Series(
                Selection.from_limits(series_limits, columns),
                (
                    _parse_comparison(series_limits, compare_limits, columns)
                    if needs_comparison
                    else None
                ),
            )
            for series_limits in _as_list({} if limits is None else limits)
        )
        if not series:
            raise RequestError("the list of search limits is empty")
        has_bigrams = any(
            selection and selection.gram_size == 2
            for pair in series
            for selection in pair
        )
        if "unigram" in group_cols and (
            has_bigrams or "bigram1" in group_cols or "bigram2" in group_cols
        ):
            raise RequestError(
                "word pairs are grouped by bigram1 and bigram2, not by unigram"
            )
        return cls(
            series,
            group_cols,
            tuple(
                name[group.startswith("*") :]
                for name, group in zip(requested_groups, resolved_groups)
            ),
            tuple(group for group in resolved_groups if not group.startswith("*")),
            parsed_measures,
            parse_collation(collation),
            numbers_series=isinstance(limits, (list, tuple)),
            keep_unlisted=keep_unlisted,
        )

    @classmethod
    def from_json(cls, request: object, columns: Collection[str] = ()) -> CountRequest:
        """Build a validated request from a chart client's decoded JSON payload."""
        request = _require_mapping(request)
        if request.get("method", "data") not in COUNT_METHODS:
            raise RequestError(
                f"the method {request['method']!r} does not ask for counts"
            )
        return cls.create(
            groups=request.get("groups"),
            measures=request.get("counttype"),
            limits=request.get("search_limits"),
            compare_limits=request.get("compare_limits"),
            collation=request.get("words_collation"),
            columns=columns,
        )

    @property
    def has_starred_group(self) -> bool:
        """Whether the search set is grouped at a finer grain than the comparison set."""
        return self.groups != self.shared_groups

    @property
    def counts_texts(self) -> bool:
        """Whether any measure requires document counts, which cost more than word count sums."""
        return any(
            {TEXT_COUNT, TOTAL_TEXTS} & set(measure.inputs) for measure in self.measures
        )


def parse_collation(name: object) -> Collation:
    """Parse a collation name, defaulting to insensitive matching if `name` is None."""
    try:
        return Collation.INSENSITIVE if name is None else Collation(name)
    except ValueError:
        raise RequestError(f"unknown collation {name!r}") from None


def parse_measures(names: object) -> tuple[Measure, ...]:
    """Resolve names to measures and deduplicate them, preserving order."""
    measures_by_name = {
        name: find_measure(name) for name in _parse_names(names, "measures")
    }
    if not measures_by_name:
        raise RequestError("the request names no measures")
    for name, measure in measures_by_name.items():
        if measure is None:
            raise RequestError(f"unknown measure '{name}'")
    return tuple(dict.fromkeys(measures_by_name.values()))


def _resolve_starred_column(key: str, columns: Collection[str]) -> str:
    """Resolve a filter or group key to its column, keeping a `*` that is not part of the name."""
    column = find_column(key, columns)
    return f"*{find_column(key[1:], columns)}" if column.startswith("*") else column


def _resolve_limit_columns(limits: object, columns: Collection[str]) -> dict[str, Any]:
    """Recursively resolve filter keys to column names."""
    resolved = {
        _resolve_starred_column(key, columns): value
        for key, value in _require_mapping(limits).items()
    }
    for key, value in resolved.items():
        if key.removeprefix("*").lower() in ("$and", "$or"):
            resolved[key] = [
                _resolve_limit_columns(branch, columns) for branch in _as_list(value)
            ]
    return resolved


def _parse_comparison(
    limits: Mapping[str, Any], compare_limits: object, columns: Collection[str]
) -> Selection:
    """The explicit limits; else the search without its starred limits; else without its words."""
    if compare_limits is not None:
        return Selection.from_limits(compare_limits, columns)
    limits = _resolve_limit_columns(limits, columns)
    excluded_keys = [key for key in limits if key.startswith("*")] or [
        key for key in limits if key in _TERM_KEYS or _POSITION_KEY.fullmatch(key)
    ]
    return Selection.from_limits(
        {key: limits[key] for key in limits if key not in excluded_keys}
    )


def _parse_metadata_limit(key: str, value: object) -> FieldLimit | Limits:
    if key.lower() in ("$and", "$or"):
        branches = tuple(
            Limits(
                tuple(
                    _parse_metadata_limit(*entry)
                    for entry in _require_mapping(branch).items()
                )
            )
            for branch in _as_list(value)
        )
        return Limits(branches, needs_all=key.lower() == "$and" or not branches)
    if key in (*_TERM_KEYS, "hasword", TOPIC) or _POSITION_KEY.fullmatch(key):
        raise RequestError(f"'{key}' cannot stand inside $or or $and")
    return _parse_field_limit(key, value)


def _parse_field_limit(field: str, value: object) -> FieldLimit:
    predicates = []
    for operator, operands in (
        value if isinstance(value, Mapping) else {"$eq": value}
    ).items():
        if operator not in OPERATORS:
            raise RequestError(f"unknown operator '{operator}' on '{field}'")
        values = tuple(_parse_operand(field, operand) for operand in _as_list(operands))
        if values:
            predicates.append((operator, values))
    return FieldLimit(field, tuple(predicates))


def _parse_operand(field: str, operand: object) -> Value:
    if isinstance(operand, bool):
        return str(operand).lower()
    if isinstance(operand, str) or (
        isinstance(operand, (int, float)) and abs(operand) < 2**63
    ):
        return operand
    raise RequestError(f"'{field}' cannot be compared with {operand!r}")


def _parse_terms(value: object, longest: int) -> list[Term]:
    terms = []
    for term in _parse_names(value, "search terms"):
        words = tuple(term.split())
        if not words:
            raise RequestError("a search term is blank")
        if len(words) > longest:
            raise RequestError(
                f"'{term}' is too long: at most {longest} word(s) can be searched"
            )
        terms.append(words)
    return terms


def _parse_names(value: object, label: str) -> list[str]:
    if value is None:
        raise RequestError(f"the request names no {label}")
    names = _as_list(value)
    if not all(isinstance(name, str) for name in names):
        raise RequestError(f"{label} must be strings")
    return names


def _require_mapping(value: object) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise RequestError(f"expected an object, not {value!r}")
    return value


def _as_list(value: object) -> list:
    return list(value) if isinstance(value, (list, tuple)) else [value]
