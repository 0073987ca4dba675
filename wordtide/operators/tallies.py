"""Compute occurrence and document counts for multiple selections at once.

Counts are pre-aggregated to one row per document before being shuffled for the catalog join.
When results are split by word or topic, the selected documents are instead joined to the counts
as a lookup table. Selections that read the same table share one scan. If the limits select few
documents from a large raw input, only those documents are processed. For a stored corpus, reads
of word, pair or topic word tables are pruned to the selected documents' id ranges.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.corpus import Corpus
from wordtide.errors import RequestError
from wordtide.fields import ID_SUFFIX
from wordtide.functions.collation import Collation
from wordtide.functions.logic import all_of, any_of
from wordtide.operators.categories import with_category_ids
from wordtide.operators.columns import get_array_columns
from wordtide.operators.distribution import (
    estimate_size_bytes,
    align_to_buckets,
    union_all,
)
from wordtide.operators.limits import validate_patterns, build_limit_predicate
from wordtide.operators.lookup import Lookup
from wordtide.operators.matching import TermMatcher
from wordtide.request import (
    TOPIC,
    WORD_GROUPS,
    CountRequest,
    FieldLimit,
    Selection,
    Term,
)
from wordtide.session import materialize


@dataclass(frozen=True)
class NgramFilter:
    """Filter for the n-grams to count in a document. Matches all words by default."""

    terms: tuple[Term, ...] = ()
    topic: FieldLimit | None = None

    @classmethod
    def counted_by(cls, selection: Selection) -> NgramFilter:
        """Build a filter from a selection's terms and topic, ignoring document-level filters."""
        return cls(selection.terms, selection.topic)


ALL_WORDS = NgramFilter()

# Below this size, processing the full raw input is faster than looking up the selected documents.
NARROWED_FROM_BYTES = 256 * 2**20


class DocumentHits:
    """The catalog joined with per-document hit counts for a set of selections.

    `rows` has one row per document and combination of `groups`. A document counts fully towards
    each distinct value of a multi-valued group. With `keep_unlisted`, a document with no values
    counts towards the null group. If `counts_texts` is false, a document's hits may span multiple
    rows, which can avoid a shuffle.
    """

    def __init__(
        self,
        corpus: Corpus,
        selections: Sequence[Selection],
        collation: Collation,
        groups: Sequence[str] = (),
        keep_unlisted: bool = False,
        counts_texts: bool = True,
    ) -> None:
        self._corpus, self._collation = corpus, collation
        self._splits = [
            group for group in groups if group in WORD_GROUPS or group == TOPIC
        ]
        counted = dict.fromkeys(
            NgramFilter.counted_by(selection) for selection in selections
        )
        required = dict.fromkeys(
            NgramFilter((t,)) for s in selections for t in s.required
        )
        self._counted = {f: f"_hits_{index}" for index, f in enumerate(counted)}
        self._required = {f: f"_holds_{index}" for index, f in enumerate(required)}

        grouped_fields = [group for group in groups if group not in self._splits]
        limits = [
            limit
            for selection in selections
            for limit in selection.limits.field_limits()
        ]
        validate_patterns(corpus.catalog.sparkSession, limits)
        fields = {*grouped_fields, *(limit.field for limit in limits)}
        catalog = get_catalog_with_fields(corpus, fields)
        if self._splits:
            documents = self._selected(
                catalog.select(*sorted({corpus.key, *fields})), selections
            )
            if corpus.words_of and all(
                s.limits.parts or s.required for s in selections
            ):
                self._corpus = replace(
                    corpus, **corpus.words_of(documents, self._read_whole())
                )
            df = self._split_documents(documents, counts_texts)
        else:
            df = self._whole_documents(catalog, selections)

        self._lists = [
            name for name in grouped_fields if name in get_array_columns(catalog)
        ]
        for name in self._lists:
            # Keep the field as a single-element array so its limits apply to this row's value.
            values = F.transform(
                F.array_distinct(F.array_compact(name)), lambda v: F.array(v)
            )
            df = df.withColumn(
                name, (F.explode_outer if keep_unlisted else F.explode)(values)
            )
        self.rows = df

    def group(self, name: str) -> Column:
        """Return the column expression for one of the `groups`."""
        return F.col(name)[0].alias(name) if name in self._lists else F.col(name)

    def includes(self, selection: Selection) -> Column:
        """Return a predicate for rows that belong to the selection."""
        is_selected = self._chooses_document(selection, self.rows.schema)
        ngram_filter = NgramFilter.counted_by(selection)
        if ngram_filter == ALL_WORDS and not self._splits:
            return is_selected
        return is_selected & F.isnotnull(self._counted[ngram_filter])

    def hits(self, selection: Selection) -> Column:
        """Return the selection's occurrence count for each row, defaulting to 0."""
        return F.coalesce(self._counted[NgramFilter.counted_by(selection)], F.lit(0))

    def _chooses_document(self, selection: Selection, schema: StructType) -> Column:
        term_checks = [
            F.isnotnull(self._required[NgramFilter((t,))]) for t in selection.required
        ]
        return all_of([build_limit_predicate(selection.limits, schema), *term_checks])

    def _read_whole(self) -> set[str]:
        """Return the count tables read without a term filter, where sorting by word cannot help."""
        filters_without_terms = [f for f in self._counted if not f.terms]
        return {
            _choose_source_table(self._corpus, f, self._splits)
            for f in filters_without_terms
        }

    def _whole_documents(
        self, catalog: DataFrame, selections: Sequence[Selection]
    ) -> DataFrame:
        if ALL_WORDS in self._counted and "nwords" in catalog.columns:
            self._counted[ALL_WORDS] = "nwords"
        filter_columns = (*self._counted.items(), *self._required.items())
        columns = {name: f for f, name in filter_columns if name != "nwords"}
        return self._with_sums(catalog, selections, columns)

    def _selected(
        self, catalog: DataFrame, selections: Sequence[Selection]
    ) -> DataFrame:
        """Materialize the documents matching any selection, so sizing and joining them is cheap."""
        columns = {name: f for f, name in self._required.items()}
        documents = self._with_sums(catalog, selections, columns)
        is_selected = any_of(
            self._chooses_document(s, catalog.schema) for s in selections
        )
        return materialize(documents.filter(is_selected), "selected-documents")

    def _split_documents(self, documents: DataFrame, counts_texts: bool) -> DataFrame:
        """Join hits to documents: filter before shuffling if broadcast, else aggregate first."""
        key = self._corpus.key
        lookup = Lookup.of(documents)
        columns = {name: f for f, name in self._counted.items()}
        hits = _scan(self._corpus, columns, self._splits, self._collation)
        if not lookup.is_small:
            return lookup.join(_sum_hits(hits, columns), key, keys_like=hits)
        if counts_texts:
            hits = _sum_hits(lookup.join(hits, key, "left_semi"), columns)
        return lookup.join(hits, key)

    def _with_sums(
        self,
        catalog: DataFrame,
        selections: Sequence[Selection],
        columns: Mapping[str, NgramFilter],
    ) -> DataFrame:
        if not columns:
            return catalog
        key = self._corpus.key
        hits = _scan(self._corpus, columns, [], self._collation)
        can_prefilter = self._corpus.vocabulary is None and all(
            s.limits.parts for s in selections
        )
        if can_prefilter and estimate_size_bytes(hits) >= NARROWED_FROM_BYTES:
            predicate = any_of(
                build_limit_predicate(s.limits, catalog.schema) for s in selections
            )
            lookup = Lookup.of(
                materialize(catalog.filter(predicate).select(key), "chosen-documents")
            )
            # Spark applies this semi join on the document key before tokenizing the text.
            hits = lookup.join(hits, key, "left_semi") if lookup.is_small else hits
        sums = align_to_buckets(_sum_hits(hits, columns), key, self._corpus.n_buckets)
        return catalog.join(sums, key, "left")


def aggregate_groups(
    corpus: Corpus,
    request: CountRequest,
    names: Mapping[Selection, str],
    groups: Sequence[str],
) -> DataFrame:
    """Compute `<name>_words` and `<name>_texts` for each group that matches any selection.

    `<name>_words` is null if that selection has no documents in the group. `<name>_texts` is null
    if the request does not need document counts.
    """
    doc_hits = DocumentHits(
        corpus,
        list(names),
        request.collation,
        groups,
        request.keep_unlisted,
        request.counts_texts,
    )
    predicates = {selection: doc_hits.includes(selection) for selection in names}
    hits = [
        F.when(predicates[s], doc_hits.hits(s)).alias(name) for s, name in names.items()
    ]
    df = doc_hits.rows.filter(any_of(predicates.values())).select(
        *map(doc_hits.group, groups), *hits
    )
    aggs = []
    for name in names.values():
        doc_count = (
            F.count(name) if request.counts_texts else F.lit(None).cast("bigint")
        )
        aggs += [F.sum(name).alias(f"{name}_words"), doc_count.alias(f"{name}_texts")]
    return df.groupBy(*groups).agg(*aggs)


def with_lengths(corpus: Corpus) -> Corpus:
    """Return the corpus with `nwords` in its catalog, computing it if not already stored."""
    doc_hits = DocumentHits(corpus, [Selection()], Collation.EXACT)
    fields = [name for name in corpus.catalog.columns if name != "nwords"]
    length = doc_hits.hits(Selection()).alias("nwords")
    return replace(corpus, catalog=doc_hits.rows.select(*fields, length))


def get_catalog_with_fields(corpus: Corpus, fields: set[str]) -> DataFrame:
    """Return the catalog with any requested `<field>__id` columns. Raise on unknown fields."""
    catalog = corpus.catalog
    for name in sorted(fields.difference(catalog.columns)):
        field = name.removesuffix(ID_SUFFIX)
        if field not in catalog.columns or corpus.categories is None:
            raise RequestError(f"unknown field '{name}'")
        catalog = with_category_ids(catalog, corpus.categories, field, corpus.key)
    return catalog


def _scan(
    corpus: Corpus,
    columns: Mapping[str, NgramFilter],
    splits: Sequence[str],
    collation: Collation,
) -> DataFrame:
    """Scan counts matching any filter, returning key, splits and `freq` in each matching column."""
    word_positions = {WORD_GROUPS[split] for split in splits if split != TOPIC}
    keys = [s if s == TOPIC else F.col(f"key{WORD_GROUPS[s]}").alias(s) for s in splits]
    sources = {name: _source(corpus, f, splits) for name, f in columns.items()}
    scans = []
    for table in {id(table): table for table in sources.values()}.values():
        table_filters = {
            name: f for name, f in columns.items() if sources[name] is table
        }
        terms = [term for f in table_filters.values() for term in f.terms]
        matcher = TermMatcher(
            table, corpus.vocabulary, collation, terms, word_positions
        )
        predicates = {}
        for name, f in table_filters.items():
            predicates[name] = matcher.matches(f.terms, _required_gram_size(f, splits))
            if f.topic:
                predicates[name] &= build_limit_predicate(f.topic, table.schema)
        hits = [
            F.when(predicates[name], F.col("freq")).alias(name)
            for name in table_filters
        ]
        scans.append(
            matcher.table.filter(any_of(predicates.values())).select(
                corpus.key, *keys, *hits
            )
        )
    return union_all(scans)


def _sum_hits(hits: DataFrame, columns: Collection[str]) -> DataFrame:
    keys = [name for name in hits.columns if name not in columns]
    return hits.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns])


def _required_gram_size(ngram_filter: NgramFilter, splits: Sequence[str]) -> int:
    sizes = [1 if split == "unigram" else 2 for split in splits if split != TOPIC]
    return max([0, *sizes, *map(len, ngram_filter.terms)])


def _choose_source_table(
    corpus: Corpus, ngram_filter: NgramFilter, splits: Sequence[str]
) -> str:
    """Return the name of the smallest table with the granularity the filter and splits need."""
    size = _required_gram_size(ngram_filter, splits)
    if ngram_filter.topic is None and TOPIC not in splits:
        return "bigrams" if size == 2 else "unigrams"
    if size == 2:
        raise RequestError("topics are assigned to single words, not to word pairs")
    return "topic_words" if size == 1 or corpus.topics is None else "topics"


def _source(
    corpus: Corpus, ngram_filter: NgramFilter, splits: Sequence[str]
) -> DataFrame:
    name = _choose_source_table(corpus, ngram_filter, splits)
    table = getattr(corpus, name)
    if table is None:
        raise RequestError(f"the corpus has no table of {name.replace('_', ' ')}")
    return table
