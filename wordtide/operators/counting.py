"""Execute count requests: grouped word and document counts for search and comparison sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.functions.collation import Collation
from wordtide.functions.logic import any_of
from wordtide.functions.measures import BASE_COUNTS, Measure, smooth_zero_count
from wordtide.operators.columns import get_array_columns
from wordtide.operators.distribution import union_all, with_totals
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.operators.matching import MAX_LISTED_SPELLINGS, expand_terms
from wordtide.operators.ngrams import sum_frequencies
from wordtide.operators.tallies import get_catalog_with_fields, aggregate_groups
from wordtide.request import TOPIC, WORD_GROUPS, CountRequest, Selection
from wordtide.session import materialize

LimitMapping = Mapping[str, Any]
SelectionAliases = Mapping[Selection, str]

_UNITS = ("words", "texts")


def count(
    corpus: Corpus | Sequence[Corpus],
    *,
    groups: str | Sequence[str] | None = None,
    measures: str | Sequence[str] | None = None,
    limits: LimitMapping | Sequence[LimitMapping] | None = None,
    compare_limits: LimitMapping | None = None,
    collation: Collation | str = Collation.INSENSITIVE,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Count words and documents by group, returning the group columns followed by the measures.

    Args:
        corpus: One corpus, or several whose counts are summed before any rate is derived.
        groups: Catalog fields, `unigram`, `bigram1`, `bigram2` or `topic`. Required; an empty
            list gives one row of totals. `*field` groups the search set only, so that each row
            is compared with its whole parent group.
        measures: Names from `wordtide.functions.measures`. Required.
        limits: Filters defining the search set, as described in `wordtide.request`. A list gives
            one series per entry, numbered in a leading `series_no` column.
        compare_limits: Filters defining the comparison set. Defaults to the search set without
            its starred limits or, if there are none, without its search terms.
        collation: How terms are matched and how words are grouped.
        keep_unlisted: Whether documents with no value in a multi-valued group form a null group.
            By default they are excluded.

    Raises:
        RequestError: If the request is incomplete or invalid for the corpus.
    """
    request = CountRequest.create(
        groups=groups,
        measures=measures,
        limits=limits,
        compare_limits=compare_limits,
        collation=collation,
        keep_unlisted=keep_unlisted,
        columns={
            column for c in _as_corpus_list(corpus) for column in c.catalog.columns
        },
    )
    return answer(corpus, request)


def count_named_series(
    corpus: Corpus,
    label_col: str,
    series: Mapping[str, LimitMapping],
    **count_kwargs: Any,
) -> DataFrame:
    """Run `count` for several named sets of limits, with each name in a leading `label_col`."""
    result_df = count(corpus, limits=list(series.values()), **count_kwargs)
    series_name = F.element_at(F.lit(list(series)), F.col("series_no"))
    return result_df.withColumn("series_no", series_name).toDF(
        label_col, *result_df.columns[1:]
    )


def count_terms_by_collation(
    corpus: Corpus,
    terms: Sequence[str],
    groups: Sequence[str],
    collations: Sequence[Collation],
) -> DataFrame:
    """Count each term separately under each collation, in one scan.

    Returns `term`, `words_collation`, the single-valued `groups`, `word_count`, `text_count` and
    `n_spellings`, the number of distinct words that matched.
    """
    if corpus.vocabulary is None:
        words_df = corpus.unigrams.withColumnRenamed("word1", "word")
        matches_df = expand_terms(words_df, terms, collations)
    else:
        spellings_df = expand_terms(corpus.vocabulary, terms, collations).drop("freq")
        spellings_df = materialize(spellings_df, "spellings")
        counts_df = corpus.unigrams
        id_rows = (
            spellings_df.select("word_id").limit(MAX_LISTED_SPELLINGS + 1).collect()
        )
        if len(id_rows) <= MAX_LISTED_SPELLINGS:
            counts_df = counts_df.filter(
                F.col("word_id").isin([word_id for (word_id,) in id_rows])
            )
        matches_df = join_lookup(counts_df, spellings_df, "word_id")
    search_cols = ["term", "words_collation"]
    documents_df = get_catalog_with_fields(corpus, set(groups)).select(
        corpus.key, *groups
    )
    joined_df = sum_frequencies(matches_df, *search_cols, corpus.key, "word").join(
        documents_df, corpus.key
    )
    return joined_df.groupBy(*search_cols, *groups).agg(
        F.sum("freq").alias("word_count"),
        F.count_distinct(corpus.key).alias("text_count"),
        F.count_distinct("word").alias("n_spellings"),
    )


def answer(corpus: Corpus | Sequence[Corpus], request: CountRequest) -> DataFrame:
    """Execute a validated request; see `count`."""
    series_cols = ["series_no"] if request.numbers_series else []
    counts_df = compute_base_counts(_as_corpus_list(corpus), request)
    with_sizes_df = _with_set_sizes(counts_df, request)
    result_df = with_sizes_df.select(
        *series_cols, *request.groups, *map(value_of, request.measures)
    )
    return result_df.toDF(
        *series_cols, *request.headings, *(m.column for m in request.measures)
    )


def compute_base_counts(corpora: Sequence[Corpus], request: CountRequest) -> DataFrame:
    """Return `series_no`, the group columns and the base counts for every result row.

    Corpora are summed by field value and word, never by id. A group is included if it matches
    either set; with a starred group, it must match the search set.
    """
    searches = _assign_aliases("_search", [series.search for series in request.series])
    comparisons = _assign_aliases(
        "_comparison", [series.comparison for series in request.series]
    )
    if not (request.has_starred_group and comparisons):
        searches = comparisons = comparisons | searches
        wide_df = _aggregate_corpora(corpora, request, searches, request.groups)
    elif all(_can_roll_up(corpus, request) for corpus in corpora):
        child_df, parent_df = _roll_up(corpora, request, searches, comparisons)
        wide_df = _with_parent_counts(
            child_df, parent_df, request.shared_groups, is_stored=True
        )
    else:
        parent_df = _aggregate_corpora(
            corpora, request, comparisons, request.shared_groups
        )
        child_df = _aggregate_corpora(corpora, request, searches, request.groups)
        wide_df = _with_parent_counts(
            child_df, parent_df, request.shared_groups, is_stored=False
        )

    series_structs = [
        _build_series_struct(
            request,
            series_no,
            searches[series.search],
            comparisons.get(series.comparison),
        )
        for series_no, series in enumerate(request.series, 1)
    ]
    long_df = wide_df.select(*request.groups, F.inline(F.array(*series_structs)))
    return (long_df.filter("_found") if request.groups else long_df).drop("_found")


def build_set_size_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Build the aggregates over one series' base counts that its log-likelihood measures need."""
    sizes = {
        f"_size_{name}": measure.set_size(smooth_zero_count(F.col(name)))
        for measure in measures
        if measure.set_size
        for name in measure.inputs
    }
    # Read the same base counts as the result, so that Spark can reuse its shuffles for the totals.
    for name in (
        sorted({name for measure in measures for name in measure.inputs})
        if sizes
        else ()
    ):
        sizes.setdefault(f"_size_{name}", F.sum(name))
    return [size.alias(name) for name, size in sizes.items()]


def value_of(measure: Measure) -> Column:
    """Build the measure's result column from the base counts and `build_set_size_aggregates`."""
    size_cols = [f"_size_{name}" for name in measure.inputs] if measure.set_size else []
    return measure.formula(*map(F.col, [*measure.inputs, *size_cols])).alias(
        measure.column
    )


def _as_corpus_list(corpus: Corpus | Sequence[Corpus]) -> Sequence[Corpus]:
    return [corpus] if isinstance(corpus, Corpus) else corpus


def _with_set_sizes(counts: DataFrame, request: CountRequest) -> DataFrame:
    """Add series totals to each row with a scalar subquery, avoiding a heavily skewed join."""
    size_aggs = build_set_size_aggregates(request.measures)
    if not size_aggs:
        return counts
    if len(request.series) == 1:
        return with_totals(counts, counts.agg(*size_aggs))
    totals_df = counts.groupBy("series_no").agg(F.struct(*size_aggs).alias("sizes"))
    sizes_by_series = totals_df.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    with_sizes_df = counts.withColumn("_sizes", sizes_by_series[F.col("series_no")])
    return with_sizes_df.select(*counts.columns, "_sizes.*")


def _assign_aliases(
    prefix: str, selections: Sequence[Selection | None]
) -> dict[Selection, str]:
    distinct = dict.fromkeys(
        selection for selection in selections if selection is not None
    )
    return {selection: f"{prefix}_{index}" for index, selection in enumerate(distinct)}


def _aggregate_corpora(
    corpora: Sequence[Corpus],
    request: CountRequest,
    aliases: SelectionAliases,
    groups: Sequence[str],
) -> DataFrame:
    dfs = [aggregate_groups(corpus, request, aliases, groups) for corpus in corpora]
    return dfs[0] if len(dfs) == 1 else _sum_by(union_all(dfs), groups)


def _sum_by(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    aggs = [F.sum(name).alias(name) for name in counts.columns if name not in groups]
    return counts.groupBy(*groups).agg(*aggs)


def _can_roll_up(corpus: Corpus, request: CountRequest) -> bool:
    """Whether summing the starred groups gives their parents, and saves a scan of raw counts.

    The values of a list overlap, so they never do. Among word groups it pays only where all words
    of the compared documents are split anyway.
    """
    if corpus.vocabulary is not None or "nwords" in corpus.catalog.columns:
        return False
    word_groups = {
        group for group in request.groups if group in WORD_GROUPS or group == TOPIC
    }
    starred_fields = set(request.groups).difference(request.shared_groups, word_groups)
    if starred_fields.intersection(
        get_array_columns(get_catalog_with_fields(corpus, starred_fields))
    ):
        return False
    selects_all_words = all(
        search == comparison == Selection(search.limits)
        for search, comparison in request.series
    )
    return not word_groups or (word_groups == {"unigram"} and selects_all_words)


def _roll_up(
    corpora: Sequence[Corpus],
    request: CountRequest,
    searches: SelectionAliases,
    comparisons: SelectionAliases,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized search set counts and their parent group counts, from one scan."""
    all_aliases = comparisons | searches
    shared_groups = request.shared_groups
    child_df = materialize(
        _aggregate_corpora(corpora, request, all_aliases, request.groups), "children"
    )

    def get_count_columns(aliases: SelectionAliases) -> list[Column]:
        renames = [
            (f"{all_aliases[s]}_{unit}", f"{aliases[s]}_{unit}")
            for s in aliases
            for unit in _UNITS
        ]
        return [F.col(column).alias(name) for column, name in renames]

    partial_df = child_df.select(*shared_groups, *get_count_columns(comparisons))
    if request.counts_texts and "unigram" in set(request.groups).difference(
        shared_groups
    ):
        # Summing would count a document once per word, so count documents from the catalog only.
        catalog_only = [
            replace(c, catalog=c.catalog.withColumn("nwords", F.lit(0)))
            for c in corpora
        ]
        word_counts_df = partial_df.drop(
            *(f"{name}_texts" for name in comparisons.values())
        )
        partial_df = union_all(
            [
                word_counts_df,
                _aggregate_corpora(catalog_only, request, comparisons, shared_groups),
            ]
        )
    return child_df.select(*request.groups, *get_count_columns(searches)), _sum_by(
        partial_df, shared_groups
    )


def _with_parent_counts(
    children: DataFrame, parents: DataFrame, groups: Sequence[str], is_stored: bool
) -> DataFrame:
    """Add the parent group's counts to each row. Rows may be heavily skewed toward one parent."""
    if not groups:
        return with_totals(children, parents)
    # A struct join key is null-safe, so the null group also matches its parent.
    join_key = F.struct(*groups)
    lookup = Lookup.of(
        materialize(parents.withColumn("_parent", join_key).drop(*groups), "parents")
    )
    keyed_df = children.withColumn("_parent", join_key)
    child_df = (
        keyed_df if lookup.is_small or is_stored else materialize(keyed_df, "children")
    )
    return lookup.join(child_df, "_parent", "left").drop("_parent")


def _build_series_struct(
    request: CountRequest, series_no: int, search: str, comparison: str | None
) -> Column:
    """Build a struct of one series' base counts, given its search and comparison aliases."""
    aliases = [search, comparison] if comparison else [search]
    count_cols = [f"{alias}_{unit}" for alias in aliases for unit in _UNITS]
    counts = [
        F.coalesce(col, F.lit(0)).alias(name)
        for col, name in zip(count_cols, BASE_COUNTS)
    ]
    match_aliases = [search] if request.has_starred_group else aliases
    has_match = any_of(F.isnotnull(f"{alias}_words") for alias in match_aliases)
    return F.struct(
        F.lit(series_no).alias("series_no"), *counts, has_match.alias("_found")
    )
