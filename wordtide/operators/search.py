"""Search and sample the documents that contribute to a count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.corpus import Corpus
from wordtide.fields import find_column
from wordtide.functions.collation import Collation
from wordtide.functions.hashing import uniform_hash
from wordtide.functions.measures import ratio
from wordtide.operators.ranking import top_rows, top_rows_per_group
from wordtide.operators.tallies import DocumentHits
from wordtide.request import Selection, parse_collation

_ALL_WORDS = Selection()


def search_documents(
    corpus: Corpus,
    limits: Mapping[str, Any],
    k: int = 100,
    collation: Collation | str = Collation.INSENSITIVE,
) -> DataFrame:
    """Return the top `k` documents by search term density, breaking ties by arrival order.

    Rows contain the catalog fields, `hits`, `nwords`, `score` (hits per 10,000 words) and
    `rank_no`. With no search terms or topic to rank by, the result is a random sample.
    """
    selection = Selection.from_limits(limits, corpus.catalog.columns)
    doc_hits = DocumentHits(corpus, [selection, _ALL_WORDS], parse_collation(collation))
    hits = doc_hits.hits(selection)
    length = doc_hits.hits(_ALL_WORDS)
    matches = doc_hits.rows.filter(doc_hits.includes(selection)).select(
        *_fields(corpus),
        hits.alias("hits"),
        length.alias("nwords"),
        _density_score(hits, length),
    )
    sort_key = (
        F.desc("score")
        if selection.terms or selection.topic
        else uniform_hash(0, corpus.key)
    )
    return top_rows(matches, [sort_key, corpus.arrival_order], k)


def sample_documents(
    corpus: Corpus,
    limits: Mapping[str, Any],
    k: int = 100,
    seed: int = 0,
    weighted: bool = False,
    collation: Collation | str = Collation.INSENSITIVE,
) -> DataFrame:
    """Sample `k` matching documents without replacement, adding `hits` and `draw_no`.

    Sampling is uniform or, if `weighted`, proportional to hits (Efraimidis and Spirakis, 2006).
    Without search terms, every document that satisfies the limits is a match. The sample is
    deterministic for a given seed, regardless of partitioning or task retries.
    """
    selection = Selection.from_limits(limits, corpus.catalog.columns)
    doc_hits = DocumentHits(corpus, [selection], parse_collation(collation))
    matches = doc_hits.rows.filter(doc_hits.includes(selection)).select(
        *_fields(corpus), doc_hits.hits(selection).alias("hits")
    )
    random_value = uniform_hash(seed, corpus.key)
    priority = (
        F.try_divide(F.ln(random_value), F.col("hits")) if weighted else random_value
    )
    return top_rows(matches, [priority.desc(), corpus.key], k, "draw_no")


def top_documents_by_group(
    corpus: Corpus,
    searches: Mapping[str, Mapping[str, Any]],
    groups: Sequence[str],
    k: int = 5,
    collation: Collation | str = Collation.INSENSITIVE,
) -> DataFrame:
    """Return the top `k` documents by density per search and group, in one pass over the counts.

    `searches` maps each chart series label, returned in the `search` column, to its limits.
    """
    columns = corpus.catalog.columns
    groups = [find_column(group, columns) for group in groups]
    selections = {
        label: Selection.from_limits(spec, columns) for label, spec in searches.items()
    }
    all_selections = [*selections.values(), _ALL_WORDS]
    doc_hits = DocumentHits(corpus, all_selections, parse_collation(collation), groups)
    stack_args = []
    for label, selection in selections.items():
        stack_args += [
            F.lit(label),
            F.when(doc_hits.includes(selection), doc_hits.hits(selection)),
        ]
    matches = doc_hits.rows.select(
        *map(doc_hits.group, dict.fromkeys([*groups, *_fields(corpus)])),
        doc_hits.hits(_ALL_WORDS).alias("nwords"),
        F.stack(F.lit(len(selections)), *stack_args).alias("search", "hits"),
    )
    scored = matches.filter(F.isnotnull("hits")).select(
        "*", _density_score(F.col("hits"), F.col("nwords"))
    )
    return top_rows_per_group(
        scored, ["search", *groups], [F.desc("score"), corpus.arrival_order], k
    )


def _fields(corpus: Corpus) -> list[str]:
    computed_columns = ("search", "hits", "nwords", "score")
    return [name for name in corpus.catalog.columns if name not in computed_columns]


def _density_score(hits: Column, length: Column) -> Column:
    return ratio(hits, length, per=10_000.0).alias("score")
