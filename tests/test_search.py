"""Tests for document ranking and sampling."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.small_library import DOCUMENTS
from tests.support import assert_rows, collect_sorted_rows
from wordtide import Corpus, sample_documents, search_documents
from wordtide.operators.search import top_documents_by_group


def top_documents_by_density(word, documents, k):
    scores = []
    for document in documents:
        tokens = [
            plain.fold(token)
            for text in document["texts"]
            for token in plain.tokens(text)
        ]
        if word in tokens:
            scores.append(
                (document["filename"], 10_000 * tokens.count(word) / len(tokens))
            )
    return [
        (*row, rank)
        for rank, row in enumerate(sorted(scores, key=lambda row: -row[1])[:k], 1)
    ]


def test_search_ranks_by_density_and_breaks_ties_by_document_order(corpus):
    result = search_documents(corpus, {"word": "CAT", "year": {"$ne": 1900}}, k=12)
    candidates = [document for document in DOCUMENTS if document["year"] != 1900]
    assert_rows(
        result.select("filename", "score", "rank_no"),
        top_documents_by_density("cat", candidates, 12),
    )
    assert search_documents(corpus, {"word": "zzqx"}).isEmpty()


def test_top_documents_are_ranked_per_search_and_group(corpus):
    searches = {word: {"word": word} for word in ("cat", "dog")}
    expected = [
        (word, tag, *row)
        for word in searches
        for tag in ("sea", "Sea", "war", "")
        for row in top_documents_by_density(
            word, [d for d in DOCUMENTS if tag in d["tags"]], 2
        )
    ]
    result = top_documents_by_group(corpus, searches, ["tags"], k=2)
    assert_rows(
        result.select("search", "tags", "filename", "score", "rank_no"), expected
    )


@pytest.fixture(scope="module")
def two_kinds(spark):
    """Return a corpus of 20,000 documents: even IDs have one row with freq=1, odd IDs have four."""
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"))
    freq = F.explode(
        F.array_repeat(F.lit(1), (F.col("doc_id") % 2 * 3 + 1).cast("int"))
    )
    return Corpus(
        documents,
        documents.select("doc_id", F.lit("war").alias("word"), freq.alias("freq")),
        key="doc_id",
    )


@pytest.mark.parametrize(("weighted", "share"), [(False, 0.5), (True, 0.8)])
def test_sample_distribution_matches_weights(two_kinds, weighted, share):
    sample = sample_documents(
        two_kinds, {"word": "war"}, k=1000, seed=1, weighted=weighted
    ).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 1001))
    assert len({row.doc_id for row in sample}) == 1000
    assert sum(row.hits == 4 for row in sample) == pytest.approx(1000 * share, abs=50)
    assert sum(row.doc_id < 10_000 for row in sample) == pytest.approx(500, abs=50)


def test_seeded_sample_is_independent_of_partitioning(two_kinds):
    def collect_sample(corpus, seed):
        return collect_sorted_rows(
            sample_documents(corpus, {"word": "war"}, seed=seed, weighted=True)
        )

    repartitioned = replace(
        two_kinds,
        catalog=two_kinds.catalog.repartition(3),
        unigrams=two_kinds.unigrams.repartition(5),
    )
    assert (
        collect_sample(two_kinds, 1)
        == collect_sample(repartitioned, 1)
        != collect_sample(two_kinds, 2)
    )
