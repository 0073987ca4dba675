"""Test sketch-based lexical search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import assert_rows, settings
from wordtide.llm import lexical_search
from wordtide.llm.lexical_search import LexicalIndex, build_index, search
from wordtide.llm.max_sketches import QueryBlock, TopKSearch

TEXTS = [
    *(generate_text(n, 5 + n % 200) for n in range(600)),
    *[generate_text(7, 12)] * 80,
    *EDGE_CASE_TEXTS,
]
QUERIES = [
    *(generate_text(n, 25) for n in range(0, 60, 7)),
    "ONE, two; zzqx",
    "zzqx",
    *EDGE_CASE_TEXTS,
]


def terms_of(text):
    lowered = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def reference_search(texts, queries, k=50, saturation=20, percent=50):
    terms_by_doc = {n: terms for n, terms in enumerate(map(terms_of, texts)) if terms}
    doc_freq = Counter(term for terms in terms_by_doc.values() for term in terms)
    total_terms = sum(terms.total() for terms in terms_by_doc.values())

    def score(query_terms, terms):
        norm = (
            100 - percent + percent * terms.total() * len(terms_by_doc) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(terms_by_doc) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + saturation * norm))
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, query_terms in enumerate(map(terms_of, queries)):
        ranked = sorted(
            (-score(query_terms, terms), n) for n, terms in terms_by_doc.items()
        )[:k]
        yield from (
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked, 1)
            if neg_score
        )


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    build_index(documents(spark, TEXTS), index_dir)
    return LexicalIndex.open(spark, index_dir)


@pytest.mark.parametrize("k", [1, 50])
def test_top_k_matches_brute_force(spark, index, k):
    result_df = search(index, items(spark, QUERIES), k)
    assert_rows(result_df, reference_search(TEXTS, QUERIES, k))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_batched_queries_with_multi_stage_merge_match_brute_force(
    spark, index, monkeypatch
):
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 100)
    monkeypatch.setattr(lexical_search, "_TASKS_MERGED_AT_ONCE", 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        assert_rows(
            search(index, items(spark, QUERIES), 9), reference_search(TEXTS, QUERIES, 9)
        )


def test_upper_bounds_hold_and_avoid_most_rescoring(index):
    (batch,) = index.documents.toArrow().combine_chunks().to_batches()
    terms_by_query = [list(terms_of(query)) for query in QUERIES[:9]]
    entries = [
        {"query_id": n, "term": term.encode(), "weight": len(term)}
        for n, terms in enumerate(terms_by_query)
        for term in terms
    ]
    searcher = TopKSearch(QueryBlock.of(pa.Table.from_pylist(entries)), k=5)
    for row, bounds in zip(
        batch.to_pylist(), searcher.upper_bounds(batch["sketch"]).T, strict=True
    ):
        impacts = dict(
            zip(row["terms"].decode().split(" "), np.frombuffer(row["impacts"], "<i4"))
        )
        scores = [
            sum(len(term) * int(impacts.get(term, 0)) for term in terms)
            for terms in terms_by_query
        ]
        assert (bounds >= scores).all()
    searcher.visit(batch)
    assert searcher.n_rescored < 0.1 * len(terms_by_query) * batch.num_rows


def test_handles_dirty_rows_long_texts_and_custom_scoring(spark, tmp_path):
    long_text = " ".join(f"word{n % 50_000}" for n in range(900_000)) + " last"
    texts = ["last word7", long_text, None, "word7 word7"]
    queries = [long_text, "LAST", None]
    docs_df = make_dirty_docs(documents(spark, texts), "id", "term", "score")
    lexical_index = build_index(
        docs_df, str(tmp_path), saturation=12, length_percent=75
    )
    result_df = search(
        lexical_index,
        make_dirty_docs(items(spark, queries), "doc_id", "rank", key="item_id"),
    )
    assert_rows(result_df, reference_search(texts, queries, saturation=12, percent=75))


@pytest.mark.parametrize(
    "texts, queries", [([], ["a"]), ([None, "..."], ["a"]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, tmp_path, texts, queries):
    lexical_index = build_index(documents(spark, texts), str(tmp_path))
    result_df = search(lexical_index, items(spark, queries))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )
