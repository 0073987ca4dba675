"""Tests for the built-in queries on the input tables, against SQL or Python reference results."""

import hashlib
import os
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_pii import PATTERNS, is_card, find_regex_spans
from tests.support import assert_rows_equal
from wordtide.llm import queries, queries_sql
from wordtide.llm.bin_evolution import lower_bound
from wordtide.llm.tokenizing import vocabulary_path
from wordtide.session import run_concurrently

SQL_BY_QUERY = {
    queries.archive_pages: queries_sql.ARCHIVED_PAYLOADS_SQL,
    queries.group_near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.cut_passages: queries_sql.PASSAGE_DEDUP_SQL,
    queries.mine_phrases: queries_sql.COHESIVE_PHRASES_SQL,
    queries.search_benchmark: queries_sql.TOP_LEXICAL_MATCHES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.piece_round_trip,
    queries.score_quality,
    queries.scan_secrets,
    queries.pack_sequences,
    queries.export_token_ids,
    queries.search_embeddings,
    queries.scan_personal_data,
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    jobs = [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL]
    actions = [lambda job=job: sorted(job(spark, data_dir).collect()) for job in jobs]
    return dict(zip(jobs, run_concurrently(spark, actions)))


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet"))
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
    }


def encode_token_ids(texts, vocabulary, eos_id):
    encodings = Tokenizer.from_file(vocabulary_path(vocabulary)).encode_batch(
        list(texts.values())
    )
    return {
        doc_id: encoding.ids + [eos_id] for doc_id, encoding in zip(texts, encodings)
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, data_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.register(
                name, pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
            )
        expected = connection.sql(SQL_BY_QUERY[job])
        assert list(results[job][0].asDict()) == expected.columns
        assert_rows_equal(results[job], expected.fetchall())


def test_piece_ids_match_sentencepiece(results, texts):
    encode = SentencePieceProcessor(vocabulary_path(queries.PIECE_MODEL)).encode
    expected = [
        (n, len(ids), ids, True) for n, ids in zip(texts, encode(list(texts.values())))
    ]
    assert results[queries.piece_round_trip] == expected


def test_held_out_accuracy(results, texts, data_dir):
    rows = results[queries.score_quality]
    labels = read_column_by_id(data_dir, "labels", "quality")
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in texts
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_secret_scan_matches_reference_regexes(results, texts):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    for row, text in zip(results[queries.scan_secrets], texts.values(), strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized = ",".join(span[2] for span in spans)
        counts = [
            [span[1] for span in spans].count(rule_index) for rule_index in range(3)
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_pii_scan_matches_reference_regexes(results, texts):
    def serialize_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    for row, text in zip(
        results[queries.scan_personal_data], texts.values(), strict=True
    ):
        spans = find_regex_spans(text)
        # Adjacent card numbers are the only PII the reference regexes miss in this dataset.
        card_spans = [
            match.span()
            for match in re.finditer(r"\b\d{16}\b", text)
            if is_card(match[0])
        ]
        variant_spans = [
            ("card_variant", *span)
            for span in card_spans
            if ("card", *span) not in spans
        ]
        counts = [[span[0] for span in spans].count(kind) for kind in PATTERNS]
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        assert row[1:] == (*counts, digest, serialize_spans(spans + variant_spans))


def test_sequence_packing_is_lossless_and_near_optimal(results, texts):
    rows = results[queries.pack_sequences]
    ids = encode_token_ids(texts, queries.BYTE_VOCABULARY, 0)
    assert all(
        r.ids_crc32 == checksum(ids[r.doc_id][r.start :][: r.length]) for r in rows
    )
    lengths = np.array([row.length for row in rows])
    assert lengths.sum() == sum(map(len, ids.values()))
    assert len({row.sequence_id for row in rows}) <= lower_bound(lengths, 2048) + 1


def test_exported_token_ids_match_tokenizer(results, texts):
    ids = encode_token_ids(texts, queries.WORD_VOCABULARY, 1).values()
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert results[queries.export_token_ids] == list(expected)


def test_nearest_neighbour_recall(results, data_dir):
    vectors = read_column_by_id(data_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    scores = matrix @ matrix.T - np.diag(np.full(len(ids), np.inf))
    top_k = zip(ids, ids[np.argsort(-scores, axis=1)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in top_k
        for vec_id in neighbours
        if query_id % 20 == 0
    }
    actual = {(row.query_id, row.vec_id) for row in results[queries.search_embeddings]}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )
