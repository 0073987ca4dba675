"""Tests that token files round-trip the tokenizer's IDs and use the configured Parquet layout."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import assert_rows
from wordtide.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from wordtide.llm.tokenizing import vocabulary_path

ALL_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n, 150) for n in range(300)),
    generate_text("long", 50_000),
]
TEXTS = {7 * n - 50: text for n, text in enumerate(ALL_TEXTS)}


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(path):
    texts = [text or "" for text in TEXTS.values()]
    return [
        encoding.ids + [1] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_layout(
    spark, tmp_path, nothing_is_small, path, ids, encoding, stored_as
):
    docs = make_dirty_docs(documents(spark, TEXTS), "ids", "shard", "start")
    write_token_files(
        docs, str(tmp_path), path, 1, TokenFileLayout(encoding, row_group_bytes=8192)
    )
    starts = accumulate(map(len, ids), initial=0)
    assert_rows(
        read_token_files(spark, str(tmp_path)), zip(TEXTS, starts, map(len, ids), ids)
    )

    files = [
        pq.ParquetFile(file)
        for file in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == list(
        TEXTS
    )
    assert len(files) > 1 and max(file.num_row_groups for file in files) > 1
    column = files[1].metadata.row_group(0).column(3)
    assert (
        stored_as in column.encodings
        and column.has_column_index
        and column.has_offset_index
    )


def test_range_reads_predicate_pushdown_and_column_pruning(
    spark, tmp_path, nothing_is_small, path, ids
):
    output_dir = str(tmp_path)
    write_token_files(documents(spark, TEXTS), output_dir, path, 1)
    all_tokens = [token_id for token_ids in ids for token_id in token_ids]
    for start, end in [
        (0, 1),
        (5000, 5003),
        (900, 60_000),
        (len(all_tokens) - 2, 10**12),
        (9, 9),
    ]:
        rows = sorted(read_token_range(spark, output_dir, start, end).collect())
        assert [token_id for row in rows for token_id in row.ids] == all_tokens[
            start:end
        ]
    assert read_token_range(spark, output_dir, len(all_tokens), 10**12).collect() == []

    plan = get_executed_plan(
        read_token_files(spark, output_dir).filter("doc_id = 6").select("start")
    )
    assert "EqualTo(doc_id,6)" in plan and "ids#" not in plan


def test_file_count_scales_with_text_bytes(spark, tmp_path, path):
    docs = documents(spark, ["five " * 20] * 240)
    write_token_files(
        docs, str(tmp_path), path, 1, TokenFileLayout(text_bytes_per_file=2000)
    )
    assert len(list((tmp_path / "documents").glob("*.parquet"))) == 12
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [row.start for row in rows] == [n * rows[0].n_tokens for n in range(240)]


def test_empty_input_reads_back_empty(spark, tmp_path, path):
    write_token_files(documents(spark, []), str(tmp_path), path, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
