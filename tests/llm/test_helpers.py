"""Test the tokenization, hashing, grouping, deduplication and sampling helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, create_df
from wordtide.llm import chunk_cache, tasks
from wordtide.llm.rows import bounded_sample, deduplicate_by_id
from wordtide.llm.tasks import iter_groups, visit_blocks
from wordtide.llm.tokenizing import load_encoder, vocabulary_path
from wordtide.llm.words import Words

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t  \x85\x1c,.'sdaZé́1日", max_size=25)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6))
def test_ngram_hashes_match_only_for_equal_ngrams(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    bigrams = [bigram for tokens in tokenized for bigram in zip(tokens, tokens[1:])]
    hashes = words.hash_runs(words.windows(2)[1], 2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=20), st.integers(1, 5))
def test_groups_are_merged_across_batches(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    groups = [group["key"].to_pylist() for group in iter_groups(iter(batches), "key")]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_probe_rows_of_skewed_block_are_split_across_tasks(spark):
    def count_probe_rows(build_rows, probe_batches):
        yield [build_rows["id"].to_pylist()], [
            sum(batch.num_rows for batch in probe_batches)
        ]

    block_expr = "int(if(id >= 40 AND id % 3 = 0, 7, id % 20)) AS block"
    df = spark.range(6040).selectExpr("id", block_expr, "id >= 40 AS is_visitor")
    schema = "residents array<long>, n_visitors long"
    results = visit_blocks(
        df, df.filter("is_visitor"), 20, count_probe_rows, schema
    ).collect()
    assert {frozenset(row.residents) for row in results} == {
        frozenset([n, n + 20]) for n in range(20)
    }
    probe_counts = [row.n_visitors for row in results]
    assert sum(probe_counts) == 6000 and max(probe_counts) < 700


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    path = vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)

    def check_encoding(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert (
            load_encoder(path).encode(pa.array(texts, pa.string()), 7).to_pylist()
            == expected
        )

    check_encoding([*EDGE_CASE_TEXTS, generate_text(0, 2000)])
    check_encoding([None])
    monkeypatch.setattr(chunk_cache, "CACHE_BYTES", 2000)
    settings(deadline=None, database=None)(
        given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=5))(check_encoding)
    )()


def test_worker_cache_evicts_unused_encoder():
    load = tasks.kept_while_used(lambda path: object())
    cached = load("path")
    tasks._clean_up_task()
    assert load("path") is cached
    tasks._clean_up_task()
    tasks._clean_up_task()
    assert load("path") is not cached


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    text = "one, two.\nthree"
    assert load_encoder(path).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_deduplication_keeps_max_text_per_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, row int", [*rows, (3, "d", 6)]
    )
    assert_rows(deduplicate_by_id(docs_df), [(1, "b", 2), (2, None, 4), (3, "d", 6)])


def test_sample_is_independent_of_partitioning(spark):
    texts = ["text"] * 500
    baseline, repartitioned = (
        bounded_sample(documents(spark, texts, n), "doc_id", 20).collect()
        for n in (1, 7)
    )
    assert baseline == repartitioned and len(baseline) == 20
    assert np.std([row.doc_id for row in baseline]) > 80
