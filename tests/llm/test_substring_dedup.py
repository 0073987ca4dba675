"""Tests for LZ-based substring deduplication against a brute-force sliding-window reference."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_dirty_docs, words
from tests.support import assert_rows, assert_rows_equal
from wordtide.llm import relative_lz, substring_dedup
from wordtide.llm.relative_lz import ReferenceBlock
from wordtide.llm.substring_dedup import (
    remove_repeated_passages_with_counts,
    drop_repeated_passages,
    repeated_spans,
)
from wordtide.llm.words import Words


def split(text):
    return (text or "").encode().split()


def reference_removed_positions(texts, window):
    seen, removed = set(), []
    for tokens in map(split, texts):
        ngrams = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed.append({start + offset for start in starts for offset in range(window)})
        seen.update(ngrams)
    return removed


def get_covered_positions(texts, factors):
    """Return covered word positions per document, asserting that each factor matches its source."""
    covered = [set() for _ in texts]
    doc_tokens = list(map(split, texts))
    for doc_id, start, length, source_id, source_start in factors:
        assert source_id < doc_id
        assert (
            doc_tokens[doc_id][start:][:length]
            == doc_tokens[source_id][source_start:][:length]
        )
        covered[doc_id].update(range(start, start + length))
    return covered


def factorize_texts(texts, window):
    position_columns = {"doc_id": range(len(texts)), "first_word": [0] * len(texts)}
    batch = pa.record_batch(position_columns | {"text": texts})
    return list(ReferenceBlock(batch, window).factor(batch))


def generate_overlapping_texts():
    rng = random.Random(0)
    sources = [words(n, 300) for n in range(12)]
    shared_passage, texts = words("common", 60), []
    for doc_id in range(150):
        parts = [shared_passage] if doc_id % 3 == 0 else []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(250)
            parts.append(
                rng.choice(sources)[start : start + rng.choice([20, 49, 50, 51, 90])]
            )
            parts.append(words(rng.random(), rng.choice([0, 0, 1, 70])))
        rng.shuffle(parts)
        texts.append(
            "".join(word + rng.choice("   \n\t") for part in parts for word in part)
        )
    long_passage = words("long", 60_000)
    texts += [
        " ".join(long_passage),
        " ".join(long_passage[:10] + long_passage[30_000:]),
        " ".join(2 * words("twice", 80)),
    ]
    return [
        *texts,
        "la " * 70,
        "la " * 9000,
        "La " * 70,
        texts[3],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_factors_are_longest_matches_and_include_boundary_overlaps():
    texts = ["a b c", "a b c d e", "d e f", "x a b c d e f y"]
    assert factorize_texts(texts, 3) == [
        (1, 0, 3, 0, 0),
        (3, 1, 5, 1, 0),
        (3, 4, 3, 2, 0),
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=30), max_size=5),
    st.integers(1, 6),
)
def test_factors_cover_exactly_the_repeated_windows(doc_tokens, window):
    texts = ["a b a a b b", *map(" ".join, doc_tokens)]
    assert get_covered_positions(
        texts, factorize_texts(texts, window)
    ) == reference_removed_positions(texts, window)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("ab", max_size=30), max_size=5), st.integers(1, 4))
def test_suffix_array_finds_longest_earlier_match(sequences, window):
    sequences = ["abaabb", *sequences]
    texts = list(map(" ".join, sequences))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(relative_lz, "_COMPARED_ONE_BY_ONE", 0)
        factors = factorize_texts(texts, window)
    assert get_covered_positions(texts, factors) == reference_removed_positions(
        texts, window
    )
    for doc_id, start, length, *_ in factors:
        extended_match = f"{sequences[doc_id]}$"[start : start + length + 1]
        assert not any(extended_match in earlier for earlier in sequences[:doc_id])


def test_factorizes_large_repetitive_tables_within_time_limit():
    n_rows = 10_000
    tables = [
        "".join(f"{'0 ' * 60}{name}{row}\n" for row in range(n_rows)) for name in "ab"
    ]
    start_time = time.process_time()
    factors = factorize_texts(tables, 50)
    assert time.process_time() - start_time < 20
    assert [factor[:3] for factor in factors] == [
        (1, 61 * row, 60) for row in range(n_rows)
    ]


def test_multi_source_document_shuffles_only_matching_passages_to_each_block(
    spark, monkeypatch
):
    sources = [" ".join(words(n, 60)) for n in range(300)]
    combined_text = "\n".join(sources)
    original_visit_blocks = substring_dedup.visit_blocks
    shuffled_sizes = []

    def spy_visit_blocks(excerpts_df, *args):
        shuffled_sizes.extend(
            len(row.text) for row in excerpts_df.filter("is_visitor").collect()
        )
        return original_visit_blocks(excerpts_df, *args)

    monkeypatch.setattr(substring_dedup, "visit_blocks", spy_visit_blocks)
    assert repeated_spans(documents(spark, [*sources, combined_text])).count() == 300
    assert sum(shuffled_sizes) <= len(combined_text.encode())


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hash_runs", lambda _, starts, __: np.zeros(len(starts), np.uint64)
    )
    assert factorize_texts(["a b c d", "e f g h i", "a b c x"], 3) == [(2, 0, 3, 0, 0)]


@pytest.mark.parametrize("window", [50, 7])
def test_spans_cover_exactly_the_repeated_windows(spark, many_hops, window):
    texts = generate_overlapping_texts()
    spans = repeated_spans(documents(spark, texts, partitions=5), window).collect()
    assert get_covered_positions(texts, spans) == reference_removed_positions(
        texts, window
    )


def test_dedup_preserves_words_outside_repeated_passages(spark, nothing_is_small):
    texts = generate_overlapping_texts()
    expected = [
        (
            n,
            [w for i, w in enumerate(split(text)) if i not in removed],
            len(split(text)),
            len(removed),
        )
        for n, (text, removed) in enumerate(
            zip(texts, reference_removed_positions(texts, 50))
        )
    ]
    deduped_rows = remove_repeated_passages_with_counts(
        make_dirty_docs(documents(spark, texts), "start", "n_words")
    ).collect()
    assert_rows_equal(
        [(doc_id, split(text), *counts) for doc_id, text, *counts in deduped_rows],
        expected,
    )


def test_dedup_preserves_whitespace_and_columns_and_drops_emptied_documents(spark):
    texts = ["a b c", " é\n\na  b\tc y\n", "z a b c ", "a b c\n", None, " "]
    docs = make_dirty_docs(documents(spark, texts), "cut", "spans")
    deduped_df = drop_repeated_passages(docs, window=3)
    assert deduped_df.columns == docs.columns
    expected = [(0, "a b c"), (1, " é\n\ny\n"), (2, "z"), (4, None), (5, " ")]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
