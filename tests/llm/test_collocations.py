"""Test phrase counts and collocations against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, make_dirty_docs
from tests.support import assert_rows, create_df
from wordtide.llm import lexing, phrase_counts
from wordtide.llm.collocations import mine_collocations, score_phrases
from wordtide.llm.phrase_counts import count_phrases, plan_groups
from wordtide.llm.suffix_trees import Suffixes, SuffixTree

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


def reference_counts(rows, max_words=3):
    counts = Counter()
    for root, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[root, " ".join(words[start : start + size])] += 1
    return counts


def reference_collocations(rows, max_words=3, min_count=10, top=2000):
    counts = reference_counts(
        [("und" if lang is None else lang, text) for lang, text in rows], max_words
    )
    candidates = {
        key: freq for key, freq in counts.items() if " " in key[1] and freq >= min_count
    }
    by_lang = defaultdict(list)
    for (lang, phrase), freq in candidates.items():
        others = {
            p: n
            for (other_lang, p), n in candidates.items()
            if other_lang == lang and p != phrase
        }
        if not any(
            100 * n >= 50 * freq for p, n in others.items() if f" {phrase} " in f" {p} "
        ):
            words = phrase.split(" ")
            splits = [
                (" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))
            ]
            split_counts = [
                (counts[lang, head], counts[lang, tail]) for head, tail in splits
            ]
            scores = [10**6 * freq * freq // (x * y) for x, y in split_counts]
            min_idx = scores.index(min(scores))
            by_lang[lang].append(
                (
                    phrase,
                    freq,
                    *split_counts[min_idx],
                    counts[lang, ""],
                    scores[min_idx],
                )
            )
    for lang_rows in by_lang.values():
        lang_rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in by_lang
        for rank, row in enumerate(by_lang[lang][:top], 1)
    ]


def generate_phrase_text(seed, n_words):
    rng = random.Random(seed)
    vocabulary = "the|The|of|a|new york|ad hoc|É|é|𝒳|ｚ|x y z|,|\n".split("|")
    return " ".join(rng.choices(vocabulary, k=n_words))


def create_texts_df(spark, rows):
    return create_df(spark, "root string, text string", rows).repartition(3)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.sampled_from(["", "e n"]), st.none() | st.text("aB é\t.\n"))),
    st.integers(1, 4),
    st.sampled_from([1, 5, 1000]),
)
def test_suffix_tree_counts_match_reference_for_any_chunk_size(
    rows, depth, chunk_bytes
):
    roots, texts = (pa.array([row[n] for row in rows], pa.string()) for n in range(2))
    counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexing, "STRETCH_BYTES", chunk_bytes)
        for suffixes in Suffixes.of_texts(texts, roots, depth):
            tree = SuffixTree(
                Suffixes.unpack(*suffixes.pack(suffixes.paths[1] % 3)[1:])
            )
            for level in range(depth + 1):
                first_leaves, totals = tree.nodes(level)
                for root, phrase, total in zip(
                    *tree.spell(first_leaves, level), totals
                ):
                    counts[root.as_py(), phrase.as_py().decode()] += total
    assert counts == reference_counts(rows, depth)


def test_paths_stay_distinct_when_key_space_exceeds_64_bits():
    text = " ".join(f"w{n}" for n in [*range(3000), *range(3000)])
    (suffixes,) = Suffixes.of_texts(pa.array([text]), pa.array(["en"]), depth=8)
    assert Counter(SuffixTree(suffixes).nodes(8)[1].tolist()) == {2: 2993, 1: 7}


@pytest.mark.parametrize("budget, planned", [(10**6, 2**15), (150, 2**15), (150, 4)])
def test_counts_are_independent_of_grouping(spark, monkeypatch, budget, planned):
    monkeypatch.setattr(phrase_counts, "MAX_PLANNED_GROUPS", planned)
    rows = [
        ("ab"[n % 2], generate_phrase_text(n, 150) + generate_text(n, 40))
        for n in range(24)
    ]
    expected = [(*key, n) for key, n in reference_counts(rows).items() if n >= 3]
    assert_rows(
        count_phrases(create_texts_df(spark, rows), min_count=3, budget=budget),
        expected,
    )


def test_skewed_prefixes_are_split_to_fit_budget(spark):
    rows = [
        ("en", " ".join(f"hot pair w{n}x{m}" for m in range(500))) for n in range(20)
    ]
    plan = plan_groups(create_texts_df(spark, rows), depth=3, budget=1000)
    roots, texts = map(pa.array, zip(*rows))
    (suffixes,) = Suffixes.of_texts(texts, roots, depth=3)
    groups, prefix_lengths = plan.place(suffixes)
    assert np.bincount(groups).max() <= 1150 and plan.n_groups <= 45
    assert set(prefix_lengths.tolist()) == {1, 2, 3}


def test_duplicate_leaves_are_merged_incrementally():
    (suffixes,) = Suffixes.of_texts(pa.array(["a b"]), pa.array(["en"]), depth=2)
    batch = pa.record_batch(
        suffixes.pack(np.zeros(2, int)), ["group", "root", "paths", "counts"]
    )
    (tree,) = phrase_counts._build_suffix_tree(iter([batch] * 101), budget=2)
    assert tree.leaves.counts.tolist() == [101, 101]


@pytest.mark.parametrize("options", [{}, {"max_words": 4, "min_count": 6, "top": 7}])
def test_collocations_match_reference(spark, options):
    rows = [
        ([None, "en", "und", ""][n % 4], generate_phrase_text(n, 120))
        for n in range(24)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] * 10 + [
        ("rare", "said only once")
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    result_df = mine_collocations(docs_df, **options)
    assert_rows(result_df, reference_collocations(rows, **options))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]


def test_counts_duplicate_rows_and_ignores_extra_columns(spark):
    rows = [
        ("en", "no no no no no no"),
        ("en", None),
        ("en", "to be or not " * 400_000),
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    baseline = reference_collocations(rows, min_count=4)
    expected = [(*row[:3], *(3 * n for n in row[3:7]), row[7]) for row in baseline]
    assert_rows(
        mine_collocations(make_dirty_docs(docs_df, "root", "phrase", "a", "rank")),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "en", " .")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert_rows(mine_collocations(create_df(spark, DOCUMENT_SCHEMA, rows)), [])


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15
    counts = [("en", "x y", freq), ("en", "x", freq), ("en", "y", freq + 1)]
    scored_df = score_phrases(
        create_df(spark, "root string, phrase string, freq long", counts)
    )
    assert_rows(scored_df, [("en", "x y", freq, freq, freq + 1, 999_999)])
