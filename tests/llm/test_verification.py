"""Tests for verifying candidate pairs against the shingle union of each connected component."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wordtide.llm.pigeonhole import SimilarityOptions
from wordtide.llm.verification import DocumentBlock, verify

UNIGRAM_SIMILARITY = SimilarityOptions(percent=60, shingle_words=1)
SET_STRATEGY = st.frozensets(st.sampled_from("abcdefgh"), min_size=1)


def rows(word_sets, first_id=0, **extra_columns):
    ids = list(range(first_id, first_id + len(word_sets)))
    return pa.record_batch(
        {
            "doc_id": ids,
            "text": [" ".join(s).encode() for s in word_sets],
            **extra_columns,
        }
    )


@settings(deadline=None)
@given(
    st.lists(SET_STRATEGY, min_size=8, max_size=14),
    st.lists(SET_STRATEGY, min_size=1, max_size=4),
)
def test_emits_one_edge_per_component_with_a_matching_candidate(block_sets, probe_sets):
    # Each probe adds a candidate, so the per-component shingle unions grow between probes.
    candidates = [range(3 - i, len(block_sets)) for i in range(len(probe_sets))]
    partners = [
        [{"doc_id": n, "component_id": n % 2} for n in doc_ids]
        for doc_ids in candidates
    ]
    batches = verify(
        UNIGRAM_SIMILARITY,
        rows(block_sets),
        iter([rows(probe_sets, 100, partners=partners)]),
    )
    actual_edges = {edge for columns in batches for edge in zip(*columns)}
    valid_edges = {
        (n, 100 + i, len(probe & block_sets[n]) / len(probe | block_sets[n]))
        for i, probe in enumerate(probe_sets)
        for n in candidates[i]
        if 100 * len(probe & block_sets[n]) >= 60 * len(probe | block_sets[n])
    }
    assert actual_edges <= valid_edges
    component_matches = sorted((a % 2, b) for a, b, _ in actual_edges)
    assert component_matches == sorted({(a % 2, b) for a, b, _ in valid_edges})


def test_prunes_entire_component_for_probe_just_below_threshold():
    shared_words = [f"w{n}" for n in range(100)]
    block = DocumentBlock(
        UNIGRAM_SIMILARITY, rows([[*shared_words, f"own{n}"] for n in range(500)])
    )
    members = list(range(500))
    below_threshold, above_threshold = (
        UNIGRAM_SIMILARITY.shingles(" ".join(shared_words[:n]).encode())
        for n in (60, 61)
    )
    assert block.within_reach(below_threshold, 0, members) == []
    assert block.within_reach(above_threshold, 0, members) == members
