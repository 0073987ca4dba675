"""Test that sequence packing is valid, lossless and at least as compact as best-fit decreasing."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import create_df, collect_sorted_rows
from wordtide.llm.bin_evolution import Island, best_fit, lower_bound
from wordtide.llm.packing import (
    EvolutionOptions,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from wordtide.llm.tokenizing import vocabulary_path


def reference_best_fit(lengths, capacity):
    """Run best-fit bin packing and return the remaining capacity of each bin."""
    remaining = []
    for length in lengths:
        min_free = min((free for free in remaining if free >= length), default=None)
        if min_free is None:
            remaining.append(capacity - length)
        else:
            remaining[remaining.index(min_free)] -= length
    return remaining


def generate_triplet_lengths(n_bins):
    """Generate `n_bins` triplets of lengths summing to 1000, a hard case for greedy heuristics."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_matches_reference():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    loads = np.bincount(best_fit(lengths.tolist(), np.empty(0, int), 100), lengths)
    assert sorted(100 - loads) == sorted(reference_best_fit(lengths, 100))


def test_lower_bound_matches_known_values():
    cases = {(5, 5, 5): 2, (6, 6, 6): 3, (7, 7, 4, 4, 4): 4, (7, 3): 1, (10, 1): 2}
    assert {case: lower_bound(np.array(case), 10) for case in cases} == cases


def test_crossover_assigns_each_item_once_and_inherits_whole_donor_bins():
    lengths = generate_triplet_lengths(30)
    island = Island(lengths, 1000, (0,))
    receiver = island.founders(1)[0]
    optimal_donor = np.tile(np.arange(30, dtype=np.int32), 3)
    for _ in range(50):
        child = island.cross(receiver, optimal_donor)
        loads = np.bincount(child, lengths)
        assert 0 < loads.min() and loads.max() <= 1000
        assert ((child[:30] == child[30:60]) & (child[:30] == child[60:])).any()


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(120).tolist()
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces_df = create_df(spark, "doc_id long, piece int, length long", rows)
    options = EvolutionOptions(shard_size=200, generations=30)
    packed_df = place_pieces(pieces_df, 1000, options)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        place_pieces(pieces_df.repartition(5), 1000, options)
    )
    packed_rows = packed_df.collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    assert count_sequences(packed_rows, 1000) < len(
        reference_best_fit(sorted(lengths)[::-1], 1000)
    )


def test_sequences_preserve_all_token_ids(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(1, 60)),
        generate_text(0, 20_000),
    ]
    texts += [" a" * (size - 1) for size in (capacity, capacity + 1, 2 * capacity)]
    docs_df = make_dirty_docs(
        documents(spark, texts), "length", "rank", "island", "ids"
    )
    packed_df = pack_documents(
        docs_df, path, end_id=0, capacity=capacity, keep_ids=True
    )
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    lengths = sorted((piece.length for piece in pieces), reverse=True)
    assert count_sequences(pieces, capacity) <= len(
        reference_best_fit(lengths, capacity)
    )

    reconstructed = defaultdict(list)
    for piece in pieces:
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.length == capacity or piece.piece == 0
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
        reconstructed[piece.doc_id] += token_ids
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    assert reconstructed == {
        n: encoding.ids + [0] for n, encoding in enumerate(encodings)
    }


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_documents(
        documents(spark, []), vocabulary_path("byte_bpe_50k.json"), 0
    )
    assert packed_df.collect() == []
