"""Hashed max-sketches of sparse vectors, and an exact top-k search that uses them for pruning.

The sketch follows Sinnamon (Bruch, Nardini, Ingber and Liberty, 2023). Each term of a document is
hashed to a few cells, and each cell stores the maximum impact hashed to it, quantized to one byte
by rounding up. The minimum over a term's cells is therefore an upper bound on its impact, and a
query's weighted sum of those minima is an upper bound on its score. Sketch width is a power of two
that scales with the document's number of terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    find_run_offsets,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
)
from wordtide.llm.words import hash_slices

# Impacts are integers no greater than this value.
MAX_IMPACT = 1_000_000

CELLS_PER_TERM = 6
_N_HASHES = 3
_IMPACT_PER_LEVEL = -(-MAX_IMPACT // 255)
_RESCORE_BATCH_SIZE = 32


def term_cell_hashes(terms: pa.Array) -> np.ndarray:
    """Return one row of term hashes per hash function. The low bits select a sketch cell."""
    data, offsets = from_binary(terms)
    hashes = hash_slices(data, offsets[:-1], offsets[1:])
    return np.stack([mix64(hashes + seed) for seed in range(_N_HASHES)]).view(np.int64)


def build_sketches(
    cell_hashes: np.ndarray, impacts: np.ndarray, n_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch bytes and offsets for documents with `n_terms` terms each."""
    widths = 2 ** np.ceil(np.log2(CELLS_PER_TERM * n_terms)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    starts = np.repeat(offsets[:-1], n_terms)
    masks = np.repeat(widths - 1, n_terms)
    levels = (-(-impacts // _IMPACT_PER_LEVEL)).astype(np.uint8)
    sketches = np.zeros(offsets[-1], np.uint8)
    for hashes in cell_hashes:
        np.maximum.at(sketches, starts + (hashes & masks), levels)
    return sketches, offsets


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries in compressed sparse row (CSR) format.

    The entries of query `ids[q]` start at `offsets[q]`. Entry `i` has term `terms[places[i]]` and
    weight `weights[i]`.
    """

    ids: np.ndarray
    offsets: np.ndarray
    terms: pa.Array
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> QueryBlock:
        """Build a block from a non-empty table of `(query_id, term, weight)` rows."""
        entries = entries.sort_by("query_id")
        ids = entries["query_id"].to_numpy()
        terms = entries["term"].combine_chunks()
        offsets = find_run_offsets(ids)
        terms = terms.dictionary_encode()
        term_indices = terms.indices.to_numpy()
        weights = entries["weight"].to_numpy()
        return cls(ids[offsets[:-1]], offsets, terms.dictionary, term_indices, weights)


class TopKSearch:
    """Tracks the top `k` documents for each query in a block across all calls to `visit`."""

    def __init__(self, block: QueryBlock, k: int) -> None:
        self._block = block
        self._cells = term_cell_hashes(block.terms)
        self._scores, self._doc_ids = np.zeros((2, len(block.ids), k), np.int64)
        self.n_rescored = 0

    def visit(self, documents: pa.RecordBatch) -> None:
        """Rescore documents by descending upper bound until no bound reaches the top-k threshold.

        A document whose bound equals the `k`th score is rescored, since a smaller id wins the tie.
        """
        bounds = self.upper_bounds(documents["sketch"])
        order = np.argsort(-bounds, axis=1)
        scorer = _ExactScorer(self._block, documents)
        doc_ids = documents["doc_id"].to_numpy()
        for start in range(0, len(doc_ids), _RESCORE_BATCH_SIZE):
            candidates = order[:, start : start + _RESCORE_BATCH_SIZE]
            thresholds = np.maximum(self._scores[:, -1:], 1)
            needs_rescore = np.take_along_axis(bounds, candidates, axis=1) >= thresholds
            if not needs_rescore.any():
                break
            scores = np.zeros(candidates.shape, np.int64)
            scores[needs_rescore] = scorer.of(
                needs_rescore.nonzero()[0], candidates[needs_rescore]
            )
            self.n_rescored += int(needs_rescore.sum())
            needs_update = (scores >= thresholds).any(axis=1)
            self._keep_best(
                needs_update, scores[needs_update], doc_ids[candidates[needs_update]]
            )

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return a score upper bound per query and sketch, sharing term lookups across queries."""
        data, offsets = from_binary(sketches)
        block, widths = self._block, np.diff(offsets)
        levels = np.empty((len(block.terms), len(widths)), np.uint8)
        for width in np.unique(widths).tolist():
            doc_rows = np.flatnonzero(widths == width)
            by_cell = np.lib.stride_tricks.sliding_window_view(data, width)[
                offsets[doc_rows]
            ].T.copy()
            levels[:, doc_rows] = by_cell[self._cells & (width - 1)].min(axis=0)
        query_spans = map(slice, block.offsets, block.offsets[1:])
        sums = [
            block.weights[span] @ levels[block.places[span]] for span in query_spans
        ]
        return np.stack(sums) * _IMPACT_PER_LEVEL

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, document ids and scores of the top matches with a positive score."""
        is_match = self._scores > 0
        return (
            self._block.ids[is_match.nonzero()[0]],
            self._doc_ids[is_match],
            self._scores[is_match],
        )

    def _keep_best(
        self, query_mask: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        scores = np.hstack([self._scores[query_mask], scores])
        doc_ids = np.hstack([self._doc_ids[query_mask], doc_ids])
        top_indices = np.lexsort((doc_ids, -scores))[:, : self._scores.shape[1]]
        self._scores[query_mask] = np.take_along_axis(scores, top_indices, axis=1)
        self._doc_ids[query_mask] = np.take_along_axis(doc_ids, top_indices, axis=1)


class _ExactScorer:
    """Computes exact scores from stored terms, decoding each document lazily on first use."""

    def __init__(self, block: QueryBlock, documents: pa.RecordBatch) -> None:
        self._block, self._documents = block, documents
        self._is_read = np.zeros(documents.num_rows, bool)
        self._impacts = np.zeros((documents.num_rows, len(block.terms)), np.int32)

    def of(self, query_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
        block = self._block
        if len(unread_rows := np.unique(rows[~self._is_read[rows]])):
            self._read(unread_rows)
        sizes = np.diff(block.offsets)[query_indices]
        entries = concat_ranges(block.offsets[query_indices], sizes)
        impacts = self._impacts[np.repeat(rows, sizes), block.places[entries]]
        return np.add.reduceat(
            impacts * block.weights[entries], lengths_to_offsets(sizes)[:-1]
        )

    def _read(self, rows: np.ndarray) -> None:
        terms = pc.split_pattern(self._documents["terms"].take(rows), b" ").flatten()
        term_indices = pc.index_in(terms, self._block.terms).fill_null(-1).to_numpy()
        impacts, offsets = from_binary(self._documents["impacts"].take(rows))
        in_query = term_indices >= 0
        doc_rows = rows[row_numbers(np.diff(offsets) // 4)]
        self._impacts[doc_rows[in_query], term_indices[in_query]] = impacts.view("<i4")[
            in_query
        ]
        self._is_read[rows] = True
