"""Vector search within a single shard using adaptive dimension sampling (Gao and Long 2023).

After a random rotation, any subset of coordinates is an unbiased sample of the whole vector. The
partial distance over a candidate's first column blocks therefore estimates its full distance, and
a hypothesis test prunes it as soon as it is very unlikely to beat the query's current k-th best
result. Only candidates that pass every test are scored exactly, using the original vectors.

Inner product thresholds are converted to distances between unit vectors: q.x > t if and only if
the squared distance between q/|q| and x/|x| is below 2 - 2t/(|q||x|).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    find_run_offsets,
    from_lists,
    lengths_to_offsets,
    row_numbers,
)
from wordtide.llm.tasks import Batches, Columns

RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Pruning thresholds are tightened after each page of an inverted list.
_PAGE_ROWS = 256
_QUERY_BATCH_SIZE = 1024
_MAX_CELLS_PER_BATCH = 2**19
# Allows for float32 rounding error so that ties are not pruned.
_ROUNDING_TOLERANCE = 1e-4


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of vectors with the same dimension to a float64 matrix."""
    return from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit rows and their original L2 norms, prescaling to avoid overflow or underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return (matrix / max_abs / scaled_norms).astype(np.float32), (
        scaled_norms * max_abs
    ).ravel()


@dataclass(frozen=True, eq=False)
class DimensionScan:
    """Finds each query's top `k`, pruning with a margin of `significance` standard deviations."""

    rotation: np.ndarray
    k: int
    significance: float

    def search_shard(
        self, vectors: pa.RecordBatch, queries: Batches
    ) -> Iterator[Columns]:
        """Search one shard and yield each query's top matches in `RESULT_SCHEMA`.

        Both inputs have columns `(vec_id, embedding, lists)`, where `lists` holds the inverted
        lists a query probes or the list a vector belongs to. Queries also have a `floor`: a score
        that at least `k` results elsewhere are known to reach.
        """
        list_ids, _ = from_lists(vectors["lists"])
        order = np.lexsort([vectors["vec_id"].to_numpy(), list_ids])
        shard = self.lay_out(vectors.take(order))
        list_ids = list_ids[order]
        offsets = find_run_offsets(list_ids)
        pages = [
            (list_idx, slice(start, min(start + _PAGE_ROWS, list_end)))
            for list_idx, (list_start, list_end) in enumerate(zip(offsets, offsets[1:]))
            for start in range(list_start, list_end, _PAGE_ROWS)
        ]
        for batch in queries:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                phases = _get_probe_phases(query_batch, list_ids[offsets[:-1]])
                top_k = _TopK(query_batch["floor"], self.k)
                yield self._search(
                    self.lay_out(query_batch), phases, top_k, shard, pages
                )

    def lay_out(self, batch: pa.RecordBatch) -> ColumnBlocks:
        """Normalise and rotate the vectors, then split them into contiguous column blocks."""
        embeddings = as_matrix(batch["embedding"])
        unit_vectors, norms = normalize_rows(embeddings)
        blocks = np.split(unit_vectors @ self.rotation, self._block_ends()[:-1], axis=1)
        blocks = [np.ascontiguousarray(block) for block in blocks]
        return ColumnBlocks(batch["vec_id"].to_numpy(), embeddings, norms, blocks)

    def survivors(
        self,
        queries: ColumnBlocks,
        active_idx: np.ndarray,
        min_scores: np.ndarray,
        page: ColumnBlocks,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the query and vector indices of unpruned pairs, and the total block read count."""
        with np.errstate(all="ignore"):
            max_distance = 2 - 2 * np.outer(
                min_scores / queries.lengths[active_idx], 1 / page.lengths
            )
            max_distance = max_distance.astype(np.float32)
        first_limit, *limits = self._limits()
        query_block = queries.blocks[0][active_idx]
        vec_block = page.blocks[0]
        distance = (
            (query_block**2).sum(1)[:, None]
            + (vec_block**2).sum(1)
            - 2 * query_block @ vec_block.T
        )
        unpruned = np.flatnonzero(
            ~(distance > max_distance * first_limit + _ROUNDING_TOLERANCE)
        )
        query_idx = active_idx[unpruned // len(vec_block)]
        vec_idx = unpruned % len(vec_block)
        n_reads = distance.size
        distance = distance.take(unpruned)
        max_distance = max_distance.take(unpruned)
        for query_block, vec_block, limit in zip(
            queries.blocks[1:], page.blocks[1:], limits
        ):
            n_reads += len(query_idx)
            for batch in _parts(len(query_idx), query_block.shape[1]):
                diffs = query_block.take(query_idx[batch], axis=0) - vec_block.take(
                    vec_idx[batch], axis=0
                )
                distance[batch] += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = np.flatnonzero(
                ~(distance > max_distance * limit + _ROUNDING_TOLERANCE)
            )
            query_idx = query_idx[unpruned]
            vec_idx = vec_idx[unpruned]
            distance = distance[unpruned]
            max_distance = max_distance[unpruned]
        return query_idx, vec_idx, n_reads

    def _search(
        self,
        queries: ColumnBlocks,
        phases: np.ndarray,
        top_k: _TopK,
        shard: ColumnBlocks,
        pages: list,
    ) -> Columns:
        # Probe each query's most promising list first to tighten its pruning threshold early.
        for phase in (1, 2):
            for list_idx, rows in pages:
                active_idx = np.flatnonzero(phases[:, list_idx] == phase)
                page = shard.page(rows)
                if not len(active_idx):
                    continue
                query_idx, vec_idx, _ = self.survivors(
                    queries, active_idx, top_k.scores[active_idx, -1], page
                )
                is_not_self = queries.ids[query_idx] != page.ids[vec_idx]
                query_idx = query_idx[is_not_self]
                vec_idx = vec_idx[is_not_self]
                scores = np.empty(len(query_idx))
                for batch in _parts(len(query_idx), len(self.rotation)):
                    products = (
                        queries.originals[query_idx[batch]]
                        * page.originals[vec_idx[batch]]
                    )
                    scores[batch] = products.sum(axis=1)
                top_k.offer(query_idx, page.ids[vec_idx], scores)
        query_idx, rank = np.nonzero(top_k.is_real)
        return (
            queries.ids[query_idx],
            top_k.ids[query_idx, rank],
            top_k.scores[query_idx, rank],
        )

    def _block_ends(self) -> np.ndarray:
        dimension = len(self.rotation)
        width = max(16, dimension // 16)
        return np.append(np.arange(width, dimension, width), dimension)

    def _limits(self) -> list[float]:
        """Return an upper confidence bound on the fraction of squared distance up to each block.

        For d out of D columns, that fraction follows a Beta(d/2, (D - d)/2) distribution.
        """
        n_sampled = self._block_ends()
        dimension = len(self.rotation)
        rel_std = np.sqrt(2 * (dimension - n_sampled) / (n_sampled * (dimension + 2)))
        return np.minimum(
            1, n_sampled / dimension * (1 + self.significance * rel_std)
        ).tolist()


@dataclass(frozen=True, eq=False)
class ColumnBlocks:
    """Vectors, their norms, and their rotated unit vectors split into column `blocks`."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    def page(self, rows: slice) -> ColumnBlocks:
        """Return a zero-copy view of a contiguous range of vectors."""
        blocks = [block[rows] for block in self.blocks]
        return ColumnBlocks(
            self.ids[rows], self.originals[rows], self.lengths[rows], blocks
        )


class _TopK:
    """Tracks each query's top `k` results, ordered by descending score and then ascending id.

    Unfilled slots are placeholders that hold the query's minimum score.
    """

    def __init__(self, min_scores: pa.Array, k: int) -> None:
        self.scores = np.repeat(min_scores.to_numpy()[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)
        self.is_real = np.zeros(self.scores.shape, bool)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx, n_candidates = np.unique(query_idx, return_counts=True)
        k = self.scores.shape[1]
        tables = self.scores, self.ids, self.is_real
        candidates = scores, ids, np.ones(len(ids), bool)
        merged = [
            np.append(table[updated_idx], new) for table, new in zip(tables, candidates)
        ]
        order = np.lexsort(
            [merged[1], -merged[0], np.append(updated_idx.repeat(k), query_idx)]
        )
        top_idx = order[lengths_to_offsets(n_candidates + k)[:-1, None] + np.arange(k)]
        for table, values in zip(tables, merged):
            table[updated_idx] = values[top_idx]


def _get_probe_phases(
    queries: pa.RecordBatch, shard_list_ids: np.ndarray
) -> np.ndarray:
    """Return a phase per query and list: 1 for its first probe in this shard, 2 for later probes.

    Lists that the query does not probe get 0.
    """
    list_ids, offsets = from_lists(queries["lists"])
    in_shard = np.isin(list_ids, shard_list_ids)
    query_idx = row_numbers(np.diff(offsets))[in_shard]
    phases = np.zeros((queries.num_rows, len(shard_list_ids)), np.int8)
    phases[query_idx, np.searchsorted(shard_list_ids, list_ids[in_shard])] = 2 - (
        np.diff(query_idx, prepend=-1) > 0
    )
    return phases


def _parts(n_pairs: int, width: int) -> Iterator[slice]:
    batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
    return (slice(start, start + batch_size) for start in range(0, n_pairs, batch_size))
