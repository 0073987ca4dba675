"""A tokenization cache that avoids re-encoding repeated words.

A subword model never merges characters across certain boundaries, such as the start of a word.
Texts are split into chunks at those boundaries, and only cache misses are sent to the model. This
produces the same token ids as encoding whole texts, at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    to_binary,
    to_lists,
)

# Each batch scans the whole cache, so use larger batches than elsewhere to amortise the cost.
ENCODE_BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 64 * 2**20
_CHUNKS_PER_CALL = 10_000


class ChunkCache:
    """Encodes texts, caching the token ids that `encode_chunks` returns for each chunk.

    `find_boundaries` returns a mask of the byte positions where a chunk may start.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_chunks: Callable[[list[str]], Iterable[list[int]]],
    ) -> None:
        self._may_cut = find_boundaries
        self._encode = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return each text's token ids, appending `end_id` if given. Nulls are treated as empty."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.append(self._may_cut(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()

        slots = self._slots(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        token_counts = (self._offsets[slots + 1] - self._offsets[slots])[chunk_indices]
        ids = self._ids[
            concat_ranges(self._offsets[slots][chunk_indices], token_counts)
        ]
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        if end_id is None:
            return to_lists(ids, offsets)
        return to_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _slots(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding and inserting any cache misses."""
        self._make_room()
        matches = pc.index_in(self._chunks, value_set=distinct_chunks)
        slots = np.full(len(distinct_chunks), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(distinct_chunks.take(misses))
        release_memory()
        return slots

    def _add(self, chunks: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for batch in batched(chunks.cast(pa.string()).to_pylist(), _CHUNKS_PER_CALL):
            encoded = list(self._encode(list(batch)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            offsets.append(
                offsets[-1][-1] + np.cumsum([len(token_ids) for token_ids in encoded])
            )
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent words tend to be cached first."""
        while (
            self._chunks.nbytes + self._ids.nbytes + 8 * len(self._chunks) > CACHE_BYTES
        ):
            n_retained = len(self._chunks) // 2
            self._chunks, self._offsets = (
                self._chunks[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
