"""Vectorized whitespace tokenization and 64-bit hashing of word n-grams.

A word is a maximal run of characters other than space and U+0009 to U+000D. This matches the
behavior of `bytes.split` on UTF-8 text.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    find_true_runs,
)

# Any odd number works as the polynomial hash base, since it is invertible modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` slice in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[start] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            ^ mix64(remaining)
        )

    lengths = ends - starts
    hashes = hash_chunk(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = hash_chunk(
        starts[slice_indices] + chunk_offsets, lengths[slice_indices] - chunk_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


class Words:
    """A tokenized text column, with words indexed across all texts. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words starting at `offsets[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = from_binary(texts)
        self.starts, self.ends = find_true_runs(
            ~is_whitespace(self.data), self.byte_offsets
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def hash_runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the n-gram of `length` words at each `start` index, in constant time per n-gram."""
        prefix_sums, inverse_powers = self._prefixes
        return mix64(
            (prefix_sums[start + length] - prefix_sums[start]) * inverse_powers[start]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of each `width`-word sliding window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return row_numbers(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def excerpt(self, start: int, end: int) -> bytes:
        """Return the text from word `start` (inclusive) to word `end` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()

    @cached_property
    def _prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers
