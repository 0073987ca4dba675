"""Word-level relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel 2010), keeping long factors.

A document is parsed from left to right. At each position, the longest word sequence found in the
reference becomes a factor and parsing resumes after it; matches shorter than a window are literals.
A purely greedy parse would miss a duplicate window that crosses the end of a factor, so windows
crossing each boundary are also looked up, and the last match starts the next factor.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from wordtide.llm.tasks import Batches, Columns, text_batches
from wordtide.llm.words import Words

FACTORS_SCHEMA = "doc_id long, start int, length int, source_id long, source_start int"

# Windows with more occurrences than this (e.g. in tables) use a suffix array, not a linear scan.
_COMPARED_ONE_BY_ONE = 16


def factor_block(
    window: int, references: pa.RecordBatch, targets: Batches
) -> Iterator[Columns]:
    """Factorize `(doc_id, first_word, text)` excerpts against those of earlier documents.

    Yields columns matching `FACTORS_SCHEMA`.
    """
    block = ReferenceBlock(references, window)
    for batch in text_batches(targets):
        if factors := list(block.factor(batch)):
            yield list(zip(*factors))


class ReferenceBlock:
    """An index of reference excerpts, sorted by window hash (seed) and then by `doc_id`."""

    def __init__(self, excerpts: pa.RecordBatch, window: int) -> None:
        excerpts = excerpts.sort_by("doc_id")
        self._window = window
        self._words = words = Words(excerpts["text"])
        excerpt_rows, window_starts = words.windows(window)
        seeds = words.hash_runs(window_starts, window)
        order = np.argsort(seeds, kind="stable")
        self._seeds = seeds[order]
        self._places = window_starts[order]
        self._excerpts = excerpt_rows[order]
        self._doc_ids = excerpts["doc_id"].to_numpy()[self._excerpts]
        self._shifts = excerpts["first_word"].to_numpy() - words.offsets[:-1]

    def factor(
        self, targets: pa.RecordBatch
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield factors covering every target window found in an earlier document of this block."""
        words = Words(targets["text"])
        doc_ids = targets["doc_id"].to_numpy()
        target_rows, window_starts = words.windows(self._window)
        seeds = words.hash_runs(window_starts, self._window)
        slots = np.minimum(np.searchsorted(self._seeds, seeds), len(self._seeds) - 1)
        is_hit = (self._seeds[slots] == seeds) & (
            self._doc_ids[slots] < doc_ids[target_rows]
        )
        hit_starts = window_starts[is_hit]
        slots = slots[is_hit]
        bounds = np.searchsorted(hit_starts, words.offsets)
        shifts = targets["first_word"].to_numpy() - words.offsets[:-1]

        for row, doc_id in enumerate(doc_ids.tolist()):
            row_slice = slice(bounds[row], bounds[row + 1])
            starts = hit_starts[row_slice].tolist()
            row_slots = slots[row_slice].tolist()
            next_hit = 0
            covered_end = 0
            while next_hit < len(starts):
                # Use the last window starting at or before the boundary, else the first after it.
                hit = max(next_hit, bisect_right(starts, covered_end) - 1)
                start = starts[hit]
                suffix_range = range(start, words.offsets[row + 1])
                slot, length = self._longest(
                    words, suffix_range, row_slots[hit], doc_id
                )
                if length < self._window:
                    del starts[hit], row_slots[hit]
                    continue
                source_start = self._places[slot] + self._shifts[self._excerpts[slot]]
                yield doc_id, start + shifts[row], length, self._doc_ids[
                    slot
                ], source_start
                covered_end = start + length
                next_hit = bisect_right(starts, covered_end - self._window)

    def _longest(
        self, words: Words, suffix_range: range, slot: int, doc_id: int
    ) -> tuple[int, int]:
        """Return the slot and length of the longest earlier match sharing the seed at `slot`.

        Matches are measured on word hashes, then verified against the words to catch collisions.
        """
        target_hashes = words.hashes[suffix_range.start : suffix_range.stop]
        end_slot = self._seeds.searchsorted(self._seeds[slot], "right")
        candidates = range(
            slot, slot + self._doc_ids[slot:end_slot].searchsorted(doc_id)
        )
        if len(candidates) > _COMPARED_ONE_BY_ONE:
            candidates = self._neighbours(
                self._suffix_order[slot:end_slot], target_hashes, doc_id
            )
        lengths = [
            _common_prefix_length(target_hashes, self._suffix(candidate))
            for candidate in candidates
        ]
        length = max(lengths)
        best_slot = candidates[lengths.index(length)]
        if length < self._window:
            return best_slot, length

        reference_start = self._places[best_slot]
        target_text = words.excerpt(suffix_range.start, suffix_range.start + length)
        reference_text = self._words.excerpt(reference_start, reference_start + length)
        if target_text != reference_text:
            word_pairs = enumerate(zip(target_text.split(), reference_text.split()))
            length = next(
                (i for i, (left, right) in word_pairs if left != right), length
            )
        return best_slot, length

    def _neighbours(
        self, sorted_slots: np.ndarray, target_hashes: np.ndarray, doc_id: int
    ) -> list[int]:
        """Return the nearest earlier-document slot on each side of the target in suffix order."""

        def is_at_or_after_target(slot: int) -> bool:
            suffix = self._suffix(slot)
            n = _common_prefix_length(target_hashes, suffix)
            return n == len(target_hashes) or (
                n < len(suffix) and suffix[n] > target_hashes[n]
            )

        insertion_point = bisect_left(sorted_slots, True, key=is_at_or_after_target)
        nearest = []
        for side_slots in (
            sorted_slots[:insertion_point][::-1],
            sorted_slots[insertion_point:],
        ):
            index = _find_first_index(
                len(side_slots), lambda chunk: self._doc_ids[side_slots[chunk]] < doc_id
            )
            nearest += side_slots[index : index + 1].tolist()
        return nearest

    def _suffix(self, slot: int) -> np.ndarray:
        end = self._words.offsets[self._excerpts[slot] + 1]
        return self._words.hashes[self._places[slot] : end]

    @cached_property
    def _suffix_order(self) -> np.ndarray:
        """The slots sorted by seed and then by suffix, computed by prefix doubling."""
        words = self._words
        suffix_lengths = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.starts)
        )
        keys, n_ranks, prefix_length = words.hashes, 0, 1
        while len((unique_result := np.unique(keys, return_inverse=True))[0]) > n_ranks:
            n_ranks = len(unique_result[0])
            ranks = unique_result[1] + 1
            keys = ranks * (n_ranks + 1) + np.where(
                suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
            )
            prefix_length *= 2
        return np.lexsort([ranks[self._places], self._seeds])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return _find_first_index(
        min(len(left), len(right)), lambda chunk: left[chunk] != right[chunk]
    )


def _find_first_index(size: int, predicate: Callable[[slice], np.ndarray]) -> int:
    """Return the first index below `size` that satisfies `predicate`, or `size` if none does.

    Chunks grow exponentially, so the running time is proportional to the returned index.
    """
    start = 0
    while start < size:
        end = min(size, 4 * start + 128)
        mask = predicate(slice(start, end))
        if mask[offset := int(mask.argmax())]:
            return start + offset
        start = end
    return size
