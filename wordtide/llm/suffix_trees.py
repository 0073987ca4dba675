"""Array-backed, word-level suffix trees truncated at a fixed depth.

A suffix is a path of `depth` words from a root, which represents a language. If its clause ends
early, the path is padded with `END_MARKER` so that every suffix ends in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    find_run_offsets,
    from_binary,
    mix64,
    to_binary,
    to_lists,
)
from wordtide.llm.lexing import byte_mask, iter_token_chunks
from wordtide.llm.words import hash_slices

# Clause delimiters, and word delimiters within a clause.
CLAUSE_BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
END_MARKER = b""


@dataclass(frozen=True)
class Suffixes:
    """Dictionary-encoded suffixes with occurrence counts.

    Suffix `i` occurs `counts[i]` times. `paths[0, i]` indexes `roots`, and `paths[1:, i]` indexes
    `words`.
    """

    roots: pa.Array
    words: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(
        cls, texts: pa.Array, roots: pa.Array, depth: int
    ) -> Iterator[Suffixes]:
        """Yield the suffix starting at each word of `texts`, in chunks of bounded size."""
        roots = roots.dictionary_encode()
        for chunk in iter_token_chunks(
            texts, CLAUSE_BREAKS + BLANKS, look_ahead=depth - 1
        ):
            words = pa.concat_arrays(
                [pa.array([END_MARKER]), chunk.tokens]
            ).dictionary_encode()
            breaks = np.flatnonzero(byte_mask(chunk.data, CLAUSE_BREAKS))
            clause_ids = np.pad(
                np.searchsorted(breaks, chunk.starts) + chunk.rows, (0, depth)
            )
            word_ids, n = np.pad(words.indices.to_numpy()[1:], (0, depth)), chunk.n_own
            paths = [roots.indices.to_numpy()[chunk.rows[:n]]]
            for shifted in (slice(offset, offset + n) for offset in range(depth)):
                paths.append(
                    np.where(
                        clause_ids[shifted] == clause_ids[:n], word_ids[shifted], 0
                    )
                )
            yield cls(
                roots.dictionary,
                words.dictionary,
                np.stack(paths),
                np.ones(n, np.int64),
            )

    @classmethod
    def unpack(cls, roots: pa.Array, paths: pa.Array, counts: pa.Array) -> Suffixes:
        """Deserialize suffixes from rows produced by `pack`."""
        roots = roots.dictionary_encode()
        words = pc.split_pattern(paths, b" ").flatten().dictionary_encode()
        count_bytes, offsets = from_binary(counts)
        root_ids = np.repeat(roots.indices.to_numpy(), np.diff(offsets) // 8)
        encoded_paths = np.vstack(
            [root_ids, words.indices.to_numpy().reshape(len(root_ids), -1).T]
        )
        return cls(
            roots.dictionary, words.dictionary, encoded_paths, count_bytes.view("<i8")
        )

    @property
    def depth(self) -> int:
        """The number of words in each path."""
        return len(self.paths) - 1

    def pack(self, groups: np.ndarray) -> list[pa.Array]:
        """Serialize to `(group, root, paths, counts)` columns, with one row per group and root.

        Shuffling one row per suffix would cost several times the size of its words.
        """
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max())), kind="stable"
        )
        groups = groups[order]
        paths = self.paths.take(order, axis=1)
        row_offsets = find_run_offsets(groups, paths[0])
        word_lists = to_lists(
            self.words.take(paths[1:].T.ravel()), row_offsets * self.depth
        )
        return [
            pa.array(groups[row_offsets[:-1]], pa.int32()),
            self.roots.take(paths[0, row_offsets[:-1]]),
            pc.binary_join(word_lists, b" "),
            to_binary(self.counts[order].astype("<i8").view(np.uint8), row_offsets * 8),
        ]

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of each suffix's root and first `k` words, for `k` from 1 to `depth`."""
        hashes = _hash_values(self.roots)[self.paths[0]]
        word_hashes = _hash_values(self.words)
        for word_ids in self.paths[1:]:
            hashes = mix64(hashes) ^ word_hashes[word_ids]
            yield (hashes >> 1).view(np.int64)


class SuffixTree:
    """A suffix tree stored as its sorted `leaves` and the levels at which their paths branch.

    `forks[i]` is the first level at which leaf `i` differs from the previous leaf. The leaves under
    a node are contiguous, and the node's count is the sum of their counts.
    """

    def __init__(self, suffixes: Suffixes) -> None:
        rank = suffixes.paths[0].astype(np.int64)
        n_words = len(suffixes.words)
        for word_ids in suffixes.paths[1:]:
            if rank.max() >= 2**63 // n_words - 1:
                rank = np.unique(rank, return_inverse=True)[1]
            rank = rank * n_words + word_ids
        order = np.argsort(rank)
        run_starts = find_run_offsets(rank[order])[:-1]
        paths = suffixes.paths.take(order[run_starts], axis=1)
        counts = np.add.reduceat(suffixes.counts[order], run_starts)
        self.leaves = replace(suffixes, paths=paths, counts=counts)
        self.forks = np.zeros(len(run_starts), np.int16)
        for level in reversed(range(len(paths))):
            self.forks[1:][paths[level, 1:] != paths[level, :-1]] = level

    def nodes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf index and total count of each node `level` words below a root."""
        first_leaves = np.flatnonzero(self.forks <= level)
        totals = np.add.reduceat(self.leaves.counts, first_leaves)
        end_id = self.leaves.words.index(END_MARKER).as_py()
        is_phrase = (self.leaves.paths[level, first_leaves] != end_id) | (level == 0)
        return first_leaves[is_phrase], totals[is_phrase]

    def spell(self, leaf_indices: np.ndarray, level: int) -> tuple[pa.Array, pa.Array]:
        """Return each given leaf's root and its first `level` words joined by spaces."""
        paths = self.leaves.paths[: level + 1, leaf_indices]
        words = self.leaves.words.take(paths[1:].T.ravel())
        phrases = pc.binary_join(
            to_lists(words, np.arange(len(leaf_indices) + 1) * level), b" "
        )
        return self.leaves.roots.take(paths[0]), phrases


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = from_binary(values)
    return hash_slices(data, offsets[:-1], offsets[1:])
