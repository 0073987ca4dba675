"""Partition-based signatures for an exact Jaccard similarity join (Deng, Li, Wen and Feng 2015).

Shingles are hashed into segments, whose number depends on the set's size band. Two similar sets
differ in at most H shingles. Each segment of a set is assigned a *probe level* of 0, 1 or 2 such
that the levels sum to H + 1. By the pigeonhole principle, a similar set then differs in some
segment by less than that segment's level. Level 1 probes for an identical segment subset, and
level 2 also probes for subsets one deletion apart. Any such allocation finds every match, so each
set uses the one with the shortest posting lists.

Each level increment adds a probe, and a set's probes are *ranked* by ascending cost. H depends on
both set sizes, so the probe with rank `t` only considers candidates large enough that H is at
least `t`. The most expensive probes therefore prune the most candidates.

A pair is compared in the band of its smaller set. The larger set is a *guest* there if it belongs
to the next band up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    find_run_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_structured_array,
    row_numbers,
)
from wordtide.llm.tasks import Batches, Columns, align_batches_to_groups
from wordtide.llm.words import Words

# Bit flags for an entry's role. Entries with equal keys match if they share neither flag.
GUEST, DELETION = 1, 2
# A witness is a placeholder sent to a hot key's bucket for the entries held back on the map side.
_WITNESS_FLAG = 4
_MATCHES = np.array(
    [[left & right == 0 for right in range(4)] for left in range(4)], np.int32
)
_FREQUENT_KEY_THRESHOLD = 16

# Using more than H + 1 segments lets a set skip those that are empty or hold only boilerplate.
_SPARE_SEGMENT_RATIO = 0.2

# A posting probes for subsets at rank `subset_turn` and for deletions at rank `deletion_turn`.
NEVER = -1
POSTINGS_SCHEMA = """key long, doc_id long, size int, role tinyint, subset_turn int, deletion_turn int,
    popularity float"""


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for matching texts whose shingle sets have a Jaccard similarity >= `percent`.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words forms a single
    shingle. A text with no words has an empty set and never matches.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set of a UTF-8 text."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, n_common: int, size: int, other_size: int) -> bool:
        """Return whether two sets sharing `n_common` shingles meet the Jaccard threshold."""
        return 100 * n_common >= self.percent * (size + other_size - n_common)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the set sizes."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx = row_numbers(counts)
        hashes = words.hash_runs(
            concat_ranges(words.offsets[:-1], counts), widths[text_idx]
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        distinct_idx = find_run_offsets(text_idx, hashes)[:-1]
        return hashes[distinct_idx], np.bincount(
            text_idx[distinct_idx], minlength=len(counts)
        )

    def is_guest_below(self, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the sets that may have a match in the next lower size band."""
        return -(-sizes * self.percent // 100) < self._band_starts[self._band(sizes, 0)]

    def n_segments(self, sizes: np.ndarray, as_guest: np.ndarray | int) -> np.ndarray:
        """Return the number of segments each set is partitioned into."""
        max_size = self._band_starts[self._band(sizes, as_guest) + 1] - 1
        return (
            np.ceil(self.tolerance(max_size, 0) * (1 + _SPARE_SEGMENT_RATIO)).astype(
                np.int64
            )
            + 1
        )

    def tolerance(self, sizes: np.ndarray, as_guest: np.ndarray | int) -> np.ndarray:
        """Return H, the maximum symmetric difference between each set and a match in the band."""
        lower_band_max = self._band_starts[self._band(sizes, 0)] - 1
        max_match_size = np.where(as_guest, lower_band_max, sizes * 100 // self.percent)
        return (sizes + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def segment_sums(
        self, hashes: np.ndarray, sizes: np.ndarray, as_guest: int
    ) -> tuple:
        """Return the segment count per set, signature per segment and segment index per shingle.

        A signature is a sum of the subset's hashes, so deleting a shingle is a subtraction.
        """
        counts = self.n_segments(sizes, as_guest)
        set_idx = row_numbers(sizes)
        local_segment = (hashes % counts.astype(np.uint64)[set_idx]).astype(np.int64)
        segment_idx = lengths_to_offsets(counts)[set_idx] + local_segment
        sums = mix64(concat_ranges(self._band(sizes, as_guest) << 40, counts))
        np.add.at(sums, segment_idx, hashes)
        return counts, sums, segment_idx

    def _band(self, sizes: np.ndarray, as_guest: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._band_starts, sizes, "right") - 1 - as_guest

    @cached_property
    def _band_starts(self) -> np.ndarray:
        """Lower bounds of the size bands, spaced so matching sets are at most one band apart."""
        starts = [0, 1]
        while starts[-1] < 2**33:
            starts.append(starts[-1] * 100 // min(self.percent, 80) + 1)
        return np.array(starts)


@dataclass(frozen=True)
class SharedSubsetCounter:
    """Counts the segment subsets that each set shares with any other, by grouping on signature.

    A set that shares fewer than `needed` has H + 1 level-1 probes with no hits. It cannot have a
    match, so indexing and deletion signatures are skipped. In most corpora this prunes most sets.
    """

    similarity: SimilarityOptions
    entry = np.dtype(
        [("key", "i8"), ("doc_id", "i8"), ("needed", "i4"), ("role", "i1")]
    )
    result = np.dtype(
        [("doc_id", "i8"), ("needed", "i4"), ("role", "i1"), ("shared", "i4")]
    )

    def entries(self, docs: pa.RecordBatch) -> np.ndarray:
        """Build subset entries from `(doc_id, text)` for each band in which a set may match."""
        hashes, all_sizes = self.similarity.hashed_sets(docs["text"])
        parts = []
        for role, mask in enumerate(
            [all_sizes > 0, self.similarity.is_guest_below(all_sizes)]
        ):
            sizes = all_sizes[mask]
            doc_ids = docs["doc_id"].to_numpy()[mask]
            counts, sums, _ = self.similarity.segment_sums(
                hashes[mask.repeat(all_sizes)], sizes, role
            )
            min_shared = counts - self.similarity.tolerance(sizes, role)
            fields = doc_ids.repeat(counts), min_shared.repeat(counts), role
            parts.append(to_structured_array(self.entry, sums.view(np.int64), *fields))
        return np.concatenate(parts)

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to_shuffle, frequent = _split_frequent_keys(entries)
        return to_shuffle, self._count(frequent)

    def settle(self, entries: np.ndarray) -> np.ndarray:
        entries, n_exact, n_near = _count_matches(entries)
        return self._count(
            entries[(n_exact + n_near > 0) & (entries["role"] < _WITNESS_FLAG)]
        )

    def _count(self, shared: np.ndarray) -> np.ndarray:
        shared = shared.take(np.lexsort([shared["role"], shared["doc_id"]]))
        offsets = find_run_offsets(shared["doc_id"], shared["role"])
        sets = shared.take(offsets[:-1])
        return to_structured_array(
            self.result, sets["doc_id"], sets["needed"], sets["role"], np.diff(offsets)
        )


@dataclass(frozen=True)
class ProbeAllocator:
    """Allocates probes based on the posting list lengths of each set's subsets and deletions.

    Each result counts the matches that level 1 would find (`same`) and those that level 2 would
    add (`near`). For frequent keys these are estimates, which only affect the allocation. Entries
    are dropped only if they are known to have no matches.
    """

    similarity: SimilarityOptions
    entry = np.dtype(
        [
            ("key", "i8"),
            ("doc_id", "i8"),
            ("size", "i4"),
            ("segment", "i4"),
            ("role", "i1"),
        ]
    )
    result = np.dtype([*entry.descr, ("same", "i4"), ("near", "i4")])

    def entries(self, docs: pa.RecordBatch) -> np.ndarray:
        """Build subset and deletion entries from `(doc_id, text, at_home, as_guest)` rows."""
        all_hashes, all_sizes = self.similarity.hashed_sets(docs["text"])
        parts = []
        for role, flag_col in enumerate(["at_home", "as_guest"]):
            mask = docs[flag_col].to_numpy(zero_copy_only=False)
            sizes = all_sizes[mask]
            doc_ids = docs["doc_id"].to_numpy()[mask]
            hashes = all_hashes[mask.repeat(all_sizes)]
            counts, sums, segment_idx = self.similarity.segment_sums(
                hashes, sizes, role
            )
            fields = (
                doc_ids.repeat(counts),
                sizes.repeat(counts),
                concat_ranges(0, counts),
                role,
            )
            subsets = to_structured_array(self.entry, sums.view(np.int64), *fields)
            deletions = subsets.take(segment_idx)
            deletions["key"] -= hashes.view(np.int64)
            deletions["role"] |= DELETION
            parts += [subsets, deletions]
        return np.concatenate(parts)

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to_shuffle, frequent = _split_frequent_keys(entries)
        frequent, n_exact, n_near = _count_matches(frequent)
        is_subset = frequent["role"] & DELETION == 0
        return to_shuffle, self._results(
            frequent,
            _FREQUENT_KEY_THRESHOLD * n_exact + is_subset,
            _FREQUENT_KEY_THRESHOLD * n_near + 1,
        )

    def settle(self, entries: np.ndarray) -> np.ndarray:
        return self._results(*_count_matches(entries))

    def allocate(self, batches: Batches) -> Iterator[Columns]:
        """Yield `POSTINGS_SCHEMA` columns for the sets with at least one probe hit.

        The input batches must contain results sorted by `doc_id`.
        """
        for batch in align_batches_to_groups(batches, "doc_id"):
            rows = to_structured_array(
                self.result, *(column.to_numpy() for column in batch.columns)
            )
            rows = rows.take(
                np.lexsort([rows["segment"], rows["role"] & GUEST, rows["doc_id"]])
            )
            segment_offsets = find_run_offsets(
                rows["doc_id"], rows["role"] & GUEST, rows["segment"]
            )
            n_exact, n_near = (
                np.add.reduceat(rows[name], segment_offsets[:-1])
                for name in ("same", "near")
            )
            segments = rows.take(segment_offsets[:-1])
            set_offsets = find_run_offsets(segments["doc_id"], segments["role"] & GUEST)
            sizes_and_roles = (
                segments["size"][set_offsets[:-1]].astype(np.int64),
                segments["role"][set_offsets[:-1]] & GUEST,
            )

            # Segments without results have no matches, so their probes cost nothing and rank first.
            n_segments = self.similarity.n_segments(*sizes_and_roles)
            n_matched = np.diff(set_offsets)
            set_idx = row_numbers(n_matched)
            ranks = (
                rank_steps_by_cost(n_exact, n_near, n_matched)
                + 2 * (n_segments - n_matched)[set_idx, None]
            )
            ranks[
                ranks > self.similarity.tolerance(*sizes_and_roles)[set_idx, None]
            ] = NEVER
            has_hits = (
                (ranks != NEVER) & (np.column_stack([n_exact, n_near]) > 0)
            ).any(axis=1)
            has_candidates = np.logical_or.reduceat(has_hits, set_offsets[:-1])
            popularity = np.float32(
                np.add.reduceat(np.log1p(n_exact), set_offsets[:-1]) / n_segments
            )

            segment_idx, is_deletion = (
                row_numbers(np.diff(segment_offsets)),
                rows["role"] >= DELETION,
            )
            exact_rank, near_rank = ranks[segment_idx].T
            columns = (
                *(rows[name] for name in ("key", "doc_id", "size", "role")),
                np.where(is_deletion, near_rank, exact_rank),
                np.where(is_deletion, NEVER, near_rank),
                popularity[set_idx[segment_idx]],
            )
            yield [column[has_candidates[set_idx[segment_idx]]] for column in columns]

    def _results(
        self, entries: np.ndarray, n_exact: np.ndarray, n_near: np.ndarray
    ) -> np.ndarray:
        results = to_structured_array(
            self.result, *(entries[name] for name in self.entry.names), n_exact, n_near
        )
        return results[(n_exact + n_near > 0) & (entries["role"] < _WITNESS_FLAG)]


@dataclass(frozen=True)
class UniqueShingleCounter:
    """Counts the shingles unique to each set, by grouping on shingle hash.

    Pages generated from the same template share most segments, so they become candidate pairs.
    Excluding a page's unique content gives an upper bound on its overlap with any other page.
    """

    similarity: SimilarityOptions
    entry = np.dtype([("key", "i8"), ("doc_id", "i8"), ("is_shared", "i1")])
    result = np.dtype([("doc_id", "i8"), ("n_own", "i4")])

    def entries(self, docs: pa.RecordBatch) -> np.ndarray:
        """Build one entry per distinct shingle of each `(doc_id, text)` row."""
        hashes, sizes = self.similarity.hashed_sets(docs["text"])
        doc_ids = docs["doc_id"].to_numpy().repeat(sizes)
        return to_structured_array(self.entry, hashes.view(np.int64), doc_ids, 0)

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_idx, counts = np.unique(
            entries["key"], return_index=True, return_counts=True
        )
        deduplicated = entries.take(first_idx)
        deduplicated["is_shared"] |= counts > 1
        return deduplicated, np.empty(0, self.result)

    def settle(self, entries: np.ndarray) -> np.ndarray:
        deduplicated, _ = self.thin(entries)
        doc_ids = deduplicated["doc_id"][deduplicated["is_shared"] == 0]
        return to_structured_array(self.result, *np.unique(doc_ids, return_counts=True))


def rank_steps_by_cost(
    exact_cost: np.ndarray, near_cost: np.ndarray, n_segments: np.ndarray
) -> np.ndarray:
    """Greedily rank each segment's exact and near probes by cost within its set.

    A near probe requires the exact probe, so if it is the cheaper one, both use their average cost.
    """
    avg_cost = (exact_cost + near_cost) / 2
    costs = np.column_stack(
        [np.minimum(exact_cost, avg_cost), np.maximum(near_cost, avg_cost)]
    )
    ranks = np.empty(costs.size, np.int64)
    ranks[np.lexsort([costs.ravel(), row_numbers(2 * n_segments)])] = concat_ranges(
        0, 2 * n_segments
    )
    return ranks.reshape(-1, 2)


def _split_frequent_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (rare-key entries plus witnesses for frequent keys, frequent-key entries)."""
    is_frequent = _occurs_at_least(entries["key"], _FREQUENT_KEY_THRESHOLD)
    frequent = entries[is_frequent]
    frequent = frequent.take(np.lexsort([frequent["role"], frequent["key"]]))
    witnesses = frequent.take(find_run_offsets(frequent["key"], frequent["role"])[:-1])
    witnesses["role"] |= _WITNESS_FLAG
    return np.concatenate([entries.compress(~is_frequent), witnesses]), frequent


def _count_matches(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries with duplicate keys and their match counts at distances 0 and 1."""
    entries = entries.compress(_occurs_at_least(entries["key"], 2))
    keys, key_idx = np.unique(entries["key"], return_inverse=True)
    role = entries["role"] % _WITNESS_FLAG
    weight = np.where(entries["role"] < _WITNESS_FLAG, 1, _FREQUENT_KEY_THRESHOLD**2)
    role_counts = (
        np.bincount(4 * key_idx + role, weight, 4 * len(keys))
        .astype(np.int32)
        .reshape(-1, 4)
    )
    n_matches = role_counts[key_idx] * _MATCHES[role]
    n_matches[:, 0] -= role == 0
    n_subsets = n_matches[:, 0] + n_matches[:, 1]
    n_deletions = n_matches[:, 2] + n_matches[:, 3]
    is_deletion = role & DELETION > 0
    return (
        entries,
        np.where(is_deletion, 0, n_subsets),
        np.where(is_deletion, n_subsets, n_deletions),
    )


def _occurs_at_least(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the keys that occur at least `min_count` times."""
    sorted_keys = np.sort(keys)
    repeated = np.unique(
        sorted_keys[min_count - 1 :][
            sorted_keys[min_count - 1 :] == sorted_keys[: 1 - min_count]
        ]
    )
    # A lookup table on the low bits filters out most keys faster than a binary search would.
    low_bits = 2**22 - 1
    prefilter = np.zeros(low_bits + 1, bool)
    prefilter[repeated & low_bits] = True
    mask = prefilter[keys & low_bits]
    mask[mask] = (
        repeated.take(np.searchsorted(repeated, keys[mask]), mode="clip") == keys[mask]
    )
    return mask
