"""Candidate generation: find the earlier documents to factor each document against.

Factoring every document against every reference block would be quadratic, and most pairs have no
match. A block can only contribute to a document's spans through a shared window, and one earlier
document per shared window is enough. Candidates are found by hashing, in two steps:

1. Equal windows have the same *anchor* (minimizer), the minimum hash of their half-windows. There
   are far fewer anchors than windows, and shared anchors mark potentially duplicated regions.
2. Within those regions, each window is matched to one earlier document that contains it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    find_run_offsets,
    mix64,
    to_structured_array,
    row_numbers,
)
from wordtide.llm.parcels import reduce_by_key
from wordtide.llm.words import Words
from wordtide.operators.lookup import Lookup
from wordtide.session import materialize

_BYTES_PER_WORD = 5
_REGION_SCHEMA = "struct<doc_id:long, start:int, end:int>"


def find_candidate_documents(texts: DataFrame, window: int) -> DataFrame:
    """Return texts that share an anchor with another, with the `start` and `end` of that region."""
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_anchors = (n_bytes or 0) / _BYTES_PER_WORD * min(1, 4 / window)
    anchor_pairs = _pair_by_shared_key(
        texts, partial(_anchor_entries, window), n_anchors
    )
    doc_region = F.struct("doc_id", "start", "end")
    source_region = F.struct("source_id", "source_start", "source_end").cast(
        _REGION_SCHEMA
    )
    regions_by_doc = anchor_pairs.select(
        F.inline(F.array(doc_region, source_region))
    ).groupBy("doc_id")
    regions = regions_by_doc.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    regions = Lookup.of(materialize(regions, "regions"))
    candidates = regions.join(texts, "doc_id")
    # If the join has to shuffle the texts, materialize the result so that it runs only once.
    return candidates if regions.is_small else materialize(candidates, "suspects")


def find_candidate_pairs(candidates: DataFrame, window: int) -> DataFrame:
    """Return the pairs to factor as `(doc_id, source_id, start, end, source_start, source_end)`.

    Ranges refer to window start positions in words, and `source_id` is always the smaller id.
    """
    (n_windows,) = candidates.agg(F.sum(F.col("end") - F.col("start"))).first()
    return materialize(
        _pair_by_shared_key(
            candidates, partial(_window_entries, window), n_windows or 0
        ),
        "routes",
    )


def _pair_by_shared_key(
    docs: DataFrame, make_entries: Callable, n_entries: float
) -> DataFrame:
    return reduce_by_key(
        docs, make_entries, _EarliestSourceReducer(), n_entries, _PairMergeReducer()
    ).drop("key")


class _PairMergeReducer:
    """Merges the ranges of each document pair, which may be emitted once per shared key."""

    entry = result = np.dtype(
        [(name, "i8") for name in ("key", "doc_id", "source_id")]
        + [(name, "i4") for name in ("start", "end", "source_start", "source_end")]
    )

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.settle(entries), entries[:0]

    def settle(self, entries: np.ndarray) -> np.ndarray:
        entries = entries.take(np.lexsort([entries["source_id"], entries["doc_id"]]))
        run_starts = find_run_offsets(entries["doc_id"], entries["source_id"])[:-1]
        merged = entries.take(run_starts)
        for prefix in ("", "source_"):
            merged[f"{prefix}start"] = np.minimum.reduceat(
                entries[f"{prefix}start"], run_starts
            )
            merged[f"{prefix}end"] = np.maximum.reduceat(
                entries[f"{prefix}end"], run_starts
            )
        return merged


class _EarliestSourceReducer:
    """Pairs each document with the earliest one sharing its key, and shuffles only the earliest.

    Each map-side combine uses its own earliest document as the source for the others. Documents
    that share a very common passage are therefore spread over one source per chunk, limiting skew.
    """

    entry = np.dtype(
        [("key", "i8"), ("doc_id", "i8"), ("start", "i4"), ("count", "i4")]
    )
    result = _PairMergeReducer.entry

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = entries.take(np.argsort(entries["key"]))
        run_offsets = find_run_offsets(entries["key"])
        run_starts = run_offsets[:-1]
        key_idx = row_numbers(np.diff(run_offsets))
        doc_id = entries["doc_id"]
        start = entries["start"]
        end = start + entries["count"]
        source_id = np.minimum.reduceat(doc_id, run_starts)
        is_later = doc_id != source_id[key_idx]
        source_start = np.minimum.reduceat(
            np.where(is_later, 2**31 - 1, start), run_starts
        )
        source_end = np.maximum.reduceat(np.where(is_later, 0, end), run_starts)
        source_fields = (
            entries["key"][run_starts],
            source_id,
            source_start,
            source_end - source_start,
        )

        key_idx = key_idx[is_later]
        doc_id = doc_id[is_later]
        ranges = (
            start[is_later],
            end[is_later],
            source_start[key_idx],
            source_end[key_idx],
        )
        pairs = to_structured_array(
            self.result,
            mix64(doc_id).view(np.int64),
            doc_id,
            source_id[key_idx],
            *ranges,
        )
        return to_structured_array(
            self.entry, *source_fields
        ), _PairMergeReducer().settle(pairs)

    def settle(self, entries: np.ndarray) -> np.ndarray:
        return self.thin(entries)[1]


def _anchor_entries(window: int, docs: pa.RecordBatch) -> np.ndarray:
    """Build one entry per run of consecutive windows with the same anchor."""
    words = Words(docs["text"])
    half_window = (window + 1) // 2
    doc_idx, starts = words.windows(window)
    min_hashes = words.hash_runs(
        np.arange(len(words.starts) - half_window + 1), half_window
    )
    n_covered = 1
    hashes_per_window = window - half_window + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    run_offsets = find_run_offsets(doc_idx, min_hashes[starts])
    doc_idx = doc_idx[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    fields = (
        docs["doc_id"].to_numpy()[doc_idx],
        starts - words.offsets[doc_idx],
        np.diff(run_offsets),
    )
    return to_structured_array(
        _EarliestSourceReducer.entry, mix64(min_hashes[starts]).view(np.int64), *fields
    )


def _window_entries(window: int, docs: pa.RecordBatch) -> np.ndarray:
    """Build one entry per window that starts in its document's `[start, end)` range."""
    words = Words(docs["text"])
    doc_idx, starts = words.windows(window)
    position = starts - words.offsets[doc_idx]
    in_region = (position >= docs["start"].to_numpy()[doc_idx]) & (
        position < docs["end"].to_numpy()[doc_idx]
    )
    keys = words.hash_runs(starts[in_region], window).view(np.int64)
    doc_ids = docs["doc_id"].to_numpy()[doc_idx[in_region]]
    return to_structured_array(
        _EarliestSourceReducer.entry, keys, doc_ids, position[in_region], 1
    )
