"""Reduce entries by hashed key, for workloads with about one entry per word.

Entries are only about a dozen bytes, so per-row overhead would dominate the shuffle. They are
serialized into blocks instead: one binary value per input chunk and bucket. If there are so many
buckets that blocks would be tiny, the shuffle runs in several hops, each routing on one digit of
the bucket id. Frequent keys are combined map-side first to avoid skewed buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.arrays import find_run_offsets, mix64
from wordtide.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    choose_num_partitions,
    text_batches,
)

ENTRIES_PER_TASK = 500_000
MAX_FAN_OUT = 4096

_SHUFFLE_BLOCK_SCHEMA = "bucket int, is_settled boolean, content binary"
_SQL_TYPES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}


class KeyReducer(Protocol):
    """Combine and reduce steps for entries that share a key.

    `entry` and `result` are structured dtypes of signed integers. `entry` must have a uniformly
    distributed `key` field.
    """

    entry: np.dtype
    result: np.dtype

    def thin(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Combine map-side, returning a few entries per key to shuffle and results for the rest."""

    def settle(self, entries: np.ndarray) -> np.ndarray:
        """Return the final results, given all remaining entries for each key."""


def reduce_by_key(
    docs: DataFrame,
    make_entries: Callable[[pa.RecordBatch], np.ndarray],
    meeting: KeyReducer,
    n_entries: float,
    next_reducer: KeyReducer | None = None,
) -> DataFrame:
    """Build entries from batches of documents and reduce them by key with the `meeting` reducer.

    `n_entries` is an estimate used to size the shuffle. If `next_reducer` is given, the results
    become the entries of a second reduction, whose results are returned instead.
    """
    n_partitions = choose_num_partitions(docs.sparkSession, n_entries, ENTRIES_PER_TASK)
    n_hops = max(1, math.ceil(math.log(n_partitions, MAX_FAN_OUT)))
    shuffle = _MultiHopShuffle(
        meeting, math.ceil(n_partitions ** (1 / n_hops)), n_hops, ENTRIES_PER_TASK
    )

    def iter_entries(batches: Batches) -> Iterator[np.ndarray]:
        return map(make_entries, text_batches(batches))

    # Sort so that a retried task produces the same chunks, and therefore the same blocks.
    shuffled = shuffle.carry(docs.sortWithinPartitions("doc_id"), iter_entries)
    if next_reducer is not None:
        iter_results, shuffle = shuffle.results, replace(shuffle, meeting=next_reducer)
        shuffled = shuffle.carry(shuffled, iter_results)
    result_dtype = shuffle.meeting.result
    schema = ", ".join(
        f"`{name}` {_SQL_TYPES[result_dtype[name].itemsize]}"
        for name in result_dtype.names
    )
    return map_partitions(
        shuffled, lambda batches: map(_fields, shuffle.results(batches)), schema
    )


@dataclass(frozen=True)
class _MultiHopShuffle:
    meeting: KeyReducer
    fan_out: int
    n_hops: int
    chunk_size: int

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.n_hops

    def carry(
        self, rows: DataFrame, iter_entries: Callable[[Batches], Iterable]
    ) -> DataFrame:
        """Shuffle each partition's entries as blocks, into one partition per final bucket."""

        def emit_blocks(batches: Batches) -> Iterator[Columns]:
            for chunk in _chunks(iter_entries(batches), self.chunk_size):
                yield self._parcels(
                    chunk, int(mix64(chunk["key"]).sum()) % self.n_buckets, hop=0
                )

        for step in (
            emit_blocks,
            *(partial(self.pass_on, hop) for hop in range(1, self.n_hops)),
        ):
            rows = map_partitions(rows, step, _SHUFFLE_BLOCK_SCHEMA).repartitionById(
                self.n_buckets, "bucket"
            )
        return rows

    def pass_on(self, hop: int, batches: Batches) -> Iterator[Columns]:
        payloads = []
        for batch in batches:
            yield batch.filter(batch["is_settled"]).columns
            payloads += _select_payloads(batch, is_settled=False)
            current_bucket = batch["bucket"][0].as_py()
        if payloads:
            yield self._parcels(
                _deserialize_records(sorted(payloads), self.meeting.entry),
                current_bucket,
                hop,
            )

    def results(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield a bucket's results in a deterministic order, regardless of block arrival order."""
        result_payloads, entry_payloads = [], []
        for batch in batches:
            result_payloads += _select_payloads(batch, is_settled=True)
            entry_payloads += _select_payloads(batch, is_settled=False)
        yield from (
            _deserialize_records([payload], self.meeting.result)
            for payload in sorted(result_payloads)
        )
        if entry_payloads:
            yield self.meeting.settle(
                _deserialize_records(sorted(entry_payloads), self.meeting.entry)
            )

    def _parcels(self, entries: np.ndarray, current_bucket: int, hop: int) -> Columns:
        """Combine entries and serialize them into blocks, bucketed by this hop's key digit."""
        pending, results = self.meeting.thin(entries)
        stride = self.fan_out**hop
        digits = (pending["key"] // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        pending, digits = pending.take(order), digits[order].astype(np.int64)
        run_offsets = find_run_offsets(digits)
        buckets = (
            current_bucket
            + (digits[run_offsets[:-1]] - current_bucket // stride % self.fan_out)
            * stride
        )
        payloads = [
            _pack(pending[start:end])
            for start, end in zip(run_offsets, run_offsets[1:])
        ]
        is_settled = [True, *[False] * len(payloads)]
        return (
            [current_bucket, *buckets.tolist()],
            is_settled,
            [_pack(results), *payloads],
        )


def _chunks(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def _pack(entries: np.ndarray) -> bytes:
    """Serialize entries as byte planes (all first bytes, then second, etc.) to compress better."""
    return entries.view(np.uint8).reshape(-1, entries.itemsize).T.tobytes()


def _deserialize_records(payloads: list[bytes], dtype: np.dtype) -> np.ndarray:
    if not payloads:
        return np.empty(0, dtype)
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.concatenate(planes, axis=1).T.ravel().view(dtype)


def _select_payloads(blocks: pa.RecordBatch, is_settled: bool) -> list[bytes]:
    mask = blocks["is_settled"].to_numpy(zero_copy_only=False) == is_settled
    return blocks["content"].filter(mask).to_pylist()


def _fields(results: np.ndarray) -> Columns:
    return [results[name] for name in results.dtype.names]
