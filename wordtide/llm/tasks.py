"""Helpers for running vectorized code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.functions.constants import typed_literal
from wordtide.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    release_memory,
    batch_slices_by_size,
)
from wordtide.session import ship_library

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

# Intermediate arrays use tens of bytes per byte of text.
TEXT_BYTES_PER_BATCH = 2**20
_ROW_OVERHEAD_BYTES = 16

# Replicating a block is not worthwhile for fewer probe rows than this.
_MIN_PROBE_ROWS = 64

# Spark's default 64 MiB batch is held in several copies, in both Python and the JVM, and off-heap.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

_used_in_this_task: dict[Callable, bool] = {}


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema` order."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _clean_up_task()

    return rows.mapInArrow(process_partition, spark_schema)


def kept_while_used(loader: Callable[[str], T]) -> Callable[[str], T]:
    """Cache the last result per Python worker until a `map_partitions` task does not use it."""
    cached_loader = lru_cache(maxsize=1)(loader)

    @wraps(loader)
    def wrapper(path: str) -> T:
        _used_in_this_task[cached_loader] = True
        return cached_loader(path)

    return wrapper


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `func` to `column` as an Arrow UDF."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(lambda values: func(values), data_type)(column)


def map_text(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> Column:
    """Apply `func` to whole texts in batches of about `batch_bytes`, treating nulls as empty."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slices_by_bytes(texts, batch_bytes)
            ]
        )

    return map_column(F.coalesce(text, F.lit("")), apply_in_batches, data_type)


def text_batches(batches: Batches, batch_bytes: int = TEXT_BYTES_PER_BATCH) -> Batches:
    """Split batches at row boundaries so that each has about `batch_bytes` of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slices_by_bytes(batch["text"], batch_bytes)
    )


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows so that no group spans two batches. Rows must be sorted by `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per value of `key`. Rows must be sorted by `key`."""
    for batch in align_batches_to_groups(batches, key):
        offsets = find_run_offsets(batch[key].to_numpy()).tolist()
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def visit_blocks(
    rows: DataFrame,
    visits: DataFrame,
    n_blocks: int,
    process_block: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `process_block(build_rows, probe_batches)` for each `block` in `[0, n_blocks)`.

    Rows with `is_visitor` set form the probe side, which is streamed and may be any size. The other
    rows form the build side, which is held in memory, so the caller must bound its size. Blocks
    missing either side are skipped.

    `visits` is a cheaper DataFrame with the `block` of each probe row, used to detect skew. A skewed
    block's probe rows are hash-partitioned by their first column across several tasks, and its
    build side is replicated to each.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        build_batches = []
        for batch in batches:
            probe_start = batch.num_rows - batch["is_visitor"].true_count
            build_batches.append(batch[:probe_start])
            if probe_start < batch.num_rows and any(map(len, build_batches)):
                build_rows = pa.concat_batches(build_batches)
                build_batches = []
                yield from process_block(
                    build_rows, _prepend_batch(batch[probe_start:], batches)
                )

    rows, n_tasks = _split_skewed_blocks(rows, visits, n_blocks)
    partitioned = rows.repartitionById(n_tasks, F.col("block").cast("int"))
    return map_partitions(
        partitioned.sortWithinPartitions("is_visitor"), process_partition, schema
    )


def choose_num_partitions(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return the session's shuffle partition count, raised if each would exceed `max_per_task`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_per_task),
    )


def _split_skewed_blocks(
    rows: DataFrame, visits: DataFrame, n_blocks: int
) -> tuple[DataFrame, int]:
    """Salt blocks with over twice the mean probe row count. Return the rows and new block count."""
    probe_counts = dict(visits.groupBy("block").count().collect())
    max_probes = max(
        _MIN_PROBE_ROWS, math.ceil(2 * sum(probe_counts.values()) / n_blocks)
    )
    extra_offsets = lengths_to_offsets(
        [(probe_counts.get(block, 1) - 1) // max_probes for block in range(n_blocks)]
    ).tolist()
    if not extra_offsets[-1]:
        return rows, n_blocks
    offsets_col = typed_literal(extra_offsets, "array<int>")
    block = F.col("block").cast("int")
    n_extra = offsets_col[block + 1] - offsets_col[block]
    probe_salt = F.array(F.pmod(F.hash(rows.columns[0]), n_extra + 1))
    salts = F.when(F.col("is_visitor"), probe_salt).otherwise(
        F.sequence(F.lit(0), n_extra)
    )
    salt = F.col("piece")
    salted_block = F.when(
        salt < n_extra, n_blocks + offsets_col[block] + salt
    ).otherwise(block)
    salted_rows = rows.withColumn("piece", F.explode(salts)).withColumn(
        "block", salted_block
    )
    return salted_rows.drop("piece"), n_blocks + extra_offsets[-1]


def _clean_up_task() -> None:
    for cached_loader, was_used in _used_in_this_task.items():
        if not was_used:
            cached_loader.cache_clear()
        _used_in_this_task[cached_loader] = False
    release_memory()


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def _slices_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    return batch_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        batch_bytes,
    )


def _prepend_batch(first: pa.RecordBatch, rest: Batches) -> Batches:
    yield first
    yield from rest
