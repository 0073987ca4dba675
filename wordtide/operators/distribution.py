"""Helpers for repartitioning and combining DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Parquet file up to this size may have a single row group, which only one input split can read.
_ROW_GROUP_BYTES = 128 * 2**20

# This many bytes of compressed texts, tokens or counts expand to just over a million rows.
BYTES_PER_SUMMING_TASK = 4 * 2**20
_UNKNOWN_BYTES = 2**63 - 1


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if estimate_size_bytes(df) <= _ROW_GROUP_BYTES:
        n_splits = min(n_splits, len(df.inputFiles()) or n_splits)
    return df.repartition(n_cores) if n_splits * 2 <= n_cores else df


def repartition_per_core(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, for data that is small but expensive to process.

    Adaptive query execution sizes partitions by bytes, and would coalesce it into a few tasks.
    """
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*keys)
    )


def align_to_buckets(df: DataFrame, key: str, number: int | None) -> DataFrame:
    """Co-partition rows just grouped by `key` with a table that has `number` buckets.

    Spark would otherwise shuffle whichever side has fewer partitions, even the bucketed one.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if number in (None, shuffle_partitions) else df.repartition(number, key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def summing_tasks(rows: DataFrame) -> int | None:
    """Return the task count needed to aggregate in memory, or None if one per core is enough.

    When most keys are unique, as with a document's bigrams, partial aggregation before the shuffle
    saves nothing, and needs memory for every row that an input split expands to.
    """
    if rows.isStreaming:
        return None
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    ]
    n_tasks = math.ceil(
        sum(n for n in sizes if n < _UNKNOWN_BYTES) / BYTES_PER_SUMMING_TASK
    )
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


def repartition_for_aggregation(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` if `summing_tasks` calls for more tasks than there are cores."""
    n_tasks = summing_tasks(rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


def sort_before_joins(rows: DataFrame, first: str, *others: str) -> DataFrame:
    """Sort within partitions while rows are narrow, before hash joins add more columns.

    The optimizer eliminates a sort that feeds a join, but never one that feeds a generator.
    """
    return rows.sortWithinPartitions(first, *others).withColumn(
        first, F.explode(F.array(first))
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a global aggregate's columns to every row, using a scalar subquery instead of a join."""
    totals_struct = totals.select(F.struct("*")).scalar()
    return rows.withColumn("_total", totals_struct).select(*rows.columns, "_total.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, with the name of each row's source DataFrame in a leading `label_col`."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
