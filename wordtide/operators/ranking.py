"""Row numbering and top-k selection without moving a whole table or group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize

Order = Sequence[Column | str]

# Up to this k, each task computes a local top-k and the results are merged. This is also
# Spark's default threshold for the equivalent window group limit optimization.
SMALL_TOP_K = 1000

# `monotonically_increasing_id` stores the row's index within its partition in the lowest 33 bits.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order: Order, name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, in the given total order.

    Rows are range-sorted and materialized once with their index within the partition. That index
    is offset by the sizes of the preceding partitions, and only those sizes are collected.
    """
    indexed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    indexed = materialize(indexed, f"numbered-{name}")
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=after + 1
    )
    offset = F.expr(f"array({', '.join(f'{number}L' for number in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(name, offset + F.col("_place") % 2**_ROW_BITS).drop(
        "_place"
    )


def with_row_numbers_per_group(
    df: DataFrame, group: str, order: Order, name: str
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. `group` must not contain nulls."""
    numbered = with_row_numbers(df, [group, *order], name)
    offsets = numbered.groupBy(group).agg((F.min(name) - 1).alias("_offset"))
    rebased = join_lookup(numbered, offsets, group).withColumn(
        name, F.col(name) - F.col("_offset")
    )
    return rebased.select(*numbered.columns)


def top_rows(df: DataFrame, order: Order, k: int, name: str = "rank_no") -> DataFrame:
    """Return the top `k` rows in the given total order, ranked from 1."""
    if k > SMALL_TOP_K:
        ranked = with_row_numbers(df, order, name).filter(F.col(name) <= k)
        return ranked.withColumn(name, F.col(name).cast("int"))
    top_k = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_k.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))


def top_rows_per_group(
    df: DataFrame, groups: Sequence[str], order: Order, k: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark limits each task to `k` rows per group before the shuffle, so a skewed group stays small.
    """
    if k > SMALL_TOP_K:
        keyed = df.withColumn("_group", F.struct(*groups))
        ranked = with_row_numbers_per_group(keyed, "_group", order, name).drop("_group")
    else:
        window = Window.partitionBy(*groups).orderBy(*order)
        ranked = df.withColumn(name, F.row_number().over(window))
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
