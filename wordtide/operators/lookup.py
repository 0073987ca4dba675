"""Skew-resistant many-to-one joins.

Nearly every join in text analysis is skewed: one word is a twentieth of all tokens, one serial a
third of all pages, one author ("Anonymous") a third of all documents. Adaptive query execution
splits skewed partitions only when both sides come directly from a shuffle, so it is not relied on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from wordtide.functions.constants import typed_literal
from wordtide.session import materialize

# Config key and default for the maximum estimated size of a broadcast table, in bytes.
BROADCAST_LIMIT = "spark.wordtide.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Salt buckets are this many times smaller than an average task's input, so the load evens out.
_SALT_BUCKETS_PER_TASK = 8
_SAMPLE_FRACTION = 0.01

_CELL_BYTES = 16


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with few rows per key, whose size is estimated once and reused across joins.

    If `is_small`, it is broadcast and the other side is not shuffled. Otherwise the other side's
    hot keys are salted, and the matching lookup rows are replicated to each salt bucket.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, limit_fraction: float = 1) -> Lookup:
        """Build a lookup, scanning `table` to estimate its size.

        `table` should be materialized or cheap to compute. A job with many lookups can cap their
        total broadcast size by giving each a `limit_fraction` of the broadcast limit.
        """
        limit = get_broadcast_limit(table.sparkSession)
        row_bytes = sum(
            _estimate_value_bytes(table[field.name], field.dataType)
            for field in table.schema
        )
        (total_bytes,) = table.agg(F.sum(F.lit(row_bytes))).first()
        return cls(table, (total_bytes or 0) <= limit_fraction * limit)

    @classmethod
    def shuffled(cls, table: DataFrame) -> Lookup:
        """Build a lookup that is never broadcast, even below Spark's auto-broadcast threshold."""
        return cls(table.hint("merge"), is_small=False)

    def named(self, *names: str) -> Lookup:
        """Return a copy with its columns renamed to `names`."""
        return replace(self, table=self.table.toDF(*names))

    def narrowed_to(self, batch: DataFrame, on: str) -> Lookup:
        """Filter a large lookup to the join keys in `batch`, which may make it broadcastable.

        As long as the batch's keys can be broadcast, the table is scanned but never shuffled.
        """
        if self.is_small:
            return self
        keys = materialize(batch.select(on).distinct(), "batch-keys")
        return Lookup.of(
            materialize(join_lookup(self.table, keys, on, "left_semi"), "narrowed")
        )

    def join(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        keys_like: DataFrame | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Return `df.join(table, on, how)` for an inner, left, left semi or left anti join.

        Hot keys are detected by sampling `df`. If computing `df` requires a shuffle, pass a cheaper
        upstream DataFrame as `keys_like` to sample instead. `n_tasks`, if given, sets the number
        of partitions for a shuffle join.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, how)
        table, n_salts = self.table, _estimate_salt_buckets(
            df if keys_like is None else keys_like, keys
        )
        if n_salts is not None:
            # The salt is independent of row order, so a retried task assigns the same buckets.
            hash_cols = [df[c.name] for c in df.schema if _is_hashable(c.dataType)]
            salt = F.when(
                n_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_salts)
            )
            df, keys = df.withColumn("_salt", salt.otherwise(0)), [*keys, "_salt"]
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
        if n_tasks:
            df, table = (side.repartition(n_tasks, *keys) for side in (df, table))
        return df.join(table, keys, how).drop("_salt")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's limit on the estimated size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    limit_fraction: float = 1,
) -> DataFrame:
    """Join `df` to `table` through a single-use `Lookup`."""
    return Lookup.of(table, limit_fraction).join(df, on, how)


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the salt bucket count per key, or return None if a sample shows no hot keys.

    The estimate never affects join results.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    )
    fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    # A key sampled only once is not evidence of skew, however small the sample.
    repeated = key_counts.filter(F.col("count") > 1)
    # The collect is bounded: fewer than `n_buckets` keys can each need more than one bucket.
    hot_keys = (
        repeated.select("key", F.ceil(fraction * n_buckets).alias("n"))
        .filter(F.col("n") > 1)
        .collect()
    )
    if not hot_keys:
        return None
    buckets_by_hash = dict(sorted(hot_keys, key=lambda row: -row["n"]))
    bucket_count = typed_literal(buckets_by_hash, "map<string,int>")[
        key_hash.cast("string")
    ]
    return F.when(key_hash.isin(list(buckets_by_hash)), bucket_count).otherwise(1)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _CELL_BYTES,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return _CELL_BYTES
    return F.coalesce(n_bytes, F.lit(0)) + _CELL_BYTES
