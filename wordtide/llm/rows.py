"""Row selection helpers: deduplication by id, per-id flag bitmaps and bounded sampling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.hashing import uniform_hash
from wordtide.operators.lookup import Lookup
from wordtide.session import materialize

# A broadcast hash table of narrow rows takes several times their measured size.
_BITMAP_SIZE_FRACTION = 1 / 16


@dataclass(frozen=True, eq=False)
class FlagBitmaps:
    """Boolean flags keyed by `doc_id`, packed into 64-bit masks to avoid shuffling document text.

    Falls back to a shuffle join if the masks are still too large to broadcast.
    """

    masks: Lookup

    @classmethod
    def of(cls, flags_df: DataFrame) -> FlagBitmaps:
        """Pack `(doc_id, <boolean columns>)` into bitmaps and materialize them."""
        bit = F.expr("shiftleft(1L, int(doc_id & 63))")
        flag_names = flags_df.columns[1:]
        masks = [
            F.bit_or(F.when(F.col(name), bit).otherwise(0)).alias(name)
            for name in flag_names
        ]
        bitmaps_df = flags_df.groupBy(F.shiftright("doc_id", 6).alias("_ids")).agg(
            *masks
        )
        return cls(Lookup.of(materialize(bitmaps_df, "marks"), _BITMAP_SIZE_FRACTION))

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the flag columns to `df`, defaulting to false for unmatched ids."""
        joined_df = self.masks.join(
            df.withColumn("_ids", F.shiftright("doc_id", 6)), "_ids", "left"
        )
        bit_index = F.expr("int(doc_id & 63)")
        flag_names = self.masks.table.columns[1:]
        flag_columns = {
            name: F.bit_get(name, bit_index).eqNullSafe(1) for name in flag_names
        }
        return joined_df.withColumns(flag_columns).drop("_ids")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_col` for each non-null id. Null values rank lowest.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.filter(F.isnotnull(id_col))
    duplicate_ids = df.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col)
    if duplicate_ids.count() == 0:
        return df
    lookup = Lookup.of(materialize(duplicate_ids, "repeated-ids"))
    nested_df = nest_rows(df, id_col)
    sort_key = F.struct(F.col("row")[order_col])
    deduplicated_df = (
        lookup.join(nested_df, id_col, "left_semi")
        .groupBy(id_col)
        .agg(F.max_by("row", sort_key))
    )
    return (
        lookup.join(nested_df, id_col, "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text)` deduplicated by id, with null text replaced by an empty string."""
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text))


def nest_rows(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the id and a `row` struct, so input columns cannot collide with temporary columns."""
    return df.select(F.col(id_col).cast("long"), F.struct("*").alias("row"))


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample and order up to `max_rows` rows by a hash of `key_col`, regardless of partitioning."""
    key_hash = uniform_hash(seed, key_col)
    # Pre-filtering keeps the number of merged rows near `max_rows`, regardless of the task count.
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 10) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction)
        .orderBy(key_hash, F.xxhash64(*df.columns))
        .limit(max_rows)
    )
