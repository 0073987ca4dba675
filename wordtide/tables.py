"""Read and write range-partitioned or bucketed Parquet tables.

Spark supports bucketing only through its catalog, so a bucketed directory is temporarily registered
as an external table for each read or write. Dropping the table does not delete its data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtide.filesystem import Location

# Optional integer partition column. Its values are stored in directory names, not in data files.
RANGE_COLUMN = "_range"


class BucketSpec(NamedTuple):
    """The number of hash buckets and the column to bucket by."""

    number: int
    column: str


@dataclass(frozen=True, eq=False)
class TableWriteSpec:
    """A DataFrame already in write order, with its writer options and optional bucketing."""

    rows: DataFrame
    options: Mapping[str, object] = field(default_factory=dict)
    buckets: BucketSpec | None = None

    def write(self, root: str, name: str) -> list[str]:
        """Write to the new directory `name` and return the data directories, relative to `root`."""
        spark = self.rows.sparkSession
        path = f"{root}/{name}"
        partition_cols = [RANGE_COLUMN] if RANGE_COLUMN in self.rows.columns else []
        writer = self.rows.write.options(**self.options)
        if self.buckets is None:
            writer.parquet(path, partitionBy=partition_cols or None)
        else:
            with _temp_table_name(spark) as table:
                bucketed_writer = writer.bucketBy(*self.buckets).sortBy(
                    self.buckets.column
                )
                # The catalog would resolve a relative path against the warehouse directory.
                qualified_path = Location(spark, path).qualified()
                bucketed_writer.saveAsTable(
                    table,
                    "parquet",
                    partitionBy=partition_cols or None,
                    path=qualified_path,
                )
        if not partition_cols:
            return [name]
        return [
            f"{name}/{entry}"
            for entry in Location(spark, path).names()
            if entry.startswith(RANGE_COLUMN)
        ]


def range_of(folder: str) -> int | None:
    """Parse the range partition value from `folder`, or return None if it is unpartitioned."""
    _, separator, partition_value = folder.rpartition(f"/{RANGE_COLUMN}=")
    return int(partition_value) if separator else None


def read_bucketed(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    buckets: BucketSpec,
) -> DataFrame:
    """Read one or more directories that were written with the same bucket spec."""
    path_glob = f"{root}/{{{','.join(folders)}}}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    with _temp_table_name(spark) as table:
        spark.sql(
            f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({buckets.column}) INTO {buckets.number} BUCKETS LOCATION '{path_glob}'"""
        )
        return spark.table(table).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"wordtide_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
