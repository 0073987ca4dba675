"""Helpers for working with DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def get_array_columns(df: DataFrame) -> list[str]:
    """Return the names of array columns, such as multi-valued fields."""
    return [
        column.name for column in df.schema if isinstance(column.dataType, ArrayType)
    ]


def with_positional_names(df: DataFrame) -> DataFrame:
    """Give columns safe, unique positional names, since results may use arbitrary field names."""
    return df.toDF(*[f"column_{index}" for index in range(len(df.columns))])


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    With `withColumn`, the optimizer inlines an expression into every downstream filter that uses
    it, so a line would be parsed several times. It never inlines a generator's output.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def unpivot_cells(cells: Mapping[str, Sequence[Column]], schema: str) -> Column:
    """Build a generator that emits one `(name, *cells)` row per entry, conforming to `schema`."""
    row_type = StructType.fromDDL(schema)
    rows = [
        F.struct(
            *[
                c.cast(f.dataType).alias(f.name)
                for c, f in zip((F.lit(name), *row), row_type)
            ]
        )
        for name, row in cells.items()
    ]
    return F.inline(F.array(*rows).cast(ArrayType(row_type)))
