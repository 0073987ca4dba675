"""Read TSV metadata files, each with its own header. Values are not quoted or escaped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.fields import key_column
from wordtide.operators.lookup import join_lookup
from wordtide.sources.catalog import ACCEPTED
from wordtide.sources.lines import read_numbered_lines


def read_metadata_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as numbered lines and parse them with `parse_cells`."""
    return parse_cells(read_numbered_lines(spark, path))


def parse_cells(lines: DataFrame) -> DataFrame:
    """Unpivot each data line into one row per non-key column. A file's first column is its key.

    Takes `(line_no, file_path, line)` and returns `(line_no, column_no, key_field, key_value,
    field_name, cell)`. Empty and missing cells are null.
    """
    exploded_fields = F.posexplode(F.slice("header", 2, F.size("header"))).alias(
        "index", "field_name"
    )
    return (
        _split_lines_with_headers(lines)
        .select("*", exploded_fields)
        .select(
            "line_no",
            (F.col("index") + 2).alias("column_no"),
            F.get("header", 0).alias("key_field"),
            _get_cell(F.lit(0)).alias("key_value"),
            "field_name",
            _get_cell(F.col("index") + 1).alias("cell"),
        )
    )


def parse_tsv_lines(lines: DataFrame, key: str) -> DataFrame:
    """Parse data lines into the output format of `parse_json_lines`, with all values as strings.

    The key comes from the column named `key`, or the first column if the file has no such column.
    """

    def get_cell_by_name(name: Column) -> Column:
        return _get_cell(
            F.greatest(F.array_position("header", name).cast("int") - 1, F.lit(0))
        )

    field_names = F.array_distinct("header")
    values = F.transform(
        field_names, lambda name: F.concat(F.lit('"'), get_cell_by_name(name))
    )
    key_value = get_cell_by_name(F.lit(key))
    return _split_lines_with_headers(lines).select(
        *lines.columns,
        F.map_from_arrays(field_names, values).alias("record"),
        key_value.alias(key_column(key)),
        F.nvl2(key_value, F.lit(ACCEPTED), F.lit(f"no_{key}")).alias("status"),
    )


def get_first_column_name(lines: DataFrame) -> str | None:
    """Return the first column name of the first header, or None if there are no lines."""
    return lines.agg(F.substring_index(F.min_by("line", "line_no"), "\t", 1)).first()[0]


def _split_lines_with_headers(lines: DataFrame) -> DataFrame:
    headers = lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.split(F.min_by("line", "line_no"), "\t").alias("header"),
    )
    joined = join_lookup(lines.filter(F.col("line") != ""), headers, "file_path")
    data_lines = joined.filter(F.col("line_no") > F.col("header_no"))
    return data_lines.withColumn("cells", F.split("line", "\t"))


def _get_cell(index: Column) -> Column:
    return F.nullif(F.get("cells", index), F.lit(""))
