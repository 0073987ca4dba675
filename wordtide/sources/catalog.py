"""Readers for JSON Lines catalogs and their field definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.errors import FieldError
from wordtide.fields import Field, key_column, parse_fields
from wordtide.filesystem import Location
from wordtide.functions import json_values
from wordtide.operators.columns import with_computed
from wordtide.sources.lines import read_numbered_lines

ACCEPTED = "accepted"


def parse_json_lines(lines: DataFrame, key: str) -> DataFrame:
    """Parse each `line`, adding a `record` of type-tagged values, its `key` value and a `status`.

    The status is `malformed` unless the line is exactly one strict JSON object, `no_<key>` if the
    object has no string value for `key`, and `accepted` otherwise.
    """
    parsed = with_computed(lines, record=json_values.parse_object(F.col("line")))
    key_value = json_values.as_string(F.col("record")[key])
    return _with_status(parsed.withColumn(key_column(key), key_value), key)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse catalog lines like `parse_json_lines`, requiring a non-empty `filename` as the key.

    Raw tabs and line feeds are removed: JSON forbids them in strings, but exports often have them.
    """
    record = json_values.parse_object(
        F.replace(F.replace("line", F.lit("\t")), F.lit("\n"))
    )
    filename = F.nullif(json_values.as_string(F.col("record")["filename"]), F.lit(""))
    parsed = with_computed(lines, record=record).withColumn("filename", filename)
    return _with_status(parsed, "filename")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as numbered lines and parse them with `parse_catalog_lines`."""
    return parse_catalog_lines(read_numbered_lines(spark, path))


def filter_accepted(parsed: DataFrame, key: str = "filename") -> DataFrame:
    """Return `(line_no, <key>, record)` for the accepted lines."""
    return parsed.filter(F.col("status") == ACCEPTED).select("line_no", key, "record")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines, with their status as the `reason`."""
    source_cols = [
        name for name in ("file_path", "line_no", "line") if name in parsed.columns
    ]
    return parsed.filter(F.col("status") != ACCEPTED).select(
        *source_cols, F.col("status").alias("reason")
    )


def with_first_flag(parsed: DataFrame) -> DataFrame:
    """Add `is_first`, flagging the first accepted line per filename. Rejected lines get null."""
    is_accepted = F.col("status") == ACCEPTED
    first_lines = (
        parsed.filter(is_accepted)
        .groupBy("filename")
        .agg(F.min("line_no").alias("line_no"))
    )
    flags = first_lines.select("line_no", F.lit(True).alias("is_first"))
    flagged = parsed.join(flags, "line_no", "left")
    return flagged.withColumn("is_first", F.when(is_accepted, F.isnotnull("is_first")))


def read_fields(spark: SparkSession, path: str) -> list[Field]:
    """Read field definitions from the JSON array in the file at `path`."""
    try:
        return parse_fields(Location(spark, path).read_text())
    except (FileNotFoundError, UnicodeDecodeError) as error:
        raise FieldError(f"cannot read the field descriptions in {path}") from error


def _with_status(parsed: DataFrame, key: str) -> DataFrame:
    status = F.when(F.isnull("record"), "malformed").when(
        F.isnull(key_column(key)), f"no_{key}"
    )
    return parsed.withColumn("status", status.otherwise(ACCEPTED))
