"""Recursively read line-delimited files, plain or compressed, regardless of file name.

Lines end at LF or CRLF. Invalid UTF-8 becomes U+FFFD, and all valid characters are preserved.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.filesystem import Location
from wordtide.functions.text import decode_utf8
from wordtide.operators.columns import with_computed
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranking import with_row_numbers
from wordtide.sources import awkward_files, tree

log = logging.getLogger(__name__)

# Split on line feeds only. By default Spark would also split at a lone carriage return.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, path: str, are_texts: bool = False) -> DataFrame:
    """Read the files under `path` as `(file_path, line)` rows.

    With `are_texts`, invalid bytes and U+FFFD are dropped. Everything else is preserved, including
    a byte-order mark at the start of a file and a lone CR at its end.
    """
    return _read_lines_with_positions(spark, path, are_texts).select(
        "file_path", "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `(line_no, file_path, line)` rows, numbered from 1 across all files in path order.

    Use this where order matters, such as finding headers or the first of several duplicates.
    """
    lines = _read_lines_with_positions(spark, path, are_texts=False)
    numbered = with_row_numbers(lines, ["file_path", "block", "place"], "line_no")
    return numbered.select("line_no", "file_path", "line")


def stream_lines(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream `line` rows from files as they arrive. `options` are passed to Spark's file source.

    Streaming treats a file whose name starts with `_` or `.` as still being written. Such files
    trigger a warning and are read once they are renamed.
    """
    if _has_unlisted_content(spark, path):
        log.warning(
            "%s has files named _* or .*, which are not read until they are renamed",
            path,
        )
    raw_lines = spark.readStream.options(**TEXT_OPTIONS, **options).text(path)
    return raw_lines.select(
        _decode_line(F.concat("value", F.lit("\n")), are_texts=False)
    )


def split_cells(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each unquoted TSV `line`, adding the columns of `schema` and the count `n_cells`.

    Quotes and backslashes are literal. Cells that are empty, missing or fail to cast become null.
    """
    typed_cols = [
        F.nullif(F.get("_cells", index), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    split_df = with_computed(lines, _cells=F.split("line", "\t"))
    return split_df.select(
        *lines.columns, *typed_cols, F.size("_cells").alias("n_cells")
    )


def _read_lines_with_positions(
    spark: SparkSession, path: str, are_texts: bool
) -> DataFrame:
    """Read `(file_path, block, place, line)`, using Spark's splittable reader where possible."""
    lines = (
        spark.read.options(**TEXT_OPTIONS)
        .text(path)
        .select(
            _relative_path(spark, path),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            _decode_line(F.concat("value", F.lit("\n")), are_texts),
        )
    )
    if not (are_texts or _has_unlisted_content(spark, path)):
        return lines
    if not tree.can_list(spark, path):
        if _has_unlisted_content(spark, path):
            raise OSError(
                f"Arrow cannot reach the files named _* or .* in {path}; rename them"
            )
        return lines
    fallback_files, uri = awkward_files.find_awkward_files(
        spark, path, check_ends=are_texts
    )
    if fallback_files.isEmpty():
        return lines
    raw_lines = awkward_files.read_raw_lines(fallback_files, uri)
    fallback_lines = raw_lines.withColumn(
        "line", _decode_line(F.col("value"), are_texts)
    ).drop("value")
    return join_lookup(
        lines, fallback_files.select("file_path"), "file_path", "left_anti"
    ).unionByName(fallback_lines)


def _decode_line(raw_line: Column, are_texts: bool) -> Column:
    text = (
        decode_utf8(raw_line)
        if are_texts
        else F.make_valid_utf8(raw_line.cast("string"))
    )
    # A literal replace is several times faster than a regex, and LF occurs only in the line ending.
    return F.replace(F.replace(text, F.lit("\r\n")), F.lit("\n")).alias("line")


def _has_unlisted_content(spark: SparkSession, path: str) -> bool:
    """Check whether the total size of `path` exceeds that of the files Spark lists there."""
    location = Location(spark, path)
    if not location.exists():
        return False
    listed_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return location.size() > (listed_files.agg(F.sum("length")).first()[0] or 0)


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Return the decoded file path relative to `root`, or its name if `root` is a file or glob."""
    root_prefix = unquote(urlsplit(Location(spark, root).uri()).path).rstrip("/") + "/"
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(?://[^/]*)?", "")
    full_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        full_path.startswith(root_prefix),
        F.substr(full_path, F.lit(len(root_prefix) + 1)),
    )
    return relative_path.otherwise(F.substring_index(full_path, "/", -1)).alias(
        "file_path"
    )
