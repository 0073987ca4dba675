"""Unquoted TSV output. Lines are built manually because Spark's CSV writer adds quotes."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import Location
from wordtide.functions.text import single_line
from wordtide.operators.columns import with_positional_names, get_array_columns
from wordtide.session import run_concurrently

# Sorts before Spark's `part-` files, so concatenating the files in name order gives the full TSV.
HEADER_FILE = "header.txt"

# Records may contain escaped line feeds, so files are read with `wholetext` and must stay small.
_RECORDS_PER_FILE = 200_000

_NEEDS_ESCAPE = r"[\\\t\n\r]"
_RECORD_PATTERN = r"(?s)((?:[^\\\n]++|\\.)*+)\n"


def backslash_escaped(text: Column) -> Column:
    """Prefix each backslash, tab, line feed and carriage return with a backslash."""
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"\\$0")


def to_tsv_records(
    df: DataFrame, sanitize: Callable[[Column], Column] = single_line
) -> DataFrame:
    """Serialize each row as a TSV `line`.

    Nulls become empty cells, and `sanitize` handles delimiters in string columns.
    """
    df = with_positional_names(df)
    cells = [
        F.coalesce(
            sanitize(df[name]) if dtype == "string" else df[name].cast("string"),
            F.lit(""),
        )
        for name, dtype in df.dtypes
    ]
    return df.select(F.concat_ws("\t", *cells).alias("line"))


def write_tsv(df: DataFrame, folder: str, compress: bool = False) -> None:
    """Write headerless TSV to a new folder. Tabs and line breaks in values become spaces."""
    to_tsv_records(df).write.text(folder, compression="gzip" if compress else "none")


def write_tsv_tables(
    tables: dict[str, DataFrame], folder: str, compress: bool = False
) -> dict[str, str]:
    """Write the tables concurrently to subfolders of `folder`, and return each table's path."""
    output_paths = {name: f"{folder}/{name}" for name in tables}
    write_tasks = [
        partial(write_tsv, tables[name], output_paths[name], compress)
        for name in tables
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)
    return output_paths


def export_catalog(
    catalog: DataFrame, folder: str, compress: bool = False
) -> dict[str, str]:
    """Write scalar fields to `catalog`, and each array field to its own `(doc_id, value)` table."""
    array_cols = get_array_columns(catalog)
    exploded_tables = {
        name: catalog.select("doc_id", F.explode(F.array_compact(name)))
        for name in array_cols
    }
    return write_tsv_tables(
        {"catalog": catalog.drop(*array_cols), **exploded_tables}, folder, compress
    )


def write_result_tsv(result: DataFrame, folder: str) -> None:
    """Write a result as lossless TSV, escaping delimiters in values with a backslash.

    The header goes in a separate file, so it appears once and records can be written in parallel.
    """
    records = to_tsv_records(result, backslash_escaped)
    records.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(folder)
    header = "\t".join(
        re.sub(_NEEDS_ESCAPE, r"\\\g<0>", name) for name in result.columns
    )
    Location(result.sparkSession, f"{folder}/{HEADER_FILE}").create_text(header + "\n")


def read_result_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_result_tsv` output as `(tsv_record, is_header)` rows, without unescaping."""
    return spark.read.text(folder, wholetext=True).select(
        F.explode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 1)).alias(
            "tsv_record"
        ),
        (F.col("_metadata.file_name") == HEADER_FILE).alias("is_header"),
    )
