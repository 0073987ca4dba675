"""Word lists: TSV files of id, word and count, stored as numbered versions in one folder.

A version is visible only once its completion marker exists, so readers never see a partial list
and a failed write leaves the previous version in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import Location
from wordtide.sinks.tsv import to_tsv_records
from wordtide.sources.lines import split_cells

_COMPLETE_MARKER = "_COMPLETE"

# Words can contain tabs and line breaks only with a custom token pattern.
_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def write_word_list(vocabulary: DataFrame, folder: str) -> str:
    """Write the vocabulary as the next version in `folder`, and return that version's path."""
    spark = vocabulary.sparkSession
    version_path = f"{folder}/{max(_list_versions(spark, folder), default=0) + 1:05d}"
    to_tsv_records(vocabulary.select("word_id", "word", "freq"), _escape).write.text(
        version_path
    )
    Location(spark, f"{version_path}/{_COMPLETE_MARKER}").create_text("")
    return version_path


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `(word_id, word, freq)` from the latest complete version, or from unversioned files."""
    version_paths = [f"{path}/{version:05d}" for version in _list_versions(spark, path)]
    complete_paths = (
        p
        for p in reversed(version_paths)
        if Location(spark, f"{p}/{_COMPLETE_MARKER}").exists()
    )
    latest_path = next(complete_paths, None) if version_paths else path
    if latest_path is None:
        raise FileNotFoundError(f"{path} holds no complete word list")
    lines = spark.read.text(latest_path).toDF("line")
    parsed = split_cells(lines, "word_id bigint, word string, freq bigint")
    return parsed.select("word_id", _unescape(F.col("word")).alias("word"), "freq")


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name) for name in Location(spark, folder).names() if name.isdecimal()
    )


def _escape(word: Column) -> Column:
    for character, escape in _ESCAPES.items():
        word = F.replace(word, F.lit(character), F.lit(escape))
    return word


def _unescape(cell: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    segments = F.split(F.coalesce(cell, F.lit("")), r"\\\\")
    return F.array_join(F.transform(segments, unescape_segment), "\\")
