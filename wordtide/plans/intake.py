"""Validate input data before a build. Each job writes rejected rows to a new `report_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import json_values
from wordtide.sources import catalog, counts, texts


def validate_bundles(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    """Read line bundles as `(file_path, filename, text)` rows and report lines without a tab."""
    documents, skipped_lines = texts.read_text_lines(spark, path)
    skipped_lines.write.parquet(report_dir)
    return documents


def validate_catalog(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    """Return `line_no` and `status` per catalog line, and report rejected lines with a reason.

    Accepted lines also include `filename`, `searchstring`, `n_keys` and `is_first`.
    """
    parsed = catalog.read_catalog(spark, path)
    catalog.filter_rejected(parsed).write.parquet(report_dir)
    is_accepted = F.col("status") == catalog.ACCEPTED
    search_string = json_values.as_string(F.col("record")["searchstring"])
    return catalog.with_first_flag(parsed).select(
        "line_no",
        "status",
        "filename",
        F.when(is_accepted, search_string).alias("searchstring"),
        F.when(is_accepted, F.size("record")).alias("n_keys"),
        "is_first",
    )


def validate_feature_counts(feature_counts: DataFrame, report_dir: str) -> DataFrame:
    """Report invalid rows with a reason and return the result of `summarize_feature_counts`."""
    counts.rejected_counts(feature_counts).write.parquet(report_dir)
    return counts.summarize_feature_counts(feature_counts)
