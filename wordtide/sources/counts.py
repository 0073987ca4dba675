"""Read and validate precomputed word counts from headerless TSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources.lines import read_lines, split_cells

FEATURE_COUNTS_SCHEMA = "filename string, ngram string, freq bigint"
ENCODED_COUNTS_SCHEMAS = {
    "unigrams": "doc_id bigint, word_id bigint, freq bigint",
    "bigrams": "doc_id bigint, word1_id bigint, word2_id bigint, freq bigint",
}


def read_feature_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read `filename`, `ngram`, `freq` lines, where spaces separate the words of an n-gram.

    Every line produces a row that includes its `file_path`, the raw `line` and a rejection
    `reason`, which is null for valid rows.
    """
    parsed = split_cells(read_lines(spark, path), FEATURE_COUNTS_SCHEMA)
    reason = F.when(F.col("n_cells") != 3, "wrong_cell_count").otherwise(
        rejection_reason()
    )
    return parsed.withColumn("reason", reason).drop("n_cells")


def rejection_reason() -> Column:
    """Return the rejection reason for a `(filename, ngram, freq)` row, or null if it is valid."""
    return (
        F.when(_is_valid(), None)
        .when(F.coalesce("filename", F.lit("")) == "", "no_filename")
        .when(F.coalesce("ngram", F.lit("")) == "", "no_ngram")
        .otherwise("bad_count")
    )


def with_rejection_reason(features: DataFrame) -> DataFrame:
    """Add the `reason` column unless the reader has already added it."""
    return (
        features
        if "reason" in features.columns
        else features.withColumn("reason", rejection_reason())
    )


def rejected_counts(features: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection `reason`."""
    return with_rejection_reason(features).filter(F.isnotnull("reason"))


def get_unigram_counts(features: DataFrame) -> DataFrame:
    """Return the valid unigram rows as `(filename, word, freq)`. Words are not re-tokenized."""
    unigrams = _filter_valid(features).filter(~F.col("ngram").contains(" "))
    return unigrams.select("filename", F.col("ngram").alias("word"), "freq")


def get_bigram_counts(features: DataFrame) -> DataFrame:
    """Return the valid bigram rows as `(filename, word1, word2, freq)`."""
    return (
        _filter_valid(features)
        .filter(F.col("ngram").rlike(r"^[^ ]+ [^ ]+\z"))
        .select(
            "filename",
            F.substring_index("ngram", " ", 1).alias("word1"),
            F.substring_index("ngram", " ", -1).alias("word2"),
            "freq",
        )
    )


def summarize_feature_counts(features: DataFrame) -> DataFrame:
    """Summarize the feature counts per filename.

    Reports rejected and accepted rows, total frequency by n-gram length, and distinct n-grams.
    """
    validated = with_rejection_reason(features)
    is_valid = F.isnull("reason")
    ngram_totals = validated.groupBy(
        F.nullif("filename", F.lit("")).alias("filename"),
        F.when(is_valid, F.col("ngram")).alias("ngram"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(is_valid, F.col("freq"))).alias("freq"),
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    n_spaces = F.octet_length("ngram") - F.octet_length(F.replace("ngram", F.lit(" ")))
    return ngram_totals.groupBy("filename").agg(
        sum_if("n_rows", F.isnull("ngram")).alias("rejected_rows"),
        sum_if("n_rows", F.isnotnull("ngram")).alias("accepted_rows"),
        sum_if("freq", n_spaces == 0).alias("unigram_freq"),
        sum_if("freq", n_spaces == 1).alias("bigram_freq"),
        sum_if("freq", n_spaces > 1).alias("longer_freq"),
        F.count("ngram").alias("distinct_ngrams"),
    )


def _is_valid() -> Column:
    return F.expr("filename != '' AND ngram != '' AND freq > 0")


def _filter_valid(features: DataFrame) -> DataFrame:
    return features.filter(
        F.isnull("reason") if "reason" in features.columns else _is_valid()
    )
