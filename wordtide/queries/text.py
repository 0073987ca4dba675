"""Tokenization and n-gram counting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.measures import ratio
from wordtide.functions.tokens import tokenize
from wordtide.operators import ngrams, sketches
from wordtide.operators.vocabulary import assign_word_ids, vocabulary_coverage
from wordtide.plans.exchange import read_encoded_counts, write_encoded_counts
from wordtide.queries.periodicals import documents, table
from wordtide.session import scratch_folder
from wordtide.sources.counts import get_unigram_counts

# Matches runs of letters joined by single hyphens or apostrophes, e.g. to-day, isn't.
COMPOUND_WORD_PATTERN = r"[\p{L}\p{M}]++(?:[-'’][\p{L}\p{M}]++)*+"


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text, preserving case and punctuation."""
    tokens = table(spark, data_dir, "texts").select(
        "filename", tokenize("text").alias("tokens")
    )
    return tokens.withColumn("n_tokens", F.size("tokens"))


def tokenize_custom_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens using a pattern that matches only words and keeps compounds intact."""
    counts = ngrams.word_dispersion(
        table(spark, data_dir, "texts"), COMPOUND_WORD_PATTERN
    )
    return counts.withColumnRenamed("word", "token")


def doc_unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token per filename."""
    return ngrams.unigram_counts(table(spark, data_dir, "texts"))


def doc_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each bigram and trigram per filename."""
    return ngrams.ngram_counts(table(spark, data_dir, "texts"), sizes=[2, 3])


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's token count and its coverage by a 5,000-word vocabulary."""
    texts = table(spark, data_dir, "texts")
    vocabulary = assign_word_ids(ngrams.word_frequencies(texts), max_size=5000)
    lengths = vocabulary_coverage(
        ngrams.words(texts, ["filename"]), vocabulary, "filename"
    )
    joined = (
        documents(spark, data_dir).select("filename").join(lengths, "filename", "left")
    )
    return joined.fillna(0).withColumn(
        "coverage", ratio(F.col("nwords"), F.col("n_tokens"))
    )


def encode_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write n-gram counts for all texts, encoded with the existing IDs, and read them back."""
    texts, registry, vocabulary = (
        table(spark, data_dir, t) for t in ("texts", "text_ids", "word_list")
    )
    output_dir = scratch_folder(spark, "encoded")
    write_encoded_counts(texts, registry, vocabulary, output_dir)
    return read_encoded_counts(spark, output_dir)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per year and overall, to help choose a vocabulary cap."""
    unigrams = get_unigram_counts(table(spark, data_dir, "feature_counts"))
    return sketches.estimate_vocabulary(documents(spark, data_dir), unigrams, "year")


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter bigrams (at least 1/5,000 of the total) without counting the rest."""
    bigrams = ngrams.explode_word_pairs(table(spark, data_dir, "texts")).filter(
        F.isnotnull("word2")
    )
    lowercased = bigrams.select(
        F.lower("word1").alias("bigram1"), F.lower("word2").alias("bigram2")
    )
    heavy_hitters = sketches.frequent_rows(lowercased, min_share=1 / 5000)
    return heavy_hitters.withColumnRenamed("total", "total_pairs")
