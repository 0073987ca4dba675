"""Queries that build, extend and search vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.collation import Collation
from wordtide.operators import matching, vocabulary
from wordtide.operators.distribution import spread
from wordtide.operators.ngrams import sum_frequencies, word_frequencies
from wordtide.plans.maintenance import store_vocabulary
from wordtide.queries.periodicals import table
from wordtide.session import scratch_folder
from wordtide.sinks.word_list import read_word_list, write_word_list
from wordtide.sources.counts import get_unigram_counts


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the million most frequent tokens in the texts and write the word list."""
    frequencies = word_frequencies(table(spark, data_dir, "texts"))
    output_dir = scratch_folder(spark, "word-list")
    write_word_list(
        vocabulary.assign_word_ids(frequencies, vocabulary.DEFAULT_SIZE), output_dir
    )
    return read_word_list(spark, output_dir).select("word", "word_id", "freq")


def vocabulary_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to all words in the supplied counts and write the word list."""
    output_dir = scratch_folder(spark, "word-list")
    write_word_list(
        vocabulary.assign_word_ids(_supplier_frequencies(spark, data_dir)), output_dir
    )
    return read_word_list(spark, output_dir).select("word", "word_id", "freq")


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the word list with new words from the texts, preserving existing IDs, and write it."""
    frequencies = word_frequencies(table(spark, data_dir, "texts"))
    extended = vocabulary.extend_vocabulary(
        table(spark, data_dir, "word_list"), frequencies
    )
    write_word_list(extended, scratch_folder(spark, "word-list"))
    return extended.select("word", "word_id", "freq", "is_new")


def searchable_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable vocabulary words with their match keys."""
    words = vocabulary.filter_searchable_words(table(spark, data_dir, "word_list"))
    return words.select("word_id", "word", "word_lower", "word_fold")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each vocabulary word with its stem and count the words that share that stem."""
    words = spread(table(spark, data_dir, "word_list"))
    stored_words = store_vocabulary(scratch_folder(spark, "corpus"), words).read(
        "vocabulary"
    )
    return vocabulary.with_family_sizes(stored_words).select(
        "word_id", "word", "stem", "family_size"
    )


def expand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand five search terms to their matching spellings under each of four collations."""
    terms = ["Café", "war", "Rôle", "trading", "zzqx"]
    collations = [
        Collation.EXACT,
        Collation.LOWERCASE,
        Collation.INSENSITIVE,
        Collation.STEM,
    ]
    return matching.expand_terms(
        _supplier_frequencies(spark, data_dir), terms, collations
    )


def _supplier_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_frequencies(
        get_unigram_counts(table(spark, data_dir, "feature_counts")), "word"
    )
