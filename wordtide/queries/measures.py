"""Example queries that demonstrate each basic measure in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import count
from wordtide.queries.periodicals import load_counts_corpus

_HARBOR_VS_HARBOUR = {
    "limits": {"word": "harbor"},
    "compare_limits": {"word": "harbour"},
}
_RAILWAY_VS_CANAL = {"limits": {"word": "railway"}, "compare_limits": {"word": "canal"}}


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of "liberty" by author."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits={"word": "liberty"}, groups="author", measures="WordCount"
    )


def text_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents containing "fever" by publication."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits={"word": "fever"}, groups="publication", measures="TextCount"
    )


def compare_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count "snow" and total words in poetry by year. Years with no matches report zero hits."""
    corpus = load_counts_corpus(spark, data_dir)
    limits = {"word": "snow", "genre": "poetry"}
    return count(
        corpus, limits=limits, groups="year", measures=["WordCount", "TotalWords"]
    )


def words_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occurrences of "trade" per million words by publication."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus,
        limits={"word": "trade"},
        groups="publication",
        measures="WordsPerMillion",
    )


def words_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of "railway" to "canal" occurrences by year."""
    return count(
        load_counts_corpus(spark, data_dir),
        **_RAILWAY_VS_CANAL,
        groups="year",
        measures="WordsRatio",
    )


def text_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of documents containing "railway" to those containing "canal" by genre."""
    return count(
        load_counts_corpus(spark, data_dir),
        **_RAILWAY_VS_CANAL,
        groups="genre",
        measures="TextRatio",
    )


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words in news by year, the denominator for a search for "war"."""
    corpus = load_counts_corpus(spark, data_dir)
    limits = {"word": "war", "genre": "news"}
    return count(corpus, limits=limits, groups="year", measures="TotalWords")


def total_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents in the letter genre by year, the denominator for a search for "war"."""
    corpus = load_counts_corpus(spark, data_dir)
    limits = {"word": "war", "genre": "letter"}
    return count(corpus, limits=limits, groups="year", measures="TotalTexts")


def sum_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum occurrences of "harbor" and "harbour" by year."""
    return count(
        load_counts_corpus(spark, data_dir),
        **_HARBOR_VS_HARBOUR,
        groups="year",
        measures="SumWords",
    )


def sum_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum document counts for "harbor" and "harbour" by genre. Documents with both count twice."""
    return count(
        load_counts_corpus(spark, data_dir),
        **_HARBOR_VS_HARBOUR,
        groups="genre",
        measures="SumTexts",
    )


def text_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of documents containing "electric" by year."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits={"word": "electric"}, groups="year", measures="TextPercent"
    )


def hits_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occurrences of "harvest" per matching document by genre."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits={"word": "harvest"}, groups="genre", measures="HitsPerMatch"
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean document length in words by genre and language."""
    return count(
        load_counts_corpus(spark, data_dir),
        groups=["genre", "lang"],
        measures="TextLength",
    )
