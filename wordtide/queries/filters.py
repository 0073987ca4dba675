"""Word and document counts for corpus subsets selected by metadata filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import count, count_named_series
from wordtide.queries.periodicals import load_counts_corpus

SIZE_MEASURES = ["WordCount", "TextCount"]


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word count, document count and mean document length by publication and language."""
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, groups=["publication", "lang"], measures=[*SIZE_MEASURES, "TextLength"]
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ungrouped totals for four filters. A filter with no matches still returns a row."""
    requests = {
        "all": {},
        "fiction": {"genre": "fiction"},
        "fiction_love": {"genre": "fiction", "word": "love"},
        "unknown_word": {"word": "zzqx"},
    }
    corpus = load_counts_corpus(spark, data_dir)
    return count_named_series(
        corpus,
        "request",
        requests,
        groups=[],
        measures=SIZE_MEASURES,
        collation="lowercase",
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English news and editorials by publication. The empty author filter is a no-op."""
    limits = {"genre": ["news", "Editorial"], "lang": "en", "author": []}
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits=limits, groups=["genre", "publication"], measures=SIZE_MEASURES
    )


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts excluding news, advertisements and anonymous documents. Nulls are kept."""
    limits = {
        "genre": {"$ne": ["news", "advertisement"]},
        "author": {"$ne": "Anonymous"},
    }
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits=limits, groups=["genre", "lang"], measures=SIZE_MEASURES
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for issues 5 to 40 in a year range, comparing issue strings numerically."""
    limits = {
        "issue": {"$gte": 5, "$lte": 40},
        "year": {"$gt": 1860, "$lt": [1900, 1925]},
    }
    return count(
        load_counts_corpus(spark, data_dir),
        limits=limits,
        groups="issue",
        measures=SIZE_MEASURES,
    )


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for publications whose names match either of two regular expressions."""
    limits = {"publication": {"$grep": ["herald|observer", "^the [a-m]"]}}
    corpus = load_counts_corpus(spark, data_dir)
    return count(corpus, limits=limits, groups="publication", measures=SIZE_MEASURES)


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by genre and year using nested AND/OR filters.

    Matches poetry from any year, plus fiction, reviews and anonymous documents over four pages
    from 1900 onward. German documents are excluded.
    """
    content_filters = [
        {"genre": ["fiction", "review"]},
        {"author": "Anonymous", "pages": {"$gt": 4}},
    ]
    since_1900_filter = {"$AND": [{"year": {"$gte": 1900}}, {"$OR": content_filters}]}
    limits = {"lang": {"$ne": "de"}, "$or": [{"genre": "poetry"}, since_1900_filter]}
    corpus = load_counts_corpus(spark, data_dir)
    return count(
        corpus, limits=limits, groups=["genre", "year"], measures=SIZE_MEASURES
    )


def filter_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents about trade or shipping, and those with any other subject, by genre.

    Each document is counted at most once per request.
    """
    subjects = ["trade", "shipping"]
    requests = {
        "any_of": {"subjects": subjects},
        "other_than": {"subjects": {"$ne": subjects}},
    }
    corpus = load_counts_corpus(spark, data_dir)
    return count_named_series(
        corpus, "request", requests, groups="genre", measures=SIZE_MEASURES
    )


def count_by_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's share of all documents and words. Subjects may share documents."""
    corpus = load_counts_corpus(spark, data_dir)
    shares = count(
        corpus,
        groups="*subjects",
        measures=[*SIZE_MEASURES, "TextPercent", "WordsRatio"],
    )
    return shares.withColumnRenamed("subjects", "subject")
