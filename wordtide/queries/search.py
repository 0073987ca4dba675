"""Document search and sampling queries for chart drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import search
from wordtide.queries.periodicals import load_counts_corpus, load_text_corpus


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 English documents by relative frequency of "telegraph" and "electric"."""
    limits = {"word": ["telegraph", "electric"], "lang": "en"}
    results = search.search_documents(
        load_counts_corpus(spark, data_dir), limits, collation="lowercase"
    )
    return results.select(
        "filename", "rank_no", "searchstring", "hits", "nwords", "score"
    )


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 documents by relative frequency of "the railway" in the raw texts."""
    corpus = load_text_corpus(spark, data_dir)
    results = search.search_documents(
        corpus, {"word": "the railway"}, collation="lowercase"
    )
    return results.select(
        "filename", "rank_no", "searchstring", "hits", "nwords", "score"
    )


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 documents containing "war", uniformly at random."""
    corpus = load_counts_corpus(spark, data_dir)
    sampled = search.sample_documents(
        corpus, {"word": "war"}, seed=42, collation="lowercase"
    )
    return sampled.select("filename", "searchstring", "hits")


def sample_documents_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 documents containing "railway", weighted by hit count."""
    corpus = load_counts_corpus(spark, data_dir)
    limits = {"word": "railway"}
    sampled = search.sample_documents(
        corpus, limits, seed=42, weighted=True, collation="lowercase"
    )
    return sampled.select("filename", "draw_no", "searchstring", "hits")


def top_documents_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five documents by relative frequency of "railway" and of "canal"."""
    searches = {word: {"word": word} for word in ("railway", "canal")}
    corpus = load_counts_corpus(spark, data_dir)
    top_docs = search.top_documents_by_group(
        corpus, searches, ["year"], k=5, collation="lowercase"
    )
    dated_docs = top_docs.filter(F.isnotnull("year")).withColumnRenamed(
        "search", "term"
    )
    return dated_docs.select(
        "term", "year", "rank_no", "filename", "searchstring", "hits", "score"
    )
