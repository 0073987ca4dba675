"""Streaming jobs that process all available input, then read their results from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.collation import Collation
from wordtide.plans.append import import_corpus
from wordtide.plans.maintenance import summarize_counts
from wordtide.queries.periodicals import FIELDS, documents, read_table_stream, table
from wordtide.session import scratch_folder
from wordtide.store import Store
from wordtide.streaming.catalog import read_records, upsert_records
from wordtide.streaming.ingest import ingest_feature_counts, ingest_texts
from wordtide.streaming.search_log import track_searches
from wordtide.streaming.trend import track_words


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode streamed texts with the existing IDs and summarize each document that has counts."""
    store_dir = _create_corpus_without_counts(spark, data_dir)
    ingest_texts(
        read_table_stream(spark, data_dir, "texts"), store_dir
    ).awaitTermination()
    summary = summarize_counts(Store(spark, store_dir))
    return summary.select("doc_id", "nwords", "nbigrams", "distinct_words")


def stream_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest texts as in `stream_ingest`, deduplicating any that the supplier redelivers."""
    texts = read_table_stream(spark, data_dir, "texts")
    store_dir = _create_corpus_without_counts(spark, data_dir)
    ingest_texts(texts, store_dir, skip_repeats=True).awaitTermination()
    summary = summarize_counts(Store(spark, store_dir))
    return summary.select("doc_id", "nwords", "nbigrams", "distinct_words")


def stream_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode streamed word counts with the existing IDs and summarize them per document."""
    store_dir = _create_corpus_without_counts(spark, data_dir)
    ingest_feature_counts(
        read_table_stream(spark, data_dir, "feature_counts"), store_dir
    ).awaitTermination()
    summary = summarize_counts(Store(spark, store_dir))
    return summary.select("doc_id", "nwords", "distinct_words", "top_word_id")


def stream_word_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly frequency of "telegraph" over a deduplicated stream of texts."""
    texts = read_table_stream(spark, data_dir, "texts")
    store_dir = scratch_folder(spark, "trend")
    catalog = documents(spark, data_dir)
    query = track_words(
        texts, catalog, store_dir, ["telegraph"], ["year"], Collation.LOWERCASE
    )
    query.awaitTermination()
    return Store(spark, store_dir).read("trend")


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed catalog lines and return the latest record for each filename."""
    lines = read_table_stream(spark, data_dir, "catalog_lines")
    store_dir = scratch_folder(spark, "catalog")
    upsert_records(lines, store_dir, FIELDS, coerce=False).awaitTermination()
    latest_records = read_records(spark, store_dir)
    return latest_records.select(
        "filename", "line_no", "searchstring", "title", "n_versions"
    )


def stream_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct clients per hour and corpus from the streamed access log."""
    store_dir = scratch_folder(spark, "usage")
    track_searches(
        read_table_stream(spark, data_dir, "access_log"), store_dir
    ).awaitTermination()
    return Store(spark, store_dir).read("hourly")


def _create_corpus_without_counts(spark: SparkSession, data_dir: str) -> str:
    registry = table(spark, data_dir, "text_ids")
    vocabulary = table(spark, data_dir, "word_list")
    return import_corpus(scratch_folder(spark, "corpus"), registry, vocabulary).root
