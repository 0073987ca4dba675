"""Maintenance and profiling jobs for a stored corpus."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wordtide import placement
from wordtide.corpus import read_current_catalog
from wordtide.operators import encoding
from wordtide.operators.ngrams import sum_sparse_frequencies
from wordtide.operators.profiling import profile_fields
from wordtide.operators.vocabulary import with_match_keys
from wordtide.plans import layout
from wordtide.plans.changes import TOMBSTONE_TABLE, stage_purge, exclude_withdrawn
from wordtide.store import Store


def compact_store(spark: SparkSession, folder: str) -> Store:
    """Compact the folders written by appends and streaming jobs into one per table.

    Counts are aggregated to one row per document and n-gram and sorted by word, and the catalog is
    rebucketed for its current size. Ids, progress markers and query results are unchanged, so a
    stream can resume afterwards. Readers use the old tables until all compacted ones are complete.
    Deferred withdrawals are purged in the same pass over the counts.
    """
    store = Store(spark, folder)
    counts_to_compact = {}
    compacted_parts = store.properties.setdefault("compacted", {})
    counts = {
        name: store.read(name) for name in ("unigrams", "bigrams") if name in store
    }
    for name, df in counts.items():
        if store.parts(name) != compacted_parts.get(name) or TOMBSTONE_TABLE in store:
            counts_to_compact[name] = exclude_withdrawn(store, df)
    stage_purge(store, spared=placement.include_table_copies(store, counts))
    other_tables = set(store.tables) - {
        "catalog",
        "arrivals",
        *counts,
        *placement.BY_DOCUMENT_TABLES.values(),
    }
    fragmented = {
        name: store.read(name) for name in other_tables if len(store.parts(name)) > 1
    }
    tables = placement.aggregate_and_apply_layouts(
        store, counts_to_compact
    ) | placement.apply_layouts(store, fragmented)
    if "arrivals" in store or len(store.parts("catalog")) > 1:
        row_count = store.read("catalog").count()
        tables["catalog"] = placement.bucket_full_catalog(
            store, read_current_catalog(store), row_count
        )
    staged = store.stage(tables)
    store.forget("arrivals")
    compacted_parts |= {name: store.parts(name) for name in counts}
    store.commit(placement.copies(store, staged))
    return store


def index_by_document(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> Store:
    """Set which of `unigrams`, `bigrams` and `topic_words` have a copy partitioned by document.

    A request that lists all words, bigrams or topic words of a few documents then reads only their
    id ranges. Each copy takes about as much space as its table and does not affect query results.
    Copies of tables not in `tables` are dropped. Missing copies are backfilled from the stored
    counts, and every later job keeps them up to date.
    """
    store = Store(spark, folder)
    placement.declare_layout(store, tables, placement.declared(store)["ids_per_range"])
    store.forget(
        *(
            copy
            for table, copy in placement.BY_DOCUMENT_TABLES.items()
            if table not in tables
        )
    )
    missing = [
        name
        for name in tables
        if name in store and placement.BY_DOCUMENT_TABLES[name] not in store
    ]
    store.commit(placement.copies(store, {name: store.read(name) for name in missing}))
    return store


def store_vocabulary(folder: str, vocabulary: DataFrame) -> Store:
    """Store a vocabulary with precomputed match keys to avoid stemming at query time."""
    store = Store(vocabulary.sparkSession, folder)
    store.commit({"vocabulary": with_match_keys(vocabulary)})
    return store


def summarize_counts(store: Store) -> DataFrame:
    """Run `summarize_documents` on the stored count tables, for the documents that have counts.

    An n-gram may be stored in several parts. Only three columns need its rows aggregated first,
    which shuffles all counts. Spark prunes that join if the caller selects none of them.
    """
    counts = exclude_withdrawn(store, encoding.stack_counts(store))
    summary = encoding.summarize_documents(counts)
    if len(store.folders("unigrams")) <= 1:
        return summary
    ngram_columns = "distinct_words", "distinct_bigrams", "top_word_id"
    ngram_summary = encoding.summarize_documents(
        sum_sparse_frequencies(counts, "doc_id", "word1_id", "word2_id")
    )
    joined = summary.drop(*ngram_columns).join(
        ngram_summary.select("doc_id", *ngram_columns), "doc_id", "left"
    )
    return joined.select(*summary.columns)


def describe_documents(store: Store) -> DataFrame:
    """Join the catalog with per-document count statistics, for validating a build."""
    summary = summarize_counts(store).drop("nwords", "nbigrams")
    joined = read_current_catalog(store).join(summary, "doc_id", "left")
    return joined.fillna(0, ["distinct_words", "distinct_bigrams"])


def describe_fields(store: Store) -> DataFrame:
    """Run `profile_fields` on a stored corpus, including its supplements."""
    return profile_fields(store.read("catalog"), layout.stored_fields(store))
