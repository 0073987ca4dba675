"""Physical layout of a stored corpus, designed to minimize I/O for queries and updates.

unigrams          sorted by word, so a search reads only a few pages of a few files
bigrams           range-partitioned by first word and sorted by second: a first-word search
                  reads a few files, and a second-word search reads one row group per file
words_by_document a copy of the unigrams partitioned by document id range, so a per-word
                  query reads only its documents' partitions. Bigrams and topic words can
                  have a similar copy
catalog           partitioned by id range, so an update rewrites only affected partitions,
                  and bucketed by id, so a join with counts never shuffles it
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.errors import RequestError
from wordtide.functions.logic import any_of
from wordtide.operators.distribution import summing_tasks
from wordtide.operators.encoding import word_id_columns
from wordtide.operators.lookup import Lookup
from wordtide.operators.ngrams import sum_frequencies
from wordtide.store import Store
from wordtide.tables import RANGE_COLUMN, TableWriteSpec, BucketSpec, range_of

WORDS_BY_DOCUMENT = "words_by_document"
# Maps each count table that supports a document-partitioned copy to the name of that copy.
BY_DOCUMENT_TABLES = {
    "unigrams": WORDS_BY_DOCUMENT,
    "bigrams": "pairs_by_document",
    "topic_words": "topic_words_by_document",
}
IDS_PER_RANGE = 32_768
DOCUMENTS_PER_BUCKET = 1_000_000
ROW_GROUP_BYTES = 4 * 2**20

_FEWEST_BUCKETS = 8
# Maximum number of id ranges to push down to a scan for data skipping within files.
_MAX_PUSHDOWN_RANGES = 32


def declare_layout(
    store: Store,
    by_document: bool | Collection[str] = True,
    ids_per_range: int = IDS_PER_RANGE,
) -> None:
    """Record the corpus layout. `by_document` lists the tables to copy; True means unigrams."""
    if not isinstance(by_document, bool):
        if not set(by_document) <= set(BY_DOCUMENT_TABLES):
            raise RequestError(
                f"only {', '.join(BY_DOCUMENT_TABLES)} can be stored by document"
            )
        by_document = sorted(set(by_document))
    store.properties["placement"] = {
        "by_document": by_document,
        "ids_per_range": ids_per_range,
    }


def declared(store: Store) -> dict:
    """Return the `declare_layout` settings. Legacy corpora have no document-partitioned copies."""
    return store.properties.get(
        "placement", {"by_document": False, "ids_per_range": IDS_PER_RANGE}
    )


def get_copied_tables(store: Store) -> list[str]:
    """Return the count tables configured to get a document-partitioned copy once they have rows."""
    by_document = declared(store)["by_document"]
    return ["unigrams"] if by_document is True else by_document or []


def include_table_copies(store: Store, tables: Collection[str]) -> list[str]:
    """Return the given tables plus any of their copies that exist in the store."""
    return [
        *tables,
        *(
            BY_DOCUMENT_TABLES[table]
            for table in tables
            if BY_DOCUMENT_TABLES.get(table) in store
        ),
    ]


def apply_layout(
    store: Store, table: str, df: DataFrame, shuffle: bool = True
) -> TableWriteSpec:
    """Partition and sort rows for a table. Without `shuffle`, word-sorted counts are not shuffled.

    The range partitioning key includes the document id, spreading frequent words over many files.
    """
    if table == "catalog" and store.buckets(table):
        return _repartition_by_bucket(store, df, store.buckets(table))
    if not (word_cols := word_id_columns(df)) or "doc_id" not in df.columns:
        return TableWriteSpec(df.hint("rebalance") if shuffle else df)
    if table in BY_DOCUMENT_TABLES.values():
        df = df.withColumn(RANGE_COLUMN, _range(store))
        order = [RANGE_COLUMN, "doc_id", *word_cols]
        df = _repartition_by_range(df, *order).sortWithinPartitions(*order)
    else:
        df = _repartition_by_range(df, *word_cols, "doc_id") if shuffle else df
        df = df.sortWithinPartitions(*reversed(word_cols), "doc_id")
    return wrap_presorted(df)


def wrap_presorted(counts: DataFrame) -> TableWriteSpec:
    """Build a write spec for partition-sorted counts, with small row groups for data skipping."""
    return TableWriteSpec(counts, {"parquet.block.size": ROW_GROUP_BYTES})


def apply_layouts(
    store: Store, tables: Mapping[str, DataFrame], shuffle: bool = True
) -> dict[str, TableWriteSpec]:
    """Call `apply_layout` for each table."""
    return {
        table: apply_layout(store, table, df, shuffle) for table, df in tables.items()
    }


def aggregate_and_apply_layouts(
    store: Store, tables: Mapping[str, DataFrame]
) -> dict[str, TableWriteSpec]:
    """Sum counts with duplicate keys and call `apply_layouts`, using one shuffle for both."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        word_cols = word_id_columns(df)
        keys = ["doc_id", *word_cols, *({"topic"} & set(df.columns))]
        return sum_frequencies(
            _repartition_by_range(df.select(*keys, "freq"), *word_cols, "doc_id"), *keys
        )

    return apply_layouts(
        store,
        {name: aggregate_counts(df) for name, df in tables.items()},
        shuffle=False,
    )


def bucket_full_catalog(
    store: Store, df: DataFrame, n_documents: int
) -> TableWriteSpec:
    """Bucket the catalog for a full overwrite, scaling the bucket count with `n_documents`."""
    n_buckets = max(_FEWEST_BUCKETS, math.ceil(n_documents / DOCUMENTS_PER_BUCKET))
    return _repartition_by_bucket(store, df, BucketSpec(n_buckets, "doc_id"))


def copies(store: Store, written: Mapping[str, DataFrame]) -> dict[str, TableWriteSpec]:
    """Build write specs for the document-partitioned copies of the newly `written` counts."""
    copy_dfs = {
        BY_DOCUMENT_TABLES[table]: written[table]
        for table in get_copied_tables(store)
        if table in written
    }
    return apply_layouts(store, copy_dfs)


def words_of(
    store: Store, documents: DataFrame, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Read the stored `documents`' rows from each table's document-partitioned copy, if it exists.

    The result may include other documents. Unrelated id ranges are pruned before file listing.
    """
    copied_tables = [
        table for table in tables if BY_DOCUMENT_TABLES.get(table) in store
    ]
    return {
        table: _filter_to_document_ranges(store, BY_DOCUMENT_TABLES[table], documents)
        for table in copied_tables
    }


def slices_holding(store: Store, table: str, keys: Lookup) -> list[str]:
    """Return the table's slices that contain any of `keys`, a materialized single-column lookup."""
    (key,), slices = keys.table.columns, store.slices(table)
    if key == "doc_id" and len({range_of(name) for name in slices}) > 1:
        id_bounds = _get_doc_id_bounds(store, table, keys.table)
        slices = [name for name in slices if range_of(name) in id_bounds]
    if not slices:
        return []
    slice_keys = store.read(table, slices).select(
        key, store.slice_name(table).alias("_slice")
    )
    matching_slices = (
        keys.join(slice_keys, key, "left_semi").select("_slice").distinct()
    )
    return sorted(name for (name,) in matching_slices.collect())


def _repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys` into partitions small enough to fit in a task's memory."""
    n_tasks = summing_tasks(df)
    return (
        df.repartitionByRange(n_tasks, *keys)
        if n_tasks
        else df.repartitionByRange(*keys)
    )


def _filter_to_document_ranges(
    store: Store, table: str, documents: DataFrame
) -> DataFrame:
    id_bounds = _get_doc_id_bounds(store, table, documents)
    df = store.read(
        table, [name for name in store.slices(table) if range_of(name) in id_bounds]
    )
    if len(id_bounds) > _MAX_PUSHDOWN_RANGES:
        return df
    return df.filter(
        any_of(F.col("doc_id").between(*bounds) for bounds in id_bounds.values())
    )


def _get_doc_id_bounds(
    store: Store, table: str, documents: DataFrame
) -> dict[int, list[int]]:
    """Return the min and max `doc_id` of `documents` in each of the table's id ranges."""
    by_range = documents.groupBy(_range(store, store.buckets(table)))
    rows = by_range.agg(F.min("doc_id"), F.max("doc_id")).collect()
    return {range_id: bounds for range_id, *bounds in rows}


def _repartition_by_bucket(
    store: Store, df: DataFrame, buckets: BucketSpec
) -> TableWriteSpec:
    """Repartition to one partition per bucket, so each task writes one file per id range."""
    partitioned = df.withColumn(RANGE_COLUMN, _range(store, buckets)).repartition(
        *buckets
    )
    return TableWriteSpec(partitioned, buckets=buckets)


def _range(store: Store, buckets: BucketSpec | None = None) -> Column:
    """Return the range id. Bucketed tables use wider ranges to keep documents per file the same."""
    width = declared(store)["ids_per_range"] * (buckets.number if buckets else 1)
    return F.expr(f"doc_id DIV {min(width, 2**63 - 1)}")
