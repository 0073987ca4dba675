"""Document lengths, stored in the catalog so that totals never require scanning the counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.logic import all_of
from wordtide.operators.distribution import align_to_buckets, union_all

LENGTH_COLUMNS = ("n_texts", "nwords", "nbigrams")

# The source table and column that are summed for each length column.
_LENGTH_SOURCES = {
    "n_texts": ("deliveries", "n_rows"),
    "nwords": ("unigrams", "freq"),
    "nbigrams": ("bigrams", "freq"),
}


def compute_document_lengths(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Compute `LENGTH_COLUMNS` per `doc_id` from whichever `_LENGTH_SOURCES` tables exist."""
    partial_lengths = [
        tables[table].select(
            "doc_id",
            *[
                (F.col(source) if c == target else F.lit(0)).alias(c)
                for c in LENGTH_COLUMNS
            ],
        )
        for target, (table, source) in _LENGTH_SOURCES.items()
        if tables.get(table) is not None
    ]
    combined = union_all(partial_lengths).filter(F.isnotnull("doc_id"))
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in LENGTH_COLUMNS]
    )


def with_initial_lengths(documents: DataFrame) -> DataFrame:
    """Initialize catalog rows with zero lengths and `completed` set to false."""
    zeros = {name: F.lit(0).cast("bigint") for name in LENGTH_COLUMNS}
    return documents.withColumns({"completed": F.lit(False), **zeros})


def add_lengths(
    catalog: DataFrame,
    lengths: DataFrame,
    completes: bool = False,
    n_buckets: int | None = None,
) -> DataFrame:
    """Increment the catalog's lengths. If `completes`, mark the updated documents as completed."""
    deltas = lengths.groupBy("doc_id").agg(
        *[F.sum(name).alias(f"_{name}") for name in LENGTH_COLUMNS]
    )
    deltas = align_to_buckets(deltas, "doc_id", n_buckets)
    updates = {
        name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in LENGTH_COLUMNS
    }
    if completes:
        updates["completed"] = F.col("completed") | F.isnotnull("_nwords")
    return (
        catalog.join(deltas, "doc_id", "left")
        .withColumns(updates)
        .select(*catalog.columns)
    )


def is_unprocessed() -> Column:
    """Return whether a document is not completed and has no data from a stream or batch load."""
    return all_of([~F.col("completed"), *(F.col(name) == 0 for name in LENGTH_COLUMNS)])
