"""Category dictionaries: the values of each categorical field, ranked by frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.fields import ID_SUFFIX, field_name
from wordtide.operators.columns import get_array_columns
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranking import with_row_numbers_per_group, top_rows_per_group


def count_categories(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute `(field_name, category, n_docs)` for all fields in one pass, excluding nulls."""
    entries = []
    for name in fields:
        values = (
            F.array_distinct(name)
            if name in get_array_columns(documents)
            else F.array(name)
        )
        entries += [F.lit(field_name(name)), values.cast("array<string>")]
    values_map = (
        F.create_map(*entries)
        if entries
        else F.lit(None).cast("map<string,array<string>>")
    )
    return (
        documents.select(F.explode(values_map).alias("field_name", "values"))
        .select("field_name", F.explode("values").alias("category"))
        .filter(F.isnotnull("category"))
        .groupBy("field_name", "category")
        .agg(F.count("*").alias("n_docs"))
    )


def rank_categories(
    documents: DataFrame, fields: Sequence[str], min_share: float = 0
) -> DataFrame:
    """Count categories and add `category_id`, each value's frequency rank within its field.

    Values that occur in less than `min_share` of the documents are excluded.
    """
    counts_df = count_categories(documents, fields)
    if min_share > 0:
        counts_df = counts_df.filter(
            F.col("n_docs") >= documents.agg(F.count("*") * min_share).scalar()
        )
    return with_row_numbers_per_group(
        counts_df, "field_name", _order_by_frequency(), "category_id"
    )


def compute_count_deltas(
    added: DataFrame, removed: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the nonzero changes to `count_categories` from the added and removed documents."""
    decrements_df = count_categories(removed, fields).withColumn(
        "n_docs", -F.col("n_docs")
    )
    return _sum_nonzero_counts(count_categories(added, fields).union(decrements_df))


def rank_changed_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `compute_count_deltas` output and re-rank categories without rescanning documents."""
    counts_df = _sum_nonzero_counts(categories.select(*changes.columns).union(changes))
    return with_row_numbers_per_group(
        counts_df, "field_name", _order_by_frequency(), "category_id"
    )


def top_categories(
    documents: DataFrame, fields: Sequence[str], more_than: int = 20, limit: int = 500
) -> DataFrame:
    """Return each field's most frequent values with their `rank_no`, for use in a search form."""
    frequent_df = count_categories(documents, fields).filter(
        F.col("n_docs") > more_than
    )
    return top_rows_per_group(frequent_df, ["field_name"], _order_by_frequency(), limit)


def with_category_ids(
    catalog: DataFrame, categories: DataFrame, field: str, key: str
) -> DataFrame:
    """Add `<field>__id`, so that a filter like `{"$lte": 10}` selects the top ten values."""
    id_col = f"{field}{ID_SUFFIX}"
    field_categories_df = categories.filter(F.col("field_name") == field_name(field))
    ids_df = field_categories_df.select("category", "category_id")
    if field not in get_array_columns(catalog):
        return join_lookup(catalog, ids_df.toDF(field, id_col), field, "left")
    exploded_df = join_lookup(
        catalog.select(key, F.explode(field).alias("category")), ids_df, "category"
    )
    per_document_df = exploded_df.groupBy(key).agg(
        F.collect_set("category_id").alias(id_col)
    )
    return catalog.join(per_document_df, key, "left")


def _sum_nonzero_counts(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("field_name", "category").agg(
        F.sum("n_docs").alias("n_docs")
    )
    return totals_df.filter(F.col("n_docs") != 0)


def _order_by_frequency() -> list[Column]:
    return [F.desc("n_docs"), F.asc("category")]
