"""Enrich documents with supplemental metadata, joined on an existing field."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.errors import FieldError
from wordtide.fields import Field
from wordtide.operators.catalog import (
    DROPPED_VALUES,
    conform_records,
    deduplicate_by_key,
    project_fields,
    normalize_field_columns,
)
from wordtide.operators.columns import get_array_columns
from wordtide.operators.distribution import union_all
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.session import materialize


def build_supplement_rows(
    records: DataFrame, key: str, fields: Sequence[Field], coerce: bool = False
) -> DataFrame:
    """Return the earliest record per key, with typed fields and sorted, deduplicated arrays."""
    typed = conform_records(deduplicate_by_key(records, key), fields, coerce)
    return _with_sorted_sets(typed, fields).drop("line_no", DROPPED_VALUES)


def build_typed_supplement_rows(
    df: DataFrame, key: str, fields: Sequence[Field]
) -> DataFrame:
    """Like `build_supplement_rows`, for input with `line_no`, the key and one column per field."""
    normalized = normalize_field_columns(df, fields)
    keyed = normalized.filter(F.isnotnull(key)).withColumn(
        key, F.col(key).cast("string")
    )
    return _with_sorted_sets(
        project_fields(deduplicate_by_key(keyed, key), fields, key), fields
    ).drop("line_no")


def find_duplicate_keys(records: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its record count and the retained record's `line_no`."""
    key_counts = records.groupBy(key).agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("line_no")
    )
    return key_counts.filter(F.col("n_lines") > 1)


def join_supplement(
    documents: DataFrame,
    supplement: DataFrame,
    key: str,
    flag_column: str | None = None,
) -> DataFrame:
    """Left join a supplement that has one row per `key`, without dropping or duplicating documents.

    Unmatched documents get nulls or empty arrays, and false in `flag_column` if it is given.
    If the join key is multi-valued, each new field collects the values for all the document's keys.
    """
    if key not in documents.columns:
        raise FieldError(f"the catalog has no field '{key}' to attach to")
    new_columns = [
        name for name in (*supplement.columns, flag_column) if name not in (key, None)
    ]
    existing_columns = {name.lower() for name in documents.columns}
    if conflicts := [name for name in new_columns if name.lower() in existing_columns]:
        raise FieldError(f"the catalog already has the fields {', '.join(conflicts)}")

    right_df = supplement.withColumnRenamed(key, "_key")
    if key in get_array_columns(documents):
        right_df, key = _aggregate_per_document(documents, right_df, key), "filename"
    left_df = documents.withColumn("_key", F.col(key).cast("string"))
    joined = join_lookup(
        left_df, right_df.withColumn("_covered", F.lit(True)), "_key", "left"
    )
    filled_arrays = {
        name: F.coalesce(name, F.array()) for name in get_array_columns(right_df)
    }
    flags = {flag_column: F.isnotnull("_covered")} if flag_column else {}
    return joined.withColumns(filled_arrays | flags).drop("_key", "_covered")


def resolve_supplement_chain(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """Resolve supplements transitively, e.g. document -> library -> town -> district.

    `cells` comes from `wordtide.sources.metadata.parse_cells`. Each iteration joins on the fields
    resolved by the previous one, and the earliest cell wins conflicts. Resolved fields are never
    overwritten, so cycles terminate. Returns `(filename, field_name, field_value, depth)`.
    """
    first_cell = F.min(F.struct("line_no", "column_no", "cell")).alias("link")
    links = cells.groupBy("key_field", "key_value", "field_name").agg(first_cell)
    links = materialize(
        links.filter(F.isnotnull("link.cell") & (F.col("field_name") != "filename")),
        "links",
    )
    is_filename_key = F.col("key_field") == "filename"
    field_lookup = Lookup.of(links.filter(~is_filename_key))

    frontier = (
        links.filter(is_filename_key)
        .withColumnRenamed("key_value", "filename")
        .join(documents, "filename", "left_semi")
    )
    levels: list[DataFrame] = []
    for depth in count(1):
        value = F.col("link.cell").alias("field_value")
        resolved = frontier.select(
            "filename", "field_name", value, F.lit(depth).alias("depth")
        )
        levels.append(materialize(resolved, f"chain-depth-{depth}"))
        join_keys = levels[-1].toDF("filename", "key_field", "key_value", "depth")
        matches = field_lookup.join(join_keys, ["key_field", "key_value"])
        if matches.isEmpty():
            break
        frontier = (
            matches.groupBy("filename", "field_name")
            .agg(F.min("link").alias("link"))
            .join(union_all(levels), ["filename", "field_name"], "left_anti")
        )
    return union_all(levels)


def _with_sorted_sets(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    arrays = [
        field.column for field in fields if not (field.is_unique or field.is_date)
    ]
    sorted_sets = {
        name: F.sort_array(F.array_distinct(F.array_compact(name))) for name in arrays
    }
    return df.withColumns(sorted_sets)


def _aggregate_per_document(
    documents: DataFrame, lookup: DataFrame, field: str
) -> DataFrame:
    """Re-key a supplement from an array field to filename, collecting its values into arrays."""
    doc_keys = documents.select(
        "filename", F.explode(F.col(field).cast("array<string>")).alias("_key")
    )
    sets = {name: F.collect_set(name) for name in lookup.columns if name != "_key"}
    sets |= {
        name: F.array_distinct(F.flatten(sets[name]))
        for name in get_array_columns(lookup)
    }
    aggs = [F.sort_array(values).alias(name) for name, values in sets.items()]
    return (
        join_lookup(doc_keys, lookup, "_key")
        .groupBy(F.col("filename").alias("_key"))
        .agg(*aggs)
    )
