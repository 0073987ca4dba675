"""Queries that validate, profile and prepare the catalog."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.fields import Field, column_name
from wordtide.functions.dates import TIME_AXES, parse_date
from wordtide.operators import catalog, categories, date_audit, profiling
from wordtide.operators.columns import unpivot_cells
from wordtide.plans import metadata
from wordtide.queries.periodicals import (
    CATEGORICAL_FIELDS,
    read_field_descriptions,
    documents,
    table,
)
from wordtide.session import scratch_folder
from wordtide.sources.catalog import filter_accepted, parse_catalog_lines
from wordtide.store import Store


def audit_corpus_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filenames with missing, duplicate or invalid texts or catalog records."""
    texts = table(spark, data_dir, "texts")
    records = table(spark, data_dir, "catalog_records")
    return profiling.audit_inputs(texts, records, date_field="pub_date")


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new catalog filenames to the existing document ID registry and commit it."""
    registry, records = (
        table(spark, data_dir, name) for name in ("text_ids", "catalog_records")
    )
    store = Store(spark, scratch_folder(spark, "registry"))
    store.commit({"registry": catalog.extend_registry(registry, records)})
    return store.read("registry").select("filename", "doc_id", "is_new")


def infer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON catalog's schema and write it to a field descriptions file."""
    path = f"{scratch_folder(spark, 'descriptions')}/field_descriptions.json"
    return metadata.describe_catalog(table(spark, data_dir, "catalog_lines"), path)


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON catalog with declared types; return valid values and drop counts per field."""
    fields = [
        replace(field, derived=()) for field in read_field_descriptions(spark, data_dir)
    ]
    cells = {}
    for field in fields:
        values = (
            F.array_compact(F.array(field.column))
            if field.is_unique
            else F.col(field.column)
        )
        dropped_count = F.coalesce(F.col(catalog.DROPPED_VALUES)[field.name], F.lit(0))
        cells[field.name] = (values, dropped_count)
    unpivot_expr = unpivot_cells(
        cells, "field_name string, field_values array<string>, n_bad int"
    )
    return _prepare_records(spark, data_dir, fields).select("filename", unpivot_expr)


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the JSON catalog with dates as integer time fields; return those fields unpivoted."""
    fields = read_field_descriptions(spark, data_dir)
    cells = {
        name: (F.col(column_name(name)),)
        for field in fields
        for name in field.time_axes()
    }
    unpivot_expr = unpivot_cells(cells, "derived_field string, derived_value int")
    return _prepare_records(spark, data_dir, fields).select("filename", unpivot_expr)


def explode_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON catalog's multi-valued fields into one row per document, field and value."""
    parsed = parse_catalog_lines(table(spark, data_dir, "catalog_lines"))
    records = catalog.get_earliest_records(filter_accepted(parsed))
    return catalog.explode_list_fields(
        records, read_field_descriptions(spark, data_dir)
    )


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category dictionaries by ranking each field's values by document count."""
    return categories.rank_categories(documents(spark, data_dir), CATEGORICAL_FIELDS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each categorical field for use as search facets."""
    return categories.top_categories(documents(spark, data_dir), CATEGORICAL_FIELDS)


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queryable fields, including the value range of each time field."""
    fields = read_field_descriptions(spark, data_dir)
    prepared = catalog.prepare_documents(
        table(spark, data_dir, "catalog_records"), fields
    )
    return profiling.profile_fields(prepared, fields)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication date as a timestamp, or null if parsing fails."""
    records = table(spark, data_dir, "catalog_records")
    return records.select("line_no", parse_date("pub_date").alias("parsed"))


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile publication date formats, reporting parseable counts and date component order."""
    return date_audit.audit_dates(table(spark, data_dir, "catalog_records"), "pub_date")


def date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's year, month, week and day buckets on absolute time axes."""
    return _derive_time_axes(
        spark, data_dir, (axis for axis in TIME_AXES if axis[1] is None)
    )


def date_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cyclical date parts within the year, month, week and day."""
    return _derive_time_axes(
        spark, data_dir, (axis for axis in TIME_AXES if axis[1] is not None)
    )


def _prepare_records(
    spark: SparkSession, data_dir: str, fields: list[Field]
) -> DataFrame:
    lines = table(spark, data_dir, "catalog_lines")
    return metadata.prepare_catalog(
        scratch_folder(spark, "catalog"), lines, fields
    ).read("records")


def _derive_time_axes(
    spark: SparkSession, data_dir: str, axes: Iterable[tuple]
) -> DataFrame:
    records = table(spark, data_dir, "catalog_records")
    date_field = Field("pub_date", "time", derived=tuple(axes))
    return catalog.prepare_documents(records, [date_field]).drop("line_no")
