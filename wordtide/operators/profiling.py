"""Catalog profiling: schema inference, field statistics and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wordtide.errors import FieldError
from wordtide.fields import MAX_FIELDS, Field, catalog_fields
from wordtide.functions import json_values
from wordtide.functions.dates import parse_date
from wordtide.functions.tokens import TOKEN_PATTERN
from wordtide.operators.catalog import deduplicate_by_key

# A field with a date-like name is categorical if its values average at least this many occurrences.
CATEGORY_REPEAT_THRESHOLD = 3


def infer_fields(parsed: DataFrame, key: str = "filename") -> DataFrame:
    """Infer a field definition for each key of the `record` maps from all of its values.

    Returns `(field_name, datatype, storage_type, is_unique, n_values, n_distinct)`.
    """
    value, name = F.col("value"), F.col("field_name")
    entries = parsed.select(F.explode("record").alias("field_name", "value")).filter(
        name != key
    )
    # Compute this before exploding, or every element's row would carry a copy of the whole list.
    flagged = entries.withColumn("listed", json_values.is_list(value))
    elements = F.explode_outer(json_values.elements(value)).alias("value")
    exploded = flagged.select(name, "listed", elements)
    per_value = exploded.groupBy(name, json_values.as_text(value).alias("text")).agg(
        F.count("*").alias("n"),
        F.bool_or("listed").alias("listed"),
        F.bool_and(json_values.is_integer(value)).alias("integral"),
    )
    has_value = F.isnotnull("text")
    per_field = per_value.groupBy(name).agg(
        F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("n_values"),
        F.count("text").alias("n_distinct"),
        (F.count_if("listed") == 0).alias("single"),
        F.bool_and(F.when(has_value, F.col("integral"))).alias("integral"),
    )
    is_label = name == "searchstring"
    is_time = name.rlike("date|time") & (
        F.col("n_values") < CATEGORY_REPEAT_THRESHOLD * F.col("n_distinct")
    )
    datatype = (
        F.when(is_label, "searchstring").when(is_time, "time").otherwise("categorical")
    )
    storage_type = (
        F.when(is_label, "text")
        .when(F.col("integral"), "integer")
        .otherwise("character")
    )
    return per_field.select(
        name,
        datatype.alias("datatype"),
        storage_type.alias("storage_type"),
        (is_label | F.col("single")).alias("is_unique"),
        "n_values",
        "n_distinct",
    )


def collect_fields(definitions: DataFrame) -> list[Field]:
    """Collect field definitions as `Field` objects, excluding the implicit `filename` field."""
    explicit_fields = definitions.filter(F.col("field_name") != "filename")
    rows = explicit_fields.limit(MAX_FIELDS + 1).collect()
    if len(rows) > MAX_FIELDS:
        raise FieldError(f"a catalog can have at most {MAX_FIELDS} fields")

    def parse_field(row: dict) -> Field:
        derived = tuple(tuple(pair) for pair in row.get("derived") or () if pair)
        type_info = row["datatype"], row["storage_type"], row["is_unique"]
        return Field(row["field_name"], *type_info, derived)

    return sorted(
        (parse_field(row.asDict()) for row in rows), key=lambda field: field.name
    )


def profile_fields(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per public field, with the min and max positive value of each time field.

    Catalogs use zero and negative numbers as sentinels for "unknown", which would distort the axes.
    """
    profiles = []
    for field in catalog_fields(fields):
        if not field.is_public:
            continue
        valid_value = F.lit(None)
        is_integral = isinstance(documents.schema[field.column].dataType, IntegralType)
        if field.datatype == "time" and is_integral:
            valid_value = F.when(F.col(field.column) > 0, F.col(field.column))
        metadata = (field.name, field.datatype, field.stored_as, field.is_unique)
        valid_value = valid_value.cast("bigint")
        profiles.append(
            F.struct(*map(F.lit, metadata), F.min(valid_value), F.max(valid_value))
        )
    schema = (
        "array<struct<field_name:string, datatype:string, storage_type:string, "
        "is_unique:boolean, min_value:bigint, max_value:bigint>>"
    )
    return documents.agg(F.array(*profiles).cast(schema).alias("fields")).select(
        F.inline("fields")
    )


def audit_inputs(texts: DataFrame, records: DataFrame, date_field: str) -> DataFrame:
    """Return `(filename, problem, n_texts, n_records)` per data quality issue in a build's inputs.

    Texts are hashed map-side, so the full text is never shuffled.
    """
    has_filename = F.col("filename") != ""
    digests = texts.filter(has_filename).select(
        "filename",
        F.sha2("text", 256).alias("digest"),
        F.col("text").rlike(TOKEN_PATTERN).alias("readable"),
    )
    text_stats = digests.groupBy("filename").agg(
        F.count("*").alias("n_texts"),
        (F.min("digest") != F.max("digest")).alias("conflicting"),
        F.count_if("readable").alias("n_readable"),
    )
    entries = records.filter(has_filename).select(
        "line_no", "filename", "searchstring", date_field
    )
    deduplicated = deduplicate_by_key(entries, "filename", n_records=F.count("*"))
    joined = text_stats.join(deduplicated, "filename", "full").fillna(
        0, ["n_texts", "n_records"]
    )

    n_texts = F.col("n_texts")
    n_records = F.col("n_records")
    checks = {
        "no_record": n_records == 0,
        "no_text": n_texts == 0,
        "repeated_record": n_records > 1,
        "repeated_text": n_texts > 1,
        "conflicting_text": F.col("conflicting"),
        "no_tokens": F.col("n_readable") == 0,
        "no_searchstring": (n_records > 0)
        & (F.coalesce("searchstring", F.lit("")) == ""),
        "bad_date": (F.trim(date_field) != "") & parse_date(date_field).isNull(),
    }
    problems = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return joined.select(
        "filename", F.explode(problems).alias("problem"), n_texts, n_records
    )
