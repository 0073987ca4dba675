"""Convert catalog records into documents with ids, typed fields and time axes.

Each record has a `filename` and a unique `line_no` that gives its ingestion order. Records read
from JSON also have `record`, a map of type-tagged values (see `wordtide.functions.json_values`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StringType

from wordtide.fields import STORAGE_TYPES, Field, catalog_fields, column_name
from wordtide.functions import json_values
from wordtide.functions.constants import typed_literal
from wordtide.functions.dates import TIME_AXES, parse_date, year_as_date_text
from wordtide.functions.text import cast_if_matches
from wordtide.operators.columns import with_computed
from wordtide.operators.ranking import with_row_numbers

# Delimiter used to concatenate multiple values supplied for a single-valued field.
VALUE_SEPARATOR = "--"

# Output column of `conform_records` that maps each field to its number of invalid values.
DROPPED_VALUES = "_dropped_values"


def deduplicate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[..., Column] = F.min_by,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the lowest `line_no` per key, or the highest if `agg_func` is `F.max_by`.

    Partial aggregation reduces a hot key to one row per task before the shuffle. `extra_aggs`
    adds named aggregates over each key's rows.
    """
    aggs = [
        agg_func(name, "line_no").alias(name)
        for name in df.columns
        if name not in (key, *extra_aggs)
    ]
    return df.groupBy(key).agg(
        *aggs, *[column.alias(name) for name, column in extra_aggs.items()]
    )


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return a catalog's documents: the earliest record for each non-empty filename."""
    return deduplicate_by_key(records.filter(F.col("filename") != ""), "filename")


def prepare_documents(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Deduplicate records by filename and select `line_no`, `filename` and the catalog fields."""
    normalized_df = normalize_field_columns(records, fields)
    needed_cols = {
        "line_no",
        "filename",
        *(f.column for f in [*fields, *catalog_fields(fields)]),
    }
    pruned_df = normalized_df.select(
        *[name for name in normalized_df.columns if name in needed_cols]
    )
    return project_fields(get_earliest_records(pruned_df), fields)


def normalize_field_columns(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rename columns of typed records from `Field.name` to `Field.column` where needed."""
    existing_cols = set(records.columns)
    renames = {
        f.name: f.column
        for f in fields
        if f.column not in existing_cols and f.name != "line_no"
    }
    return records.toDF(*[renames.get(name, name) for name in records.columns])


def project_fields(
    records: DataFrame, fields: Sequence[Field], key: str = "filename"
) -> DataFrame:
    """Select the declared columns of typed records, replacing each date with its time axes.

    Existing axis columns are kept, missing fields are null, and columns with a mismatched type
    are converted as in `conform_records`.
    """
    types = {column.name: column.dataType for column in records.schema}
    dates = {
        field: _cast_date_field(field, types[field.column])
        for field in fields
        if field.is_date and field.column in types
    }
    with_axes_df = _with_time_axes(records, dates)
    columns = [
        _cast_to_declared_type(with_axes_df, field).alias(field.column)
        for field in catalog_fields(fields)
    ]
    return with_axes_df.select("line_no", key, *columns)


def conform_records(
    records: DataFrame, fields: Sequence[Field], coerce: bool = True
) -> DataFrame:
    """Convert the `record` maps into one typed column per field, expanding dates into time axes.

    A scalar in a multi-valued field becomes an array. A list in a single-valued field is
    concatenated, and a number in a text field becomes a string; without `coerce`, both are omitted
    instead. Invalid values in a numeric field are dropped and counted in `DROPPED_VALUES`.
    """
    dates = {field: _parse_json_date(field) for field in fields if field.is_date}
    non_date_fields = [field for field in fields if not field.is_date]
    extracted_df = with_computed(
        _with_time_axes(records, dates),
        _texts=_build_field_values_map(non_date_fields, coerce),
    )

    columns, dropped_entries = {}, []
    for field in non_date_fields:
        values = raw_values = F.col("_texts")[field.name]
        if _get_value_pattern(field):
            values = F.array_compact(F.transform(raw_values, _make_converter(field)))
            dropped_entries += [F.lit(field.name), F.size(raw_values) - F.size(values)]
        columns[field.name] = (F.get(values, 0) if field.is_unique else values).alias(
            field.column
        )
    ordered_cols = [
        columns.get(field.name, field.column) for field in catalog_fields(fields)
    ]
    dropped_counts = (
        F.create_map(*dropped_entries).cast("map<string,int>").alias(DROPPED_VALUES)
    )
    return extracted_df.select(
        *[name for name in records.columns if name != "record"],
        *ordered_cols,
        dropped_counts,
    )


def explode_list_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode multi-valued fields into `(filename, field_name, element_no, element)` rows."""
    field_names = [field.name for field in fields if not field.is_unique]
    entries_df = records.select(
        "filename", F.explode("record").alias("field_name", "value")
    )
    exploded_df = entries_df.filter(F.col("field_name").isin(field_names)).select(
        "filename", "field_name", F.posexplode(json_values.elements(F.col("value")))
    )
    return exploded_df.select(
        "filename",
        "field_name",
        (F.col("pos") + 1).alias("element_no"),
        json_values.as_text(F.col("col")).alias("element"),
    ).filter(F.isnotnull("element"))


def extract_date_text(name: str) -> Column:
    """Extract the date in `record[name]` as a string, treating an integer as a year."""
    value = F.col("record")[name]
    return F.coalesce(json_values.as_string(value), year_as_date_text(value))


def assign_new_doc_ids(
    documents: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return the documents not in the registry, replacing `line_no` with a new `doc_id`.

    Ids follow ingestion order and start above the registry's maximum, so none is reused.
    """
    max_id = 0
    if registry is not None:
        max_id = registry.agg(F.max("doc_id")).first()[0] or 0
        documents = documents.join(registry.select("filename"), "filename", "left_anti")
    numbered_df = with_row_numbers(documents, ["line_no"], "doc_id", after=max_id)
    return numbered_df.select(
        "doc_id", *[name for name in documents.columns if name != "line_no"]
    )


def extend_registry(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Append new filenames to the registry, returning `(filename, doc_id, completed, is_new)`."""
    added_df = assign_new_doc_ids(
        get_earliest_records(records.select("line_no", "filename")), registry
    )
    new_df = added_df.select("filename", "doc_id", F.lit(False).alias("completed"))
    existing_df = registry.select(*new_df.columns).withColumn("is_new", F.lit(False))
    return existing_df.unionByName(new_df.withColumn("is_new", F.lit(True)))


def _with_time_axes(records: DataFrame, dates: dict[Field, Column]) -> DataFrame:
    if not dates:
        return records
    date_cols = {f"_date_{index}": date for index, date in enumerate(dates.values())}
    axes = {
        column_name(name): TIME_AXES[axis](F.col(date_col))
        for date_col, field in zip(date_cols, dates)
        for name, axis in field.time_axes().items()
    }
    return with_computed(records, **date_cols).withColumns(axes)


def _cast_date_field(field: Field, data_type: DataType) -> Column:
    value = F.col(field.column)
    if isinstance(data_type, StringType):
        return parse_date(value, field.date_formats, field.free_form)
    if isinstance(data_type, IntegralType):
        return parse_date(year_as_date_text(value.cast("string")))
    is_datetime = data_type.typeName() in ("date", "timestamp", "timestamp_ntz")
    return (value if is_datetime else F.lit(None)).cast("timestamp_ntz")


def _parse_json_date(field: Field) -> Column:
    return parse_date(
        extract_date_text(field.name), field.date_formats, field.free_form
    )


def _build_field_values_map(fields: Sequence[Field], coerce: bool) -> Column:
    """Map each field name to its string values, using one expression for any number of fields."""

    def extract_coerced(name: Column, flags: Column) -> Column:
        def concat_if_single_valued(texts: Column) -> Column:
            return F.when(flags["single"], _join_to_singleton_array(texts)).otherwise(
                texts
            )

        return F.transform(
            F.array(json_values.texts(F.col("record")[name])), concat_if_single_valued
        )[0]

    def extract_strict(name: Column, flags: Column) -> Column:
        raw_value = F.col("record")[name]
        value = F.when(~(flags["single"] & json_values.is_list(raw_value)), raw_value)
        pattern_values = F.when(flags["shaped"], json_values.texts(value))
        return pattern_values.otherwise(json_values.strings(value))

    field_flags = {
        f.name: {"single": f.is_unique, "shaped": bool(_get_value_pattern(f))}
        for f in fields
    }
    flags_by_name = typed_literal(field_flags, "map<string,map<string,boolean>>")
    return F.transform_values(
        flags_by_name, extract_coerced if coerce else extract_strict
    )


def _get_value_pattern(field: Field) -> str | None:
    return field.shape or STORAGE_TYPES[field.stored_as][1]


def _make_converter(field: Field) -> Callable[[Column], Column]:
    return lambda text: cast_if_matches(
        text, _get_value_pattern(field), STORAGE_TYPES[field.stored_as][0]
    )


def _cast_to_declared_type(records: DataFrame, field: Field) -> Column:
    """Cast the field's column to its declared scalar or array type."""
    target_type = STORAGE_TYPES[field.stored_as][0]
    target_type = target_type if field.is_unique else f"array<{target_type}>"
    if field.column not in records.columns:
        return F.lit(None).cast(target_type)
    value = F.col(field.column)
    source_type = records.schema[field.column].dataType
    if source_type.simpleString() == target_type or (
        target_type == "bigint" and isinstance(source_type, IntegralType)
    ):
        return value
    if field.is_unique and isinstance(source_type, NumericType):
        return value.try_cast(target_type)

    array_col = value if isinstance(source_type, ArrayType) else F.array(value)
    texts = F.array_compact(array_col.cast("array<string>"))
    if field.is_unique:
        texts = _join_to_singleton_array(texts)
    values = (
        F.array_compact(F.transform(texts, _make_converter(field)))
        if _get_value_pattern(field)
        else texts
    )
    return F.get(values, 0) if field.is_unique else values


def _join_to_singleton_array(texts: Column) -> Column:
    """Concatenate multiple strings into a single-element array."""
    return F.when(
        F.size(texts) > 1, F.array(F.array_join(texts, VALUE_SEPARATOR))
    ).otherwise(texts)
