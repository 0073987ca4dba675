"""Prepare catalogs, and update a stored corpus's metadata without modifying its counts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.errors import FieldError
from wordtide.fields import Field, catalog_fields, format_fields, key_column
from wordtide.filesystem import Location
from wordtide.operators import catalog, profiling
from wordtide.operators.columns import get_array_columns
from wordtide.operators.date_audit import audit_dates
from wordtide.operators.distribution import union_named
from wordtide.operators.lengths import LENGTH_COLUMNS, with_initial_lengths
from wordtide.operators.supplements import (
    find_duplicate_keys,
    build_supplement_rows,
    build_typed_supplement_rows,
)
from wordtide.plans import layout
from wordtide.plans.changes import stage_catalog_changes
from wordtide.session import materialize
from wordtide.sources.catalog import (
    filter_accepted,
    parse_catalog_lines,
    parse_json_lines,
    filter_rejected,
)
from wordtide.sources.metadata import get_first_column_name, parse_tsv_lines
from wordtide.store import Store


def describe_catalog(lines: DataFrame, path: str) -> DataFrame:
    """Infer a JSON-lines catalog's schema, write it to `path` and return the field statistics.

    Raises `FileExistsError` if `path` exists, as the file may have been edited by hand.
    """
    target = Location(lines.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    inferred_fields = materialize(
        profiling.infer_fields(filter_accepted(parse_catalog_lines(lines))), "fields"
    )
    target.create_text(format_fields(profiling.collect_fields(inferred_fields)))
    return inferred_fields


def describe_dates(lines: DataFrame, field_name: str) -> DataFrame:
    """Run `audit_dates` on `field_name` in a JSON-lines catalog's accepted records."""
    return audit_dates(
        filter_accepted(parse_catalog_lines(lines)),
        catalog.extract_date_text(field_name),
    )


def prepare_catalog(folder: str, lines: DataFrame, fields: Sequence[Field]) -> Store:
    """Parse numbered JSON lines into typed `records` for a build, deduplicated by filename.

    Dates are replaced by their derived time columns. Also stores the resulting field descriptions
    (see `layout.declared_fields`) and the `rejected_records`.
    """
    store = Store(lines.sparkSession, folder)
    parsed = parse_catalog_lines(lines)
    records = catalog.conform_records(
        catalog.get_earliest_records(filter_accepted(parsed)), fields
    )
    layout.declare_fields(store, catalog_fields(fields))
    store.commit({"records": records, "rejected_records": filter_rejected(parsed)})
    return store


def merge_records(folder: str, lines: DataFrame) -> DataFrame:
    """Upsert numbered JSON lines into a corpus's catalog; return each `filename`'s `outcome`.

    The last line for a filename replaces its entire record, and new filenames get new ids.
    Existing ids, lengths, vocabulary and counts are unchanged, so the upsert is idempotent. Lines
    for withdrawn documents are ignored.
    """
    store = Store(lines.sparkSession, folder)
    replaced, inserted = get_upsert_records(store, parse_catalog_lines(lines))
    stage_catalog_changes(store, replaced.unionByName(inserted))
    store.commit()
    return get_upsert_outcomes(replaced, inserted)


def get_upsert_records(store: Store, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog rows for `merge_records` to replace and insert; stage rejected lines."""
    latest = catalog.deduplicate_by_key(
        filter_accepted(parsed), "filename", F.max_by, line_no=F.min("line_no")
    )
    conformed = catalog.conform_records(latest, layout.declared_fields(store))
    staged = store.stage(
        {"changes": conformed, "rejected_records": filter_rejected(parsed)}
    )
    changes = staged["changes"].drop(catalog.DROPPED_VALUES)
    store.forget("changes")

    existing = store.read("catalog").select(
        "filename", "doc_id", "completed", *LENGTH_COLUMNS
    )
    replaced = changes.drop("line_no").join(existing, "filename")
    return replaced, with_initial_lengths(
        catalog.assign_new_doc_ids(changes, layout.registry(store))
    )


def get_upsert_outcomes(replaced: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return `(filename, outcome)` rows for the results of `get_upsert_records`."""
    by_outcome = {
        "replaced": replaced.select("filename"),
        "inserted": inserted.select("filename"),
    }
    return union_named("outcome", by_outcome).select("filename", "outcome")


def add_json_metadata(
    folder: str,
    name: str,
    lines: DataFrame,
    key: str,
    fields: Sequence[Field] | None = None,
) -> Store:
    """Add fields from numbered JSON lines, using the corpus's field `key` as the join key.

    The first line for each key is used. Fields are inferred from the data unless declared, and can
    then be used in limits and groups. `has_<name>` flags the documents that matched. Adding a
    supplement with an existing name replaces it. Invalid lines and duplicate keys are reported in
    the tables `<name>_rejected` and `<name>_repeated_keys`.
    """
    return _add_parsed_supplement(
        folder, name, parse_json_lines(lines, key), key, fields
    )


def add_tsv_metadata(
    folder: str,
    name: str,
    lines: DataFrame,
    key: str | None = None,
    fields: Sequence[Field] | None = None,
) -> Store:
    """Add fields from tab-separated files with headers; see `add_json_metadata`.

    `key` defaults to the name of the first column. A file that has no column of that name uses
    its first column as the join key.
    """
    key = key or get_first_column_name(lines) or "filename"
    return _add_parsed_supplement(
        folder, name, parse_tsv_lines(lines, key), key, fields
    )


def add_table_metadata(
    folder: str, name: str, df: DataFrame, key: str, fields: Sequence[Field]
) -> Store:
    """Add fields from a DataFrame with `line_no`, `key` and a typed column for each field.

    See `add_json_metadata`. As with the other formats, a multi-valued `key` makes every added field
    multi-valued: a document gets the distinct values across all its keys.
    """
    store = _open_for_supplement(df.sparkSession, folder, name, key)
    join_key = key_column(key)
    renamed = df.toDF(*[join_key if column == key else column for column in df.columns])
    rejected = renamed.filter(F.isnull(join_key)).select(
        "line_no", F.lit(f"no_{key}").alias("reason")
    )
    duplicate_keys = find_duplicate_keys(
        renamed.filter(F.isnotnull(join_key)), join_key
    )
    table = build_typed_supplement_rows(renamed, join_key, fields)
    return _commit_supplement(store, name, key, fields, table, rejected, duplicate_keys)


def _add_parsed_supplement(
    folder: str, name: str, parsed: DataFrame, key: str, fields: Sequence[Field] | None
) -> Store:
    store = _open_for_supplement(parsed.sparkSession, folder, name, key)
    join_key = key_column(key)
    accepted = filter_accepted(parsed, join_key)
    infer_schema = fields is None
    if infer_schema:
        fields = profiling.collect_fields(profiling.infer_fields(accepted, key))
    table = build_supplement_rows(accepted, join_key, fields, coerce=infer_schema)
    reports = filter_rejected(parsed), find_duplicate_keys(accepted, join_key)
    return _commit_supplement(store, name, key, fields, table, *reports)


def _open_for_supplement(
    spark: SparkSession, folder: str, name: str, key: str
) -> Store:
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise FieldError(
            f"{name!r} cannot name a supplement; use letters, digits and underscores"
        )
    store = Store(spark, folder)
    if key_column(key) not in store.read("catalog").columns:
        raise FieldError(f"the catalog has no field '{key}' to attach to")
    return store


def _commit_supplement(
    store: Store,
    name: str,
    key: str,
    fields: Sequence[Field],
    table: DataFrame,
    rejected: DataFrame,
    duplicate_keys: DataFrame,
) -> Store:
    supplement_fields = catalog_fields(fields)
    if key_column(key) in get_array_columns(store.read("catalog")):
        supplement_fields = [
            replace(field, is_unique=False) for field in supplement_fields
        ]
    supplement = layout.Supplement(name, key_column(key), supplement_fields)
    store.stage(
        {
            supplement.table: table,
            f"{name}_rejected": rejected,
            f"{name}_repeated_keys": duplicate_keys,
        }
    )
    records = layout.read_base_records(store)
    layout.register_supplement(store, supplement)
    layout.stage_catalog(store, records)
    store.commit()
    return store
