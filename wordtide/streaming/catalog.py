"""Upsert a stream of new and corrected JSON records into a catalog table.

Rewriting a large catalog for every small batch would dominate the job, so the table is
merge-on-read: each batch's latest records are appended, reads deduplicate by filename, and every
few batches the table is compacted to keep only the latest records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.fields import Field
from wordtide.operators.catalog import (
    DROPPED_VALUES,
    conform_records,
    deduplicate_by_key,
)
from wordtide.operators.distribution import spread
from wordtide.sources.catalog import (
    filter_accepted,
    parse_catalog_lines,
    filter_rejected,
)
from wordtide.store import Store
from wordtide.streaming.batches import start_stream_to_store


def upsert_records(
    lines: DataFrame,
    folder: str,
    fields: Sequence[Field],
    coerce: bool = True,
    merge_after: int = 8,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of `(line_no, line)` rows into the catalog in `folder`.

    For each filename, the record with the highest `line_no` fully replaces the others, regardless
    of arrival order. Rejected lines go to `rejected_records`. See `conform_records` for `coerce`.
    """
    store = Store(lines.sparkSession, folder)

    def stage_batch(batch: DataFrame) -> None:
        parsed = parse_catalog_lines(spread(batch))
        latest = deduplicate_by_key(
            filter_accepted(parsed), "filename", F.max_by, n_versions=F.count("*")
        )
        changes = conform_records(latest, fields, coerce).drop(DROPPED_VALUES)
        store.stage(
            append={"records": changes, "rejected_records": filter_rejected(parsed)}
        )
        if len(store.folders("records")) > merge_after:
            store.stage({"records": _get_latest_records(store)})

    return start_stream_to_store(lines, store, "records", stage_batch, trigger_interval)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest record for each filename, with its `line_no` and cumulative `n_versions`."""
    return _get_latest_records(Store(spark, folder))


def _get_latest_records(store: Store) -> DataFrame:
    records = store.read("records")
    latest = deduplicate_by_key(
        records, "filename", F.max_by, n_versions=F.sum("n_versions")
    )
    return latest.select(*records.columns)
