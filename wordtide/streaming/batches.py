"""Apply a stream's micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide import placement
from wordtide.errors import StoreError
from wordtide.operators.distribution import union_all
from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize, scratch_scope
from wordtide.store import Store

# History tables are sorted by this column, so a batch can skip the buckets it does not need.
BUCKET_COLUMN = "_bucket"

# Compaction threshold: once a tier has this many of a stream's parts, they are merged into one.
MERGED_AT = 8

_MAX_LISTED_BUCKETS = 2000


def start_stream_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    stage_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
    has_state: bool = False,
) -> StreamingQuery:
    """Start a query that stages each micro-batch's changes with `stage_batch` and commits them.

    The batch ID is committed with its tables. Spark replays a batch if it stopped before
    checkpointing its progress; such a replay is detected and skipped. The commit also records the
    checkpoint location, so a rebuilt store does not inherit the old one's progress.

    Appended folders are compacted as the stream runs, so their number grows logarithmically with
    the number of batches. A batch's intermediate tables are removed when it ends.

    With a `trigger_interval`, such as "5 minutes", the query keeps running. Without one, it
    processes the data that has arrived since its last run and stops.

    Set `has_state` for stateful streams. Spark saves state while computing a batch, so each batch
    is then fully materialized exactly once, even if it is a replay.

    Raises:
        StoreError: If the stream previously ran with a different `has_state` value.
    """
    initial_progress = {
        "checkpoint": f"_streams/{name}-{uuid.uuid4().hex[:12]}",
        "last_batch": -1,
    }
    progress = store.properties.setdefault("streams", {}).setdefault(
        name, initial_progress
    )
    if progress.setdefault("has_state", has_state) != has_state:
        raise StoreError(
            f"the stream '{name}' cannot change whether it remembers earlier rows"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_new = batch_id > progress["last_batch"]
        previous_parts = {table: store.parts(table) for table in store.tables}
        with scratch_scope(store.spark):
            batch = materialize(batch, name) if has_state else batch
            if is_new:
                stage_batch(batch)
        if is_new:
            for table in store.tables:
                tiers = progress.setdefault("tiers", {}).setdefault(table, [[]])
                tiers[0] += [
                    p
                    for p in store.parts(table)
                    if p not in previous_parts.get(table, ())
                ]
                _compact_full_tiers(store, table, tiers)
            progress["last_batch"] = batch_id
            store.commit()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/{progress['checkpoint']}")
        .trigger(**trigger)
        .start()
    )


def to_history_rows(df: DataFrame, bucket: Column) -> DataFrame:
    """Prepare rows to append to a history table. `bucket` is an integer derived from their keys."""
    return df.withColumn(BUCKET_COLUMN, bucket).sortWithinPartitions(BUCKET_COLUMN)


def lookup_history(
    history: DataFrame | None, batch: DataFrame, key_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the rows of an unbounded history table whose keys match a materialized batch.

    Only the batch's buckets are read. There is no shuffle as long as its keys can be broadcast.
    """
    if history is None:
        return batch.limit(0)
    buckets = batch.select(bucket.alias(BUCKET_COLUMN)).distinct()
    bucket_ids = [
        bucket_id for (bucket_id,) in buckets.limit(_MAX_LISTED_BUCKETS + 1).collect()
    ]
    if len(bucket_ids) <= _MAX_LISTED_BUCKETS:
        bucket_filter = F.col(BUCKET_COLUMN).isin(bucket_ids)
    else:
        bucket_filter = F.col(BUCKET_COLUMN).between(
            *buckets.agg(F.min(BUCKET_COLUMN), F.max(BUCKET_COLUMN)).first()
        )
    batch_keys = _with_null_safe_key(batch, key_cols).select("_key").distinct()
    matched = join_lookup(
        _with_null_safe_key(history.filter(bucket_filter), key_cols),
        batch_keys,
        "_key",
        "left_semi",
    )
    return matched.drop("_key", BUCKET_COLUMN)


def unseen(batch: DataFrame, history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `batch` whose keys are not in `history`, using a null-safe anti join."""
    existing_keys = _with_null_safe_key(history, key_cols).select("_key").distinct()
    return (
        _with_null_safe_key(batch, key_cols)
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )


def add_to_totals(
    totals: DataFrame | None, increments: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Add the non-group columns of `increments` to the running totals for each group."""
    combined = increments if totals is None else union_all([totals, increments])
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in groups
    ]
    return combined.groupBy(*groups).agg(*sums)


def _compact_full_tiers(store: Store, table: str, tiers: list[list[str]]) -> None:
    """Compact each full tier into a single part in the next tier.

    `tiers[n]` lists this stream's parts that were compacted `n` times. Other parts are unchanged.
    """
    for level, tier in enumerate(tiers):
        tier[:] = [part for part in tier if part in store.parts(table)]
        if len(tier) >= MERGED_AT:
            slices = [
                name for name in store.slices(table) if name.startswith(tuple(tier))
            ]
            df = store.read(table, slices)
            is_history = BUCKET_COLUMN in df.columns
            compacted = (
                df.orderBy(BUCKET_COLUMN)
                if is_history
                else placement.apply_layout(store, table, df)
            )
            store.stage(append={table: compacted}, instead_of=slices)
            tier.clear()
            if level + 1 == len(tiers):
                tiers.append([])
            tiers[level + 1].append(store.parts(table)[-1])


def _with_null_safe_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a struct join key `_key`, which is null-safe because nulls in structs compare equal."""
    return df.withColumn("_key", F.struct(*key_cols))
