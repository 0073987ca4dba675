"""Hourly usage metrics aggregated from a streaming access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.dates import day_number
from wordtide.operators.distribution import spread
from wordtide.session import materialize
from wordtide.sources.access_log import extract_searches
from wordtide.store import Store
from wordtide.streaming.batches import (
    add_to_totals,
    to_history_rows,
    lookup_history,
    start_stream_to_store,
    unseen,
)

_GROUPS = ["hour_start", "corpus"]
_VISITOR_KEYS = [*_GROUPS, "ip"]


def track_searches(
    log_lines: DataFrame, store_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the `hourly` table in `store_path`.

    The table has the columns `(hour_start, corpus, n_searches, n_clients)`. Log lines are counted
    by event-time hour (UTC) no matter how late they arrive, and distinct client counts are exact.
    That state cannot be bounded by a watermark, so it is stored in the `visitors` table instead.
    Each micro-batch reads that table only for the hours present in the batch.
    """
    store = Store(log_lines.sparkSession, store_path)
    hour_index = F.coalesce(
        24 * day_number(F.col("hour_start")) + F.hour("hour_start"), F.lit(-1)
    )

    def stage_batch(batch_df: DataFrame) -> None:
        offset_in_hour = F.make_dt_interval(
            F.lit(0), F.lit(0), F.minute("time"), F.second("time")
        )
        searches = extract_searches(spread(batch_df), limits={})
        searches_with_hour = searches.withColumn(
            "hour_start", F.col("time") - offset_in_hour
        )
        visits = materialize(
            searches_with_hour.groupBy(*_VISITOR_KEYS).count(), "visits"
        )
        visitor_history = lookup_history(
            store.get("visitors"), visits, _VISITOR_KEYS, hour_index
        )
        new_visitors = unseen(visits, visitor_history, _VISITOR_KEYS).select(
            *_VISITOR_KEYS
        )
        increments = visits.select(*_GROUPS, "count", F.lit(0)).union(
            new_visitors.select(*_GROUPS, F.lit(0), F.lit(1))
        )
        increments = increments.toDF(*_GROUPS, "n_searches", "n_clients")
        totals = add_to_totals(store.get("hourly"), increments, _GROUPS)
        store.stage(
            {"hourly": totals},
            append={"visitors": to_history_rows(new_visitors, hour_index)},
        )

    return start_stream_to_store(
        log_lines, store, "searches", stage_batch, trigger_interval
    )
