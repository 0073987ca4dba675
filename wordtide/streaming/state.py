"""Stateful stream deduplication whose per-batch cost does not grow with history.

Keys are held in Spark's RocksDB state store, which provides indexed lookups on executor-local disk
and is restored from the checkpoint if an executor is lost. The number of state partitions is fixed
by the value of `spark.sql.shuffle.partitions` when the query first runs.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Upload only each batch's changelog on commit, and share one memory limit per executor.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}

_query_start_lock = threading.Lock()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per combination of `keys`, including nulls, however late duplicates arrive.

    Spark does not partially aggregate streaming rows before shuffling them to state partitions.
    Identical rows are therefore deduplicated map-side first, so a heavily repeated row does not
    cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(keys))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Apply `STATE_SETTINGS` to queries started in this block, keeping any values already set."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
