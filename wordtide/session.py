"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wordtide.filesystem import Location
from wordtide.tables import TableWriteSpec, BucketSpec, read_bucketed

T = TypeVar("T")

# These settings do not affect results. They optimize skewed joins even at the cost of an extra
# shuffle, reduce query planning and codegen time, and disable the Spark UI.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def create_session(
    name: str = "wordtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wordtide-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage so it is computed once and survives executor loss."""
    path = scratch_folder(df.sparkSession, label)
    materialized = write_table(df, path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return materialized


def materialize_in_buckets(df: DataFrame, buckets: BucketSpec, label: str) -> DataFrame:
    """Materialize `df` as a bucketed table so joins on the bucket column do not shuffle it."""
    path = scratch_folder(df.sparkSession, label)
    folders = TableWriteSpec(df, buckets=buckets).write(path, "rows")
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    root = Location(df.sparkSession, path).qualified()
    return read_bucketed(df.sparkSession, root, folders, df.schema, buckets)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this block when it exits successfully."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for path in scratch_paths:
        Location(spark, path).remove()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so Python tasks can import it with any submission method."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        location = Location(spark, f"{scratch_folder(spark, 'library')}.zip")
        location.create_bytes(zip_buffer.getvalue())
        sc.addPyFile(location.uri())
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
