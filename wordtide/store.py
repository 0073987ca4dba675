"""A store of Parquet tables with atomic multi-table commits.

Spark writes every table to a new folder. A commit then adds a small JSON manifest that lists the
folders making up each table. Nothing is overwritten or deleted, so an interrupted job leaves the
last commit intact, and readers are isolated from the writer.

    <root>/<table>/<random name>/[<range>/]part-*.parquet
    <root>/_commits/<number>.json

A *part* is the output of one write to a table, and a *slice* is a folder of data files within a
part. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy, deepcopy
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.errors import StoreError
from wordtide.filesystem import Location
from wordtide.session import run_concurrently
from wordtide.tables import RANGE_COLUMN, TableWriteSpec, BucketSpec, read_bucketed

# A table may be a callable, so that the jobs that prepare it run concurrently with other writes.
Tables = Mapping[
    str, DataFrame | TableWriteSpec | Callable[[], DataFrame | TableWriteSpec]
]


class Store:
    """The tables and JSON `properties` of the latest commit under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, log_dir: str = "_commits"
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/{log_dir}"
        self.version = self._latest_version()
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.properties: dict[str, Any] = manifest.get("properties", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def slices(self, table: str) -> list[str]:
        """Return the Parquet folders that make up `table`, relative to `root`, oldest first."""
        return list(self._tables[table]["parts"]) if table in self else []

    def parts(self, table: str) -> list[str]:
        """Return the output folder of each write that contributes to the table's `slices`."""
        return list(
            dict.fromkeys(
                name.partition(f"/{RANGE_COLUMN}=")[0] for name in self.slices(table)
            )
        )

    def folders(self, table: str) -> list[str]:
        """Return the full paths of the table's `parts`."""
        return [f"{self.root}/{part}" for part in self.parts(table)]

    def buckets(self, table: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        bucket_args = self._tables.get(table, {}).get("buckets")
        return bucket_args and BucketSpec(*bucket_args)

    def read(self, table: str, slices: Sequence[str] | None = None) -> DataFrame:
        """Read `table`, or only the given `slices`. Later commits do not affect the DataFrame."""
        paths = [
            f"{self.root}/{s}"
            for s in (self.slices(table) if slices is None else slices)
        ]
        if not paths:
            return self.spark.createDataFrame([], self._schema(table)).limit(0)
        return self.spark.read.schema(self._schema(table)).parquet(*paths)

    def read_for_joins(self, table: str) -> DataFrame:
        """Read `table` with its bucketing, if any, so joins on the bucket column avoid a shuffle."""
        if not (self.buckets(table) and self.slices(table)):
            return self.read(table)
        root = Location(self.spark, self.root).qualified()
        schema = self._schema(table)
        return read_bucketed(
            self.spark, root, self.slices(table), schema, self.buckets(table)
        )

    def slice_name(self, table: str) -> Column:
        """Return a column with the source slice of each row of `read(table)`."""
        slice_pattern = rf"/({table}/\w+(/{RANGE_COLUMN}=[^/]+)?)/[^/]+$"
        return F.regexp_extract("_metadata.file_path", slice_pattern, 1)

    def get(self, table: str) -> DataFrame | None:
        """Read `table`, or return None if it does not exist."""
        return self.read(table) if table in self else None

    def stage(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        instead_of: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Write tables without committing them, and return the newly written rows.

        Staged changes are visible only to this instance until `commit`. Appended data replaces any
        of that table's slices listed in `instead_of`.
        """
        sources = {**(replace or {}), **(append or {})}
        replaced_slices = set(instead_of)

        def write_table(table: str) -> tuple[TableWriteSpec, list[str]]:
            source = sources[table]() if callable(sources[table]) else sources[table]
            write_spec = (
                source if isinstance(source, TableWriteSpec) else TableWriteSpec(source)
            )
            return write_spec, write_spec.write(
                self.root, f"{table}/{uuid.uuid4().hex[:16]}"
            )

        written = dict(
            zip(
                sources,
                run_concurrently(
                    self.spark, [partial(write_table, t) for t in sources]
                ),
            )
        )
        self.forget(*(replace or ()))
        for table, (write_spec, slices) in written.items():
            self._tables[table] = {
                "parts": [
                    name for name in self.slices(table) if name not in replaced_slices
                ]
                + slices,
                "schema": write_spec.rows.drop(RANGE_COLUMN).schema.jsonValue(),
                "buckets": write_spec.buckets,
            }
        return {
            table: self.read(table, slices) for table, (_, slices) in written.items()
        }

    def forget(self, *tables: str) -> None:
        """Drop these tables from the next commit without deleting their files."""
        self._tables = {
            name: entry for name, entry in self._tables.items() if name not in tables
        }

    def commit(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Atomically commit these tables, all previously staged changes and the properties."""
        self.stage(replace, append)
        manifest_json = json.dumps(
            {"tables": self._tables, "properties": self.properties}
        )
        try:
            self._commit_file(self.version + 1).create_text(manifest_json)
        except FileExistsError as error:
            raise StoreError(
                f"another job changed {self.root}; run this one again"
            ) from error
        self.version += 1

    def snapshot(self) -> Store:
        """Return a snapshot for reading, unaffected by anything this instance stages later."""
        snapshot = copy(self)
        snapshot._tables, snapshot.properties = dict(self._tables), deepcopy(
            self.properties
        )
        return snapshot

    def draft(self, name: str) -> Store:
        """Open a private staging store for a long job, resumable by `name` until the next commit."""
        return Store(self.spark, self.root, f"_drafts/{self.version}-{name}")

    def publish(self, draft: Store, keep_others: bool = False) -> None:
        """Commit the draft's tables and properties, by default replacing all existing content."""
        self._tables = {**(self._tables if keep_others else {}), **draft._tables}
        self.properties = {
            **(self.properties if keep_others else {}),
            **draft.properties,
        }
        self.commit()

    def unused_folders(self) -> list[str]:
        """List table folders not referenced by the latest commit, for a retention job to expire.

        Jobs and readers that are still running, or waiting to be resumed, may need them.
        """
        tables = [
            name
            for name in Location(self.spark, self.root).names()
            if name[0] not in "_."
        ]
        parts = {part for table in tables for part in self.parts(table)}
        slices = {name for table in tables for name in self.slices(table)}
        existing_folders = {
            f"{folder}/{name}"
            for folder in (*tables, *(parts - slices))
            for name in Location(self.spark, f"{self.root}/{folder}").names()
            if folder in tables or name.startswith(RANGE_COLUMN)
        }
        return sorted(
            f"{self.root}/{name}" for name in existing_folders - parts - slices
        )

    def _schema(self, table: str) -> StructType:
        if table not in self:
            raise StoreError(f"{self.root} has no table '{table}'")
        return StructType.fromJson(self._tables[table]["schema"]).toNullable()

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self._log}/{version:08d}.json")

    def _latest_version(self) -> int:
        names = Location(self.spark, self._log).names()
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
