"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

    <folder>/archives/part-*.warc.zst
    <folder>/index/       (page_id, record_type, file_name, offset, length), as Parquet

Records are compressed individually to allow random access. A dictionary trained on the records
offsets the loss in compression ratio. Tasks access the folder through PyArrow file systems.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import Location
from wordtide.llm import warc_format
from wordtide.llm.rows import bounded_sample, deduplicate_by_id
from wordtide.llm.tasks import Batches, Columns, map_partitions
from wordtide.llm.warc_format import Capture
from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize, write_table

_INDEX_SCHEMA = (
    "page_id long, record_type string, file_name string, offset long, length long"
)
_RECORDS_SCHEMA = """page_id long, record_type string, record_id string, url string, date string,
    refers_to_record string, payload binary"""
_BYTES_PER_BATCH = 8 * 2**20
_RECORD_BYTES = 512


@dataclass(frozen=True)
class WarcOptions:
    """Options for writing WARC archives.

    The dictionary is trained on the first `sample_bytes` of at most `sample_records` payloads.
    Sampling only affects archive size. `captured_at` defaults to the current time.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 10**9
    level: int = 5
    dictionary_bytes: int = 112_640
    sample_records: int = 2000
    sample_bytes: int = 16_384
    captured_at: datetime | None = None


def write_warc(
    pages: DataFrame, folder: str, options: WarcOptions = WarcOptions()
) -> DataFrame:
    """Write `(page_id, url, html)` rows to WARC archives in a new `folder` and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is
    written as a response record and the rest as revisit records. A null `html` becomes an empty
    payload, a missing `url` becomes `urn:page:<page_id>`, and invalid URL characters are
    percent-encoded. Rows with a null `page_id` are dropped, and for duplicate IDs the row with the
    greatest `html` is kept. Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(folder)
    date = f"{(options.captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    pages = deduplicate_by_id(pages, "page_id", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    dictionary = _train_dictionary(pages, date, options)
    writer = _ArchiveWriter(
        Location(spark, f"{folder}/archives").arrow_uri(), dictionary, date, options
    )
    # Sort so that every task attempt writes the same files, making retries idempotent.
    captures = _mark_revisits(pages, options.min_revisit_bytes).sortWithinPartitions(
        "page_id"
    )
    return write_table(
        map_partitions(captures, writer.write_partition, _INDEX_SCHEMA),
        f"{folder}/index",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the response and revisit records from each `.warc.zst` file under `folder`.

    The columns are `page_id`, `record_type`, `record_id`, `url`, `date`, `refers_to_record` and
    `payload`, which is null for a revisit.
    """
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    uris = files.select(
        F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
    )
    return map_partitions(uris, _read_archives, _RECORDS_SCHEMA)


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return `(page_id, payload_bytes, payload_digest, record_type, refers_to)` per `read_warc` row.

    Size and SHA-256 are computed from the payload bytes. A revisit gets the size, digest and
    `page_id` (as `refers_to`) of the referenced response; all three are null if it is missing.
    """
    metadata = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    metadata = materialize(metadata, "warc-records")
    responses = metadata.filter(F.col("record_type") == "response")
    revisits = metadata.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_ids = materialize(revisits.select("holder").distinct(), "revisited-ids")
    originals = join_lookup(responses, referenced_ids, "holder", "left_semi").drop(
        "record_type"
    )
    originals = materialize(
        originals.withColumnRenamed("page_id", "refers_to"), "revisited"
    )
    resolved_revisits = join_lookup(revisits, originals, "holder", "left")
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    payload_cols = "payload_bytes", "payload_digest"
    return all_records.select("page_id", *payload_cols, "record_type", "refers_to")


def _train_dictionary(pages: DataFrame, date: str, options: WarcOptions) -> bytes:
    truncated = pages.withColumn(
        "payload", F.substring("payload", 1, options.sample_bytes)
    )
    sample = (
        bounded_sample(truncated, "page_id", options.sample_records)
        .toArrow()
        .to_pylist()
    )
    captures = (Capture(**row, first_id=None, first_url=None) for row in sample)
    records = [warc_format.build_capture_record(capture, date) for capture in captures]
    return warc_format.train_dictionary(
        records, options.dictionary_bytes, options.level
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `Capture` rows with duplicate payloads set to null.

    First occurrences are found by digest, so the aggregation does not shuffle payloads.
    """
    first_page = F.min(
        F.struct(F.col("page_id").alias("first_id"), F.col("url").alias("first_url"))
    )
    by_digest = pages.filter(F.col("size") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        first_page.alias("first"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    duplicates = materialize(
        duplicates.select("digest", "first.*"), "repeated-payloads"
    )
    is_response = F.isnull("first_id") | (F.col("first_id") == F.col("page_id"))
    joined = join_lookup(pages, duplicates, "digest", "left")
    captures = joined.withColumn("payload", F.when(is_response, F.col("payload")))
    return captures.select(*Capture._fields)


@dataclass(frozen=True)
class _ArchiveWriter:
    uri: str
    dictionary: bytes
    date: str
    options: WarcOptions

    def write_partition(self, batches: Batches) -> Iterator[Columns]:
        captures = (Capture(**row) for batch in batches for row in batch.to_pylist())
        for file_number, first_capture in zip(count(), captures):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.zst"
            )
            yield list(
                zip(*self._write_archive(file_name, chain([first_capture], captures)))
            )

    def _write_archive(
        self, file_name: str, captures: Iterator[Capture]
    ) -> list[tuple]:
        """Write captures until the archive reaches its target size and return their index rows.

        The archive is written to a temporary file and renamed once complete.
        """
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(root)
        compressor = warc_format.make_compressor(self.dictionary, self.options.level)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        index_rows = []
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(warc_format.build_dictionary_frame(self.dictionary))
            file.write(
                compressor.compress(
                    warc_format.build_warcinfo_record(file_name, self.date)
                )
            )
            for capture in captures:
                frame = compressor.compress(
                    warc_format.build_capture_record(capture, self.date)
                )
                record_type = "revisit" if capture.payload is None else "response"
                index_rows.append(
                    (capture.page_id, record_type, file_name, file.tell(), len(frame))
                )
                file.write(frame)
                if file.tell() >= self.options.archive_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{file_name}")
        return index_rows


def _read_archives(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_file(path) as file:
            for record in warc_format.read_records(file):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(record))
                    buffered_bytes += len(record.block) + _RECORD_BYTES
                if buffered_bytes > _BYTES_PER_BATCH:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(record: warc_format.Record) -> tuple:
    fields = record.fields
    is_response = fields["warc-type"] == "response"
    return (
        int(fields["page-id"]) if "page-id" in fields else None,
        fields["warc-type"],
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        None if is_response else fields.get("warc-refers-to"),
        record.payload if is_response else None,
    )
