"""Store token ids as Parquet list columns so that training jobs can read them selectively.

    <folder>/documents/    one row per document, sorted by `doc_id` across all files
    <folder>/shards.json   the global token offset at which each file starts

Row groups and pages are small and have min/max indexes, so a filter on `doc_id` or on a token range
decodes few pages, and a read that omits `ids` decodes no token ids. `shards.json` is written last
and acts as the commit marker: a folder without it is incomplete.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import Location
from wordtide.functions.constants import typed_literal
from wordtide.llm.chunk_cache import ENCODE_BATCH_BYTES
from wordtide.llm.rows import texts_by_id
from wordtide.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    choose_num_partitions,
    text_batches,
)
from wordtide.llm.tokenizing import load_encoder

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, end_in_shard long, ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet storage settings for token ids.

    Dictionary encoding suits text; delta encoding suits nearly sorted ids. One file is written per
    shuffle partition, or more if the average file would encode over `text_bytes_per_file` of text.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"
    text_bytes_per_file: int = 256 * 2**20

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding '{self.encoding}'")
        return {
            "compression": self.compression,
            # Version 2 uses delta encoding for integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text in full, append `end_id` and write the ids to a new `folder`.

    A null text is treated as empty, so it produces only `end_id`. Rows with a null `doc_id` are
    dropped, duplicate ids are resolved by keeping the greatest text, and other columns are ignored.
    Empty input produces a folder that reads as empty.
    """

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        n_written = 0
        for batch in text_batches(batches, ENCODE_BATCH_BYTES):
            ids = load_encoder(tokenizer_path).encode(batch["text"], end_id)
            offsets = n_written + ids.offsets.to_numpy().astype("int64")
            yield batch["doc_id"], offsets[:-1], offsets[1:], ids
            n_written = offsets[-1]

    spark = docs.sparkSession
    texts = texts_by_id(docs)
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_files = choose_num_partitions(spark, n_bytes or 0, layout.text_bytes_per_file)
    # Sort before tokenizing so that range partition sampling does not tokenize the texts again.
    sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encoded = map_partitions(
        sorted_texts, encode_partition, _ENCODED_SCHEMA
    ).withColumn("shard", F.spark_partition_id())
    encoded.write.options(**layout.options()).parquet(f"{folder}/documents")

    shard_sizes = dict(
        _documents(spark, folder).groupBy("shard").agg(F.max("end_in_shard")).collect()
    )
    shard_starts = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    Location(spark, f"{folder}/shards.json").create_text(
        json.dumps({"starts": list(shard_starts)})
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(doc_id, start, n_tokens, ids)`, where `start` is the global token offset."""
    return _with_global_offsets(
        _documents(spark, folder), _read_shard_starts(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read `(doc_id, start, ids)`, clipping documents to the global token range `[start, end)`."""
    shard_starts = _read_shard_starts(spark, folder)
    first_shard, last_shard = (
        max(0, bisect_right(shard_starts, offset) - 1) for offset in (start, end - 1)
    )
    shard = F.col("shard")
    docs_in_range = _documents(spark, folder).filter(
        shard.between(first_shard, last_shard)
        & (
            (shard > first_shard)
            | (F.col("end_in_shard") > start - shard_starts[first_shard])
        )
        & (
            (shard < last_shard)
            | (F.col("start_in_shard") < end - shard_starts[last_shard])
        )
        & F.lit(start < end)
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    n_skipped = (slice_start - F.col("start")).cast("int")
    ids = F.slice("ids", n_skipped + 1, (slice_end - slice_start).cast("int"))
    return _with_global_offsets(docs_in_range, shard_starts).select(
        "doc_id", slice_start.alias("start"), ids.alias("ids")
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
        f"{folder}/documents"
    )


def _read_shard_starts(spark: SparkSession, folder: str) -> list[int]:
    return json.loads(Location(spark, f"{folder}/shards.json").read_text())["starts"]


def _with_global_offsets(documents: DataFrame, shard_starts: list[int]) -> DataFrame:
    shard_start = typed_literal(shard_starts, "array<long>")[F.col("shard")]
    return documents.select(
        "doc_id",
        (shard_start + F.col("start_in_shard")).alias("start"),
        (F.col("end_in_shard") - F.col("start_in_shard")).alias("n_tokens"),
        "ids",
    )
