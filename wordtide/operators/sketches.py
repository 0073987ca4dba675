"""Approximate statistics for planning a build. Each task shuffles a fixed-size sketch."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.operators.distribution import union_named, with_totals
from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION = 14

# Number of rows a task buffers before merging them into its summary.
_MERGE_EVERY = 500_000


def estimate_vocabulary(
    documents: DataFrame, word_counts: DataFrame, field: str
) -> DataFrame:
    """Estimate distinct words and non-empty documents, per value of `field` and overall.

    Takes `(filename, word, freq)` counts and returns `(extent, <field>, word_count, approx_words,
    approx_texts)`, where `extent` is the field's name or `corpus`. `word_count` is exact.
    """
    sketches = (
        join_lookup(word_counts, documents.select("filename", field), "filename")
        .groupBy(field)
        .agg(
            F.sum("freq").alias("word_count"),
            F.hll_sketch_agg("word", _HLL_PRECISION).alias("words"),
            F.hll_sketch_agg("filename", _HLL_PRECISION).alias("texts"),
        )
    )
    merged = sketches.agg(
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("word_count"),
        F.hll_union_agg("words").alias("words"),
        F.hll_union_agg("texts").alias("texts"),
    )
    return union_named("extent", {field: sketches, "corpus": merged}).select(
        "extent",
        field,
        "word_count",
        F.hll_sketch_estimate("words").alias("approx_words"),
        F.hll_sketch_estimate("texts").alias("approx_texts"),
    )


def frequent_rows(df: DataFrame, min_share: float) -> DataFrame:
    """Find values that make up at least `min_share` of the rows, using Misra-Gries summaries.

    Adds `approx_freq` and `total`, the exact row count. Frequencies are never overestimated and
    are underestimated by at most `min_share * total / 4`, so values within that margin of the
    threshold may also be returned. Merging the per-task summaries preserves this error bound
    (Agarwal et al., "Mergeable summaries", 2012).
    """
    columns = df.columns
    n_counters = math.ceil(4 / min_share)

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(columns, use_threads=False)
        merged = grouped.aggregate([("freq", "sum")])
        freq = merged["freq_sum"].to_numpy()
        if len(freq) > n_counters:
            freq = freq - np.partition(freq, -n_counters - 1)[-n_counters - 1]
        return (
            merged.select(columns)
            .append_column("freq", pa.array(freq))
            .filter(freq > 0)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows, n_merged = [], 0, 0
        for batch in batches:
            buffer.append(
                pa.table(batch).append_column("freq", pa.repeat(1, batch.num_rows))
            )
            n_rows += batch.num_rows
            if n_rows - n_merged >= _MERGE_EVERY:
                buffer = [merge_and_prune(buffer)]
                n_merged = n_rows
        if buffer:
            # Emit the partition's row count as an extra row with null values and a null `freq`.
            tables = [merge_and_prune(buffer), pa.table({"seen": [n_rows]})]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    schema = StructType(df.schema.fields[:]).add("freq", "long").add("seen", "long")
    summaries = df.mapInArrow(summarize_partition, schema.toNullable()).groupBy(
        *columns
    )
    sums = summaries.agg(
        F.sum("freq").alias("approx_freq"), F.sum("seen").alias("seen")
    )
    sums = materialize(sums, "frequent-rows")
    estimates = with_totals(sums, sums.agg(F.sum("seen").alias("total")))
    threshold = F.col("total") * (min_share - 1 / n_counters)
    return estimates.filter(F.col("approx_freq") >= threshold).drop("seen")
