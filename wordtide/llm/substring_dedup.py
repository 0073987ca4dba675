"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A word is removed if it lies in a window of consecutive words that also appears verbatim in a
document with a smaller `doc_id`. Windows are matched against the original input, and repeats within
a single document are kept.

Source documents are partitioned into reference blocks of bounded size. `passage_routes` finds the
blocks that may contain a long match for a document, the candidate passages are shuffled to those
blocks, and `relative_lz` factorizes them there. A hash match alone never removes a word.

All functions drop rows with a null `doc_id` and resolve duplicate ids by keeping the greatest text.
A null text has no words, and empty input gives empty output. Run time is roughly linear in text
length, even for long, repetitive texts, and a task uses tens of bytes of memory per byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.passage_routes import find_candidate_pairs, find_candidate_documents
from wordtide.llm.relative_lz import FACTORS_SCHEMA, factor_block
from wordtide.llm.rows import nest_rows, deduplicate_by_id, texts_by_id
from wordtide.llm.tasks import (
    TEXT_BYTES_PER_BATCH,
    Batches,
    Columns,
    map_column,
    map_partitions,
    choose_num_partitions,
    text_batches,
    visit_blocks,
)
from wordtide.llm.words import Words
from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize

WINDOW = 50
WORDS_PER_BLOCK = 1_000_000


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return `(doc_id, start, length, source_id, source_start)` for each duplicate passage.

    Offsets and lengths are in words. Spans may overlap, and their union is exactly the words to
    remove. If several earlier documents contain a passage, the reported source may depend on the
    partitioning.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    candidates = find_candidate_documents(texts_by_id(docs), window)
    texts = candidates.select("doc_id", "text")
    pairs = find_candidate_pairs(candidates, window)
    (n_words,) = pairs.agg(
        F.sum(F.col("source_end") - F.col("source_start") + window)
    ).first()
    n_blocks = choose_num_partitions(docs.sparkSession, n_words or 0, WORDS_PER_BLOCK)

    block = F.pmod(F.xxhash64("source_id"), F.lit(n_blocks)).cast("int").alias("block")
    targets = pairs.select(
        "doc_id", block, F.lit(True).alias("is_visitor"), "start", "end"
    )
    sources = pairs.select(
        "source_id", block, F.lit(False), "source_start", "source_end"
    )
    bounds = F.min("start").alias("start"), (F.max("end") + window - 1).alias("end")
    # Ranges that start within the same window overlap, so pre-merging them adds no extra words.
    start_bucket = F.floor(F.col("start") / window)
    parts = (
        targets.union(sources)
        .groupBy("doc_id", "block", "is_visitor", start_bucket)
        .agg(*bounds)
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", "is_visitor", "start", "end"))
    )
    parts = materialize(
        parts.groupBy("doc_id").agg(sorted_parts.alias("parts")), "parts"
    )
    probed_blocks = F.array_distinct(
        F.filter("parts", lambda part: part["is_visitor"])["block"]
    )
    probes = parts.select(F.explode(probed_blocks).alias("block"))

    schema = "doc_id long, block int, is_visitor boolean, first_word int, text binary"
    excerpts = map_partitions(join_lookup(texts, parts, "doc_id"), _excerpts, schema)
    return visit_blocks(
        excerpts, probes, n_blocks, partial(factor_block, window), FACTORS_SCHEMA
    )


def remove_repeated_passages_with_counts(
    docs: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return `(doc_id, text, n_words, n_removed)`, with duplicate passages removed from `text`."""
    return _with_deduplicated_text(docs.select("doc_id", "text"), window).select(
        "doc_id", "cut.*"
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove duplicate passages from `text` and drop rows that lose all their words.

    Other columns and the whitespace between the remaining words are preserved.
    """
    deduplicated = _with_deduplicated_text(docs, window)
    n_removed = F.col("cut.n_removed")
    filtered = deduplicated.filter(
        (n_removed == 0) | (n_removed < F.col("cut.n_words"))
    )
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    return filtered.select(updated_row.alias("row")).select("row.*")


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    docs = deduplicate_by_id(docs)
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "length"))).alias(
        "spans"
    )
    spans = materialize(
        repeated_spans(docs, window).groupBy("doc_id").agg(sorted_spans), "spans"
    )
    with_spans = join_lookup(nest_rows(docs), spans, "doc_id", "left")
    # Wrap the UDF in explode so it runs once, even if downstream filters reference its result.
    return with_spans.withColumn(
        "cut", F.explode(F.array(_remove_spans(F.col("row.text"), F.col("spans"))))
    )


def _excerpts(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in text_batches(batches):
        words = Words(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        parts_per_doc = batch["parts"].to_pylist()
        for doc_id, parts, word_offset in zip(doc_ids, parts_per_doc, words.offsets):
            for block, is_probe, start, end in _merge_overlaps(parts):
                excerpt = words.excerpt(word_offset + start, word_offset + end)
                rows.append((doc_id, block, is_probe, start, excerpt))
                buffered_bytes += len(excerpt)
                if buffered_bytes > TEXT_BYTES_PER_BATCH:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _merge_overlaps(parts: list[dict]) -> list[list]:
    """Merge overlapping ranges with the same `(block, is_visitor)` key. `parts` must be sorted."""
    merged = []
    for *key, start, end in (part.values() for part in parts):
        if merged and merged[-1][:2] == key and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([*key, start, end])
    return merged


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_in_batches(text_with_spans: pa.StructArray) -> pa.Array:
        batches = text_batches([pa.RecordBatch.from_struct_array(text_with_spans)])
        return pa.concat_arrays([_remove_spans_batch(batch) for batch in batches])

    text_with_spans = F.struct(text.alias("text"), spans.alias("spans"))
    return map_column(
        text_with_spans,
        remove_in_batches,
        "struct<text:string, n_words:long, n_removed:long>",
    )


def _remove_spans_batch(batch: pa.RecordBatch) -> pa.StructArray:
    words = Words(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_removed = [0] * batch.num_rows
    for row, spans in enumerate(batch["spans"].to_pylist()):
        if spans:
            starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            starts = starts - words.byte_offsets[row]
            texts[row], n_removed[row] = _remove_spans_from_text(
                texts[row], starts, spans
            )
    columns = (
        pa.array(texts, pa.string()),
        pa.array(words.counts),
        pa.array(n_removed, pa.int64()),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans_from_text(
    text: bytes, word_starts: np.ndarray, spans: list[dict]
) -> tuple[bytes, int]:
    """Remove sorted spans and their trailing whitespace. Return the text and removed word count."""
    segments = []
    next_byte = 0
    covered_end = 0
    n_removed = 0
    for start, length in (span.values() for span in spans):
        if start + length > covered_end:
            segments.append(text[next_byte : word_starts[start]])
            n_removed += start + length - max(start, covered_end)
            covered_end = start + length
            next_byte = (
                word_starts[covered_end]
                if covered_end < len(word_starts)
                else len(text)
            )
    remaining = b"".join([*segments, text[next_byte:]])
    return (
        remaining if covered_end < len(word_starts) else remaining.rstrip()
    ), n_removed
