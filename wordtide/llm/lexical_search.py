"""Exact BM25 ranking of documents for text queries, with integer scores.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Given `N` documents that have terms and `L` terms in total, with every division rounded down:

    weight of a term with document frequency `df`     1000 ln((2 N + 2) / (2 df + 1))
    norm of a document with `n` terms                 100 - length_percent + length_percent n N / L
    impact of a term with term frequency `tf`         1000000000 tf / (1000 tf + saturation norm)

A score is the sum of weight times impact over a query's distinct terms. The index is a forward
index, with one row per document and no per-term posting lists, so no text is shuffled and frequent
terms cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.arrays import find_run_offsets, to_binary, to_lists
from wordtide.llm.lexing import iter_token_chunks
from wordtide.llm.max_sketches import (
    MAX_IMPACT,
    QueryBlock,
    TopKSearch,
    build_sketches,
    term_cell_hashes,
)
from wordtide.llm.rows import deduplicate_by_id
from wordtide.llm.tasks import Batches, Columns, map_partitions
from wordtide.operators.lookup import Lookup
from wordtide.operators.ranking import top_rows_per_group
from wordtide.session import materialize, scratch_folder
from wordtide.store import Store

# Approximate number of query terms sent to all tasks at once. A query is never split across blocks.
TERMS_PER_BLOCK = 50_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Limits the size of a task's working arrays (documents x terms, or documents x queries).
_MAX_CELLS_PER_BATCH = 4_000_000
_TASKS_MERGED_AT_ONCE = 1000


@dataclass(frozen=True, eq=False)
class LexicalIndex:
    """A persisted index of the `n_documents` documents that have at least one term.

    Attributes:
        documents: `doc_id`, its `sketch`, its space-separated `terms`, and their `impacts`.
        terms: `(term, df)`, where `df` is the document frequency.
    """

    documents: DataFrame
    terms: DataFrame
    n_documents: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LexicalIndex:
        """Load the index that `build_index` wrote to `folder`."""
        store = Store(spark, folder)
        return cls(
            store.read("documents"),
            store.read("terms"),
            store.properties["n_documents"],
        )


def build_index(
    docs: DataFrame, folder: str, saturation: int = 20, length_percent: int = 50
) -> LexicalIndex:
    """Build a full-text index in `folder`. The defaults match BM25's `k1` = 2.0 and `b` = 0.5.

    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the
    maximum text. Null and empty texts have no terms and do not affect the statistics. Very long
    texts are processed in chunks. Other columns are not read. Empty input gives an empty index.
    """
    store = Store(docs.sparkSession, folder)
    texts = _texts(docs, "doc_id")
    partial_counts = map_partitions(
        texts, _count_terms, "term binary, df long, n_terms long"
    )
    sums = [F.sum(name).alias(name) for name in ("df", "n_terms")]
    terms = store.stage({"terms": partial_counts.groupBy("term").agg(*sums)})["terms"]
    totals = terms.filter(F.isnull("term")).select("df", "n_terms").first()
    n_documents, n_terms = totals or (0, 0)

    def index_partition(batches: Batches) -> Iterator[Columns]:
        for ids, postings in _iter_postings(batches):
            offsets = find_run_offsets(postings.rows)
            n_distinct, doc_lengths = np.diff(offsets), np.add.reduceat(
                postings.counts, offsets[:-1]
            )
            scaled_lengths = [
                length_percent * n * n_documents // n_terms
                for n in doc_lengths.tolist()
            ]
            norms = np.repeat(
                100 - length_percent + np.array(scaled_lengths), n_distinct
            )
            impacts = (
                MAX_IMPACT
                * 1000
                * postings.counts
                // (1000 * postings.counts + saturation * norms)
            )
            cell_hashes = term_cell_hashes(postings.terms).take(postings.places, axis=1)
            yield (
                ids[postings.rows[offsets[:-1]]],
                to_binary(*build_sketches(cell_hashes, impacts, n_distinct)),
                pc.binary_join(
                    to_lists(postings.terms.take(postings.places), offsets), b" "
                ),
                to_binary(impacts.astype("<i4").view(np.uint8), offsets * 4),
            )

    schema = "doc_id long, sketch binary, terms binary, impacts binary"
    store.properties["n_documents"] = n_documents
    store.commit({"documents": map_partitions(texts, index_partition, schema)})
    return LexicalIndex.open(store.spark, folder)


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 50, key: str = "item_id"
) -> DataFrame:
    """Return `(key, rank, doc_id, score)` for the top `k` documents of each `(key, text)` query.

    Ties are broken by ascending `doc_id`. A score of 0 is not a match, so a query may return fewer
    than `k` rows, or none. Nulls, duplicate keys and very long texts are handled as in
    `build_index`. The number of queries is unlimited; the index is scanned once per block of about
    `TERMS_PER_BLOCK` terms.
    """
    spark = queries.sparkSession
    query_terms = _weighted_terms(index, _texts(queries, key))
    n_blocks = -(-query_terms.count() // TERMS_PER_BLOCK)
    folder = scratch_folder(spark, "matches")
    block_expr = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    schema = "query_id long, doc_id long, score long, rank int"
    paths = []
    for block_id in range(n_blocks):
        if len(block := query_terms.filter(block_expr == block_id).toArrow()):
            paths.append(f"{folder}/{block_id}")
            _top_k_matches(index.documents, QueryBlock.of(block), k).write.parquet(
                paths[-1]
            )
    matches = spark.read.schema(schema).parquet(*paths)
    return matches.select(F.col("query_id").alias(key), "rank", "doc_id", "score")


class _Postings(NamedTuple):
    """Term `terms[places[i]]` occurs `counts[i]` times in text `rows[i]`. Sorted by row."""

    terms: pa.Array
    rows: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def _texts(rows: DataFrame, key: str) -> DataFrame:
    texts = rows.select(F.col(key).cast("long"), F.col("text").cast("binary")).toDF(
        "id", "text"
    )
    return deduplicate_by_id(texts, "id")


def _iter_postings(batches: Batches) -> Iterator[tuple[np.ndarray, _Postings]]:
    """Yield the ids and postings of each batch of texts, skipping batches with no terms."""
    for batch in batches:
        postings = None
        for chunk in iter_token_chunks(batch["text"], _SEPARATORS):
            chunk_postings = _build_postings(
                chunk.tokens.dictionary_encode(), chunk.rows
            )
            postings = (
                chunk_postings
                if postings is None
                else _merge_postings(postings, chunk_postings)
            )
        if postings is not None:
            yield batch["id"].to_numpy(), postings


def _build_postings(tokens: pa.DictionaryArray, rows: np.ndarray) -> _Postings:
    pairs, counts = np.unique(
        rows << 32 | tokens.indices.to_numpy(), return_counts=True
    )
    return _Postings(tokens.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _merge_postings(first: _Postings, second: _Postings) -> _Postings:
    terms = pa.concat_arrays([first.terms, second.terms]).dictionary_encode()
    term_indices = terms.indices.to_numpy()[
        np.append(first.places, second.places + len(first.terms))
    ]
    rows = np.append(first.rows, second.rows)
    pairs, inverse = np.unique(rows << 32 | term_indices, return_inverse=True)
    counts = np.bincount(inverse, np.append(first.counts, second.counts)).astype(
        np.int64
    )
    return _Postings(terms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Yield each batch's document frequencies, plus a null-term row of document and term totals."""
    for _, postings in _iter_postings(batches):
        yield postings.terms, np.bincount(postings.places), pa.nulls(
            len(postings.terms), pa.int64()
        )
        yield [None], [len(find_run_offsets(postings.rows)) - 1], [
            int(postings.counts.sum())
        ]


def _weighted_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Materialize `(query_id, term, weight)` rows for indexed query terms with a positive weight."""

    def extract_terms(batches: Batches) -> Iterator[Columns]:
        for ids, postings in _iter_postings(batches):
            yield ids[postings.rows], postings.terms.take(postings.places)

    query_terms = materialize(
        map_partitions(queries, extract_terms, "query_id long, term binary"), "asked"
    )
    doc_freqs = Lookup(index.terms.select("term", "df"), is_small=False).narrowed_to(
        query_terms, "term"
    )
    weight = F.floor(1000 * F.ln((2 * index.n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = doc_freqs.join(query_terms, "term").select(
        "query_id", "term", weight.alias("weight")
    )
    return materialize(weighted.filter(F.col("weight") > 0), "query-terms")


def _top_k_matches(documents: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(len(block.terms), len(block.ids)))

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        top_k = TopKSearch(block, k)
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                top_k.visit(batch[start : start + batch_size])
        yield top_k.results()

    matches = map_partitions(
        documents, scan_partition, "query_id long, doc_id long, score long"
    )
    order_by = [F.desc("score"), "doc_id"]
    if documents.rdd.getNumPartitions() > _TASKS_MERGED_AT_ONCE:
        grouped = matches.withColumn(
            "tasks", F.floor(F.spark_partition_id() / _TASKS_MERGED_AT_ONCE)
        )
        matches = top_rows_per_group(
            grouped, ["query_id", "tasks"], order_by, k
        ).select(*matches.columns)
    return top_rows_per_group(matches, ["query_id"], order_by, k, "rank")
