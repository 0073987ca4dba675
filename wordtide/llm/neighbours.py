"""Approximate nearest neighbours by inner product, using an IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are concatenated and
split into equal-sized shards, so a large list spans more shards instead of causing skew. Queries
are routed to the shards of the lists they probe. The probe count is calibrated against brute-force
search: clustered vectors need only a few lists, while unstructured vectors need most of them.

Each query searches its nearest list first. The `k`th best score from that list becomes the pruning
threshold for its remaining lists, across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.constants import typed_literal
from wordtide.functions.hashing import uniform_hash
from wordtide.llm.arrays import (
    find_run_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from wordtide.llm.dimension_scan import (
    RESULT_SCHEMA,
    DimensionScan,
    as_matrix,
    normalize_rows,
)
from wordtide.llm.rows import bounded_sample, deduplicate_by_id
from wordtide.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_partitions,
    choose_num_partitions,
    visit_blocks,
)
from wordtide.operators.distribution import repartition_per_core, union_all
from wordtide.operators.ranking import top_rows_per_group
from wordtide.session import materialize

_ROWS_PER_BATCH = 1024
_CELLS_PER_BATCH = 2**22
_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class SearchOptions:
    """Options for building and searching the index.

    The number of lists is the square root of the row count, capped so that the centroids hold
    about `centroid_values` values in total. Centroids are fitted on a sample of at most
    `sample_values` values or, if that is too small, on one such sample per coarse cell. The probe
    count is calibrated on at most `calibration_queries` queries so that the probed lists contain
    a `list_recall` fraction of their true neighbours.
    """

    list_recall: float = 0.97
    significance: float = 3.0
    sample_values: int = 2**21
    centroid_values: int = 2**25
    calibration_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Return up to `k` approximate neighbours per query as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and `embedding` columns. Scores are exact double-precision inner
    products, ties go to the smaller `vec_id`, and a query never matches the row with its own id.

    Rows are dropped if the id is null, or if the vector is null, zero, or contains a null or
    non-finite value. Vectors of different dimensions have no inner product, so each dimension is
    indexed and searched separately. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    length = F.size("embedding")
    results = []
    for (dimension,) in sorted(queries.select(length).distinct().collect()) or [(1,)]:
        index = VectorIndex.build(vectors.filter(length == dimension), options)
        matching_queries = queries.filter(length == dimension)
        results.append(
            index.search(matching_queries, k, index.probes_needed(matching_queries, k))
        )
    return union_all(results)


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """IVF index of materialized `(vec_id, embedding, list_no)` rows, centroids and list sizes."""

    rows: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    options: SearchOptions

    @classmethod
    def build(
        cls, vectors: DataFrame, options: SearchOptions = SearchOptions()
    ) -> VectorIndex:
        """Fit centroids on samples, and index all `(vec_id, embedding)` rows.

        Ids must be unique. Vectors must be finite, non-zero and of the same dimension.
        """
        dimension_counts = (
            vectors.groupBy(F.size("embedding")).count().limit(2).collect()
        )
        if len(dimension_counts) > 1:
            raise ValueError("an index holds vectors of one length")
        dimension, n_rows = dimension_counts[0] if dimension_counts else (1, 0)
        n_sampled = max(1, options.sample_values // dimension)
        sample = _collect_record_batch(
            bounded_sample(vectors, "vec_id", n_sampled, options.seed)
        )
        centroids = np.ones((1, 1), np.float32)
        if n_rows:
            n_lists = min(math.isqrt(n_rows), options.centroid_values // dimension)
            n_cells = max(1, min(n_lists, sample.num_rows // _SAMPLES_PER_LIST))
            centroids = _fit_centroids(
                as_matrix(sample["embedding"]), n_cells, options.seed
            )
            if n_cells < n_lists and sample.num_rows < n_rows:
                fraction = _SAMPLES_PER_LIST * n_lists / n_rows
                training_df = vectors.filter(
                    uniform_hash(options.seed, "vec_id") < fraction
                )
                centroids = _fit_centroids_per_cell(
                    training_df, sample, centroids, n_lists, options.seed
                )

        def assign_lists(batches: Batches) -> Iterator[Columns]:
            for batch in _split_batches(batches, _CELLS_PER_BATCH // len(centroids)):
                yield *batch.columns, _centroid_similarities(batch, centroids).argmax(
                    axis=1
                )

        schema = f"{vectors.schema.toNullable().toDDL()}, list_no int"
        rows = materialize(
            map_partitions(vectors, assign_lists, schema), "vector-lists"
        )
        sizes = dict(rows.groupBy("list_no").count().collect())
        list_sizes = np.array(
            [sizes.get(list_no, 0) for list_no in range(len(centroids))]
        )
        return cls(rows, centroids, list_sizes, options)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Scan each query's `n_probes` nearest lists, and more if those hold too few vectors."""
        top_k = _top_k_per_query(
            self._scan(queries.withColumn("floor", F.lit(-math.inf)), k, None), k
        )
        if n_probes > 1:
            first_pass = materialize(top_k, "nearest-lists")
            thresholds = first_pass.filter(F.col("rank") == k).selectExpr(
                "query_id vec_id", "score floor"
            )
            second_pass = self._scan(queries.join(thresholds, "vec_id"), k, n_probes)
            top_k = _top_k_per_query(
                first_pass.drop("rank").unionByName(second_pass), k
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _scan(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        """Return candidates that meet each query's score threshold (the `floor` column).

        Scans the initial lists if `n_probes` is None, otherwise the rest of the `n_probes` nearest.
        """
        n_rows = int(self.list_sizes.sum())
        dimension = self.centroids.shape[1]
        n_shards = choose_num_partitions(
            self.rows.sparkSession, n_rows * dimension, 2**22
        )
        layout = _ShardLayout(
            lengths_to_offsets(self.list_sizes), max(1024, math.ceil(n_rows / n_shards))
        )
        starts, sizes = (
            typed_literal(values.tolist(), "array<long>")[F.col("list_no")]
            for values in (layout.list_starts, self.list_sizes)
        )
        position = starts + F.pmod(F.xxhash64("vec_id"), sizes)
        sharded_vectors = self.rows.select(
            "vec_id",
            "embedding",
            F.lit(None).cast("double").alias("floor"),
            F.array("list_no").alias("lists"),
            F.floor(position / layout.shard_rows).alias("block"),
            F.lit(False).alias("is_visitor"),
        )
        route = partial(layout.route, self.centroids, n_probes, k)
        schema = f"{queries.schema.toNullable().toDDL()}, lists array<int>, block long"
        routed_queries = map_partitions(queries, route, schema).withColumn(
            "is_visitor", F.lit(True)
        )

        gaussian = np.random.default_rng(self.options.seed).normal(
            size=(dimension, dimension)
        )
        rotation = np.linalg.qr(gaussian).Q.astype(np.float32)
        scan = DimensionScan(rotation, k, self.options.significance)
        n_blocks = n_rows // layout.shard_rows + 1
        rows = sharded_vectors.unionByName(routed_queries)
        return visit_blocks(
            rows, routed_queries, n_blocks, scan.search_shard, RESULT_SCHEMA
        )

    def probes_needed(self, queries: DataFrame, k: int) -> int:
        """Estimate the number of probes needed to reach `list_recall` from a sample of queries."""
        size = self.options.calibration_queries
        seed = self.options.seed + 1
        sample = _collect_record_batch(
            bounded_sample(queries, "vec_id", size, seed)
        ).sort_by("vec_id")
        ground_truth = (
            self.exact_neighbours(sample, k).toArrow() if sample.num_rows else None
        )
        if not ground_truth:
            return 1
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_ranks = np.argsort(_probe_order(sample, self.centroids), axis=1)
        required_probes = probe_ranks[query_idx, ground_truth["list_no"].to_numpy()] + 1
        return int(
            np.quantile(required_probes, self.options.list_recall, method="higher")
        )

    def exact_neighbours(self, query_batch: pa.RecordBatch, k: int) -> DataFrame:
        """Return the exact top `k`, with their `list_no`, for a small query batch in one scan."""
        query_ids = query_batch["vec_id"].to_numpy()
        queries = as_matrix(query_batch["embedding"])

        def search_partition(batches: Batches) -> Iterator[Columns]:
            top_scores = np.full((len(queries), k), -np.inf)
            for batch in (chunk.sort_by("vec_id") for chunk in _split_batches(batches)):
                ids = batch["vec_id"].to_numpy()
                lists = batch["list_no"].to_numpy()
                is_not_self = query_ids[:, None] != ids
                scores = np.where(
                    is_not_self, queries @ as_matrix(batch["embedding"]).T, -np.inf
                )
                top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                    :, -k:
                ]
                ties = is_not_self & (scores == top_scores[:, :1])
                first_ties = ties & (ties.cumsum(axis=1) <= k)
                query_idx, row_idx = np.nonzero(
                    (scores > top_scores[:, :1]) | first_ties
                )
                yield query_ids[query_idx], ids[row_idx], scores[
                    query_idx, row_idx
                ], lists[row_idx]

        return _top_k_per_query(
            map_partitions(
                self.rows, search_partition, f"{RESULT_SCHEMA}, list_no int"
            ),
            k,
        )


@dataclass(frozen=True, eq=False)
class _ShardLayout:
    list_starts: np.ndarray
    shard_rows: int

    def route(
        self, centroids: np.ndarray, n_probes: int | None, k: int, queries: Batches
    ) -> Iterator[Columns]:
        """Emit one row per query and target shard, with the lists to scan there in probe order.

        Without `n_probes`, route to the initial lists: just enough to hold more than `k` vectors.
        """
        sizes = np.diff(self.list_starts)
        first_shard = self.list_starts[:-1] // self.shard_rows
        last_shard = (self.list_starts[1:] - 1) // self.shard_rows
        n_shards = np.where(sizes > 0, last_shard - first_shard + 1, 0)
        max_fan_out = int(np.sort(n_shards)[-(n_probes or 1) :].sum())
        batch_size = _CELLS_PER_BATCH // max(
            len(centroids), max_fan_out * centroids.shape[1]
        )
        for batch in _split_batches(queries, batch_size):
            order = _probe_order(batch, centroids)
            n_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_second_pass = (n_before > k) & (np.arange(len(sizes)) < (n_probes or 0))
            query_idx, probe_rank = np.nonzero(
                is_second_pass if n_probes else n_before <= k
            )
            lists = order[query_idx, probe_rank]
            shard = concat_ranges(first_shard[lists], n_shards[lists])
            query_idx = query_idx.repeat(n_shards[lists])
            lists = lists.repeat(n_shards[lists])
            sort_idx = np.lexsort([shard, query_idx])
            run_offsets = find_run_offsets(query_idx[sort_idx], shard[sort_idx])
            first_idx = sort_idx[run_offsets[:-1]]
            probed_lists = to_lists(lists[sort_idx].astype(np.int32), run_offsets)
            yield *batch.take(query_idx[first_idx]).columns, probed_lists, shard[
                first_idx
            ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(rows, "vec_id", "embedding").filter(is_valid)


def _fit_centroids(
    sample: np.ndarray, n_lists: int, seed: int, n_iterations: int = 10
) -> np.ndarray:
    """Fit centroids with spherical k-means. Empty clusters keep their previous centroid."""
    unit_vectors, _ = normalize_rows(sample)
    centroids = unit_vectors[
        np.random.default_rng(seed).choice(len(unit_vectors), n_lists, replace=False)
    ]
    for _ in range(n_iterations):
        chunks = np.array_split(unit_vectors, len(unit_vectors) // _ROWS_PER_BATCH + 1)
        labels = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(labels, column, n_lists) for column in unit_vectors.T]
        )
        is_used = sums.any(axis=1)
        centroids[is_used], _ = normalize_rows(sums[is_used])
    return centroids


def _fit_centroids_per_cell(
    training_df: DataFrame,
    sample: pa.RecordBatch,
    coarse_centroids: np.ndarray,
    n_lists: int,
    seed: int,
) -> np.ndarray:
    """Fit about `n_lists` centroids by clustering each coarse cell of `training_df` in parallel.

    The initial `sample` is used to estimate cell sizes, so that oversized cells can be split.
    """

    def assign_cells(batch: pa.RecordBatch) -> np.ndarray:
        labels = [
            _centroid_similarities(chunk, coarse_centroids).argmax(axis=1)
            for chunk in _split_batches([batch])
        ]
        return np.concatenate(labels)

    cell_fractions = (
        np.bincount(assign_cells(sample), minlength=len(coarse_centroids))
        / sample.num_rows
    )
    n_parts = (
        np.floor(cell_fractions * n_lists / len(coarse_centroids)).astype(np.int64) + 1
    )

    def assign_parts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            cell = assign_cells(batch)
            salt = mix64(batch["vec_id"].to_numpy()).view(np.int64)
            yield *batch.columns, lengths_to_offsets(n_parts)[cell] + salt % n_parts[
                cell
            ]

    def fit(batches: Batches) -> Iterator[Columns]:
        for part in iter_groups(batches, "part"):
            n_centroids = max(1, round(part.num_rows / _SAMPLES_PER_LIST))
            yield [
                list(_fit_centroids(as_matrix(part["embedding"]), n_centroids, seed))
            ]

    assigned = map_partitions(
        training_df,
        assign_parts,
        f"{training_df.schema.toNullable().toDDL()}, part long",
    )
    partitioned = repartition_per_core(assigned, "part").sortWithinPartitions(
        "part", "vec_id"
    )
    fitted = _collect_record_batch(
        map_partitions(partitioned, fit, "centroid array<float>")
    )
    return np.unique(as_matrix(fitted["centroid"]).astype(np.float32), axis=0)


def _centroid_similarities(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return normalize_rows(as_matrix(batch["embedding"]))[0] @ centroids.T


def _probe_order(queries: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -_centroid_similarities(queries, centroids), axis=1, kind="stable"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_rows_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _collect_record_batch(sample: DataFrame) -> pa.RecordBatch:
    table = sample.toArrow()
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _split_batches(batches: Batches, size: int = _ROWS_PER_BATCH) -> Batches:
    size = max(1, min(size, _ROWS_PER_BATCH))
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, batch.num_rows, size)
    )
