"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import make_dirty_docs
from tests.support import assert_rows, create_df
from wordtide.llm.dimension_scan import DimensionScan
from wordtide.llm.neighbours import SearchOptions, VectorIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def shapeless(rng):
    return rng.normal(size=(4000, 48))


def clustered(rng):
    return rng.normal(size=(60, 48))[rng.integers(60, size=4000)] + shapeless(rng) / 3


def of_many_lengths(rng):
    return clustered(rng) * rng.lognormal(0, 1, (4000, 1))


def a_third_alike(rng):
    vectors = shapeless(rng)
    vectors[::3] = vectors[0]
    return vectors


def create_embeddings_df(spark, vectors):
    return create_df(spark, SCHEMA, list(enumerate(vectors.tolist())))


@pytest.mark.parametrize("make", [shapeless, clustered, of_many_lengths, a_third_alike])
def test_recall_scores_and_order(spark, make):
    vectors = make(np.random.default_rng(0))
    vectors_df = create_embeddings_df(spark, vectors)
    results = sorted(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0")).collect()
    )
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 4000, 10) for r in range(1, 21)
    ]
    recalls = []
    for start in range(0, len(results), 20):
        neighbours = results[start : start + 20]
        scores = (vectors * vectors[neighbours[0].query_id]).sum(axis=1)
        scores[neighbours[0].query_id] = -np.inf
        exact_scores = [scores[row.vec_id] for row in neighbours]
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        ground_truth = np.argsort(-scores, kind="stable")[:20]
        recalls.append(np.isin(ground_truth, [row.vec_id for row in neighbours]).mean())
    assert np.mean(recalls) >= 0.93


def test_clustered_vectors_need_few_probes(spark):
    vectors_df = create_embeddings_df(spark, clustered(np.random.default_rng(0)))
    index = VectorIndex.build(vectors_df)
    assert index.list_sizes.sum() == 4000
    assert index.probes_needed(vectors_df, 20) <= len(index.centroids) / 10


def test_inverted_list_count_scales_with_table_beyond_sample_limit(spark):
    vectors = clustered(np.random.default_rng(0))
    vectors_df = create_embeddings_df(spark, vectors)
    index = VectorIndex.build(vectors_df, SearchOptions(sample_values=128 * 48))
    assert 55 <= len(index.centroids) <= 75 and index.list_sizes.sum() == 4000
    queries_df = vectors_df.filter("vec_id < 200")
    assert (n_probes := index.probes_needed(queries_df, 20)) <= len(index.centroids) / 5
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (q, n)
        for q, top_ids in enumerate(np.argsort(-scores)[:, :20].tolist())
        for n in top_ids
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 20, n_probes).collect()
    }
    assert len(actual & ground_truth) >= 0.93 * len(ground_truth)


def test_shard_search_applies_external_score_threshold():
    def make_batch(embeddings, **extra_cols):
        ids = range(len(embeddings))
        lists = [[0]] * len(embeddings)
        return pa.record_batch(
            {"vec_id": ids, "embedding": embeddings, "lists": lists, **extra_cols}
        )

    shard = make_batch([[float(n), 1.0] for n in range(10)])
    scan = DimensionScan(np.eye(2, dtype=np.float32), k=5, significance=3.0)
    ((_, neighbour_ids, _),) = scan.search_shard(
        shard, iter([make_batch([[1.0, 0.0]], floor=[8.0])])
    )
    assert neighbour_ids.tolist() == [9, 8]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [3.0, 1.0], [1.0, 1.0, 1.0], [0.0, 0.0, 5.0]]
    vectors_df = create_df(spark, SCHEMA, list(enumerate(vectors)))
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"))
    assert_rows(result_df, [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (3, 1, 4, 5.0)])


def test_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 256))[rng.integers(30, size=1500)]
    vectors = centroids + rng.normal(size=(1500, 256)) / 2
    scan = DimensionScan(
        np.linalg.qr(rng.normal(size=(256, 256))).Q.astype(np.float32), 10, 3.0
    )
    layout = scan.lay_out(
        pa.record_batch({"vec_id": range(1500), "embedding": list(vectors)})
    )
    scores = vectors[:100] @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    query_idx, vector_idx, n_read = scan.survivors(
        layout, np.arange(100), thresholds, layout
    )
    assert n_read < 0.15 * scores.size * len(layout.blocks)
    assert (scores[query_idx, vector_idx] >= thresholds[query_idx]).sum() >= 0.97 * 1000


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    vectors_df = create_df(
        spark, SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 10)]
    )
    vectors_df = make_dirty_docs(vectors_df, "score", "rank", "list_no", key="vec_id")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1e-200)])


def test_empty_input_returns_no_rows(spark):
    single_row_df = create_df(spark, SCHEMA, [(0, [1.0])])
    empty_df = create_df(spark, SCHEMA, [])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
