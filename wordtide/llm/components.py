"""Connected components by iterative local contraction.

In each round, every task finds the components of a bounded partition of the edges, and each node
is merged into the lowest-ranked root that any task found for it. Roots are ranked by hash, so even
a long path shrinks by a constant fraction per round. The edges of a high-degree node are never
shuffled to a single task, which avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import mix64
from wordtide.llm.tasks import Batches, Columns, map_partitions
from wordtide.operators.lookup import Lookup
from wordtide.session import materialize

LINKS_PER_TASK = 1_000_000
_ROOT_CANDIDATE_SCHEMA = "node long, root long, rank long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(doc_id, component_id, component_size)` for each id in materialized edges `(a, b)`.

    `component_id` is the smallest id in the component.
    """
    edges = edges.select("a", "b")
    roots = edges.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    roots = roots.withColumn("node", F.col("doc_id"))
    n_rounds = 0
    while n_edges := edges.count():
        n_rounds += 1
        n_partitions = math.ceil(n_edges / LINKS_PER_TASK)
        find_roots = partial(_find_local_roots, n_rounds)
        candidates = map_partitions(
            edges.repartition(n_partitions), find_roots, _ROOT_CANDIDATE_SCHEMA
        )
        best_roots = candidates.groupBy("node").agg(
            F.min_by("root", "rank").alias("root")
        )
        root_lookup = Lookup.shuffled(materialize(best_roots, "merges"))
        roots = materialize(_remap_to_roots(root_lookup, roots, "node"), "roots")
        if n_partitions == 1:
            break
        contracted = _remap_to_roots(
            root_lookup, _remap_to_roots(root_lookup, edges, "a"), "b", keys_like=edges
        )
        ordered = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(
            ordered.filter(F.col("a") != F.col("b")).distinct(), "links"
        )
    components = roots.groupBy("node").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    assignments = Lookup.shuffled(materialize(components, "names")).join(roots, "node")
    return materialize(assignments.drop("node"), "components")


def _remap_to_roots(
    root_lookup: Lookup, df: DataFrame, column: str, keys_like: DataFrame | None = None
) -> DataFrame:
    joined = root_lookup.named(column, "root").join(df, column, "left", keys_like)
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)


def _find_local_roots(seed: int, batches: Batches) -> Iterator[Columns]:
    """Map each node to the lowest-ranked node in its component within this partition."""
    buffered = list(batches)
    if not buffered:
        return
    ids = np.concatenate(
        [column.to_numpy() for column in pa.concat_batches(buffered).columns]
    )
    ranks = mix64(mix64(ids) + seed).view(np.int64)
    ranks, first_idx, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    parent, (a, b) = np.arange(len(ranks)), endpoints.reshape(2, -1)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    yield ids[first_idx], ids[first_idx][parent], ranks[parent]
