"""Exact counts of all frequent phrases, using a vertically partitioned suffix tree.

Partitioning follows ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011). Prefixes are counted,
those whose suffixes exceed a task's memory budget are extended by one word and recounted, and
prefixes are then grouped up to the budget. One independent task builds each group's subtrees, and
a phrase's count is the sum of the leaf counts below its node.

The vocabulary is too large to enumerate, so the plan hashes prefixes into classes. Hashes are used
only for partitioning; the trees compare the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import lengths_to_offsets, batch_slices_by_size
from wordtide.llm.suffix_trees import Suffixes, SuffixTree
from wordtide.llm.tasks import Batches, Columns, map_partitions, choose_num_partitions
from wordtide.operators.ngrams import sum_frequencies

# A three-word suffix takes about 150 bytes during tree construction.
SUFFIXES_PER_GROUP = 1_000_000

# Caps the size of the plan, which is sent to every task. Above this, groups are split into slices.
MAX_PLANNED_GROUPS = 2**15

_CLASSES_PER_GROUP = 8
_BYTES_PER_WORD = 6
_SHUFFLE_BLOCK_SCHEMA = "group int, root string, paths binary, counts binary"


@dataclass(frozen=True)
class PrefixPlan:
    """Maps prefix classes to groups. Classes are numbered breadth-first; 0 is the empty prefix.

    Attributes:
        n_children: Number of child classes per class, split on the next word; 0 if not extended.
        groups: Group id of each class that is not extended.
        n_slices: Number of slices per group, split on the hash of the full suffix.
    """

    n_children: np.ndarray
    groups: np.ndarray | None = None
    n_slices: int = 1

    @property
    def n_groups(self) -> int:
        """Number of tree-building tasks."""
        return (int(self.groups.max()) + 1) * self.n_slices

    def classify(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's class, the prefix length that determined it, and its full hash."""
        first_child = 1 + lengths_to_offsets(self.n_children)
        classes, n_words = np.zeros((2, len(suffixes.counts)), np.int64)
        for hashes in suffixes.prefix_hashes():
            extended = np.flatnonzero(self.n_children[classes])
            parents = classes[extended]
            classes[extended] = (
                first_child[parents] + hashes[extended] % self.n_children[parents]
            )
            n_words[extended] += 1
        return classes, n_words, hashes

    def place(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the first level at which its nodes are local to it."""
        classes, n_words, hashes = self.classify(suffixes)
        groups = self.groups[classes] * self.n_slices + hashes % self.n_slices
        return groups, (
            n_words if self.n_slices == 1 else np.full_like(n_words, suffixes.depth)
        )


def count_phrases(
    texts: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    budget: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return `(root, phrase, freq)` for phrases occurring at least `min_count` times under a root.

    `texts` must have columns `(root, text)` with non-null roots. Phrases span up to `max_words`
    words within a clause, and overlapping occurrences are counted. The empty phrase holds a root's
    total word count. Each task handles about `budget` suffixes, regardless of text length or skew.
    """
    plan = plan_groups(texts, max_words, budget)

    def emit_blocks(batches: Batches) -> Iterator[Columns]:
        for suffixes in _iter_suffixes(batches, max_words):
            leaves = SuffixTree(suffixes).leaves
            yield leaves.pack(plan.place(leaves)[0])

    def read_counts(batches: Batches) -> Iterator[Columns]:
        for tree in _build_suffix_tree(batches, budget):
            _, min_local_level = plan.place(tree.leaves)
            for level in range(max_words + 1):
                first_leaves, totals = tree.nodes(level)
                should_emit = (totals >= min_count) | (
                    level < min_local_level[first_leaves]
                )
                yield *tree.spell(first_leaves[should_emit], level), totals[should_emit]

    blocks = map_partitions(texts, emit_blocks, _SHUFFLE_BLOCK_SCHEMA).repartitionById(
        plan.n_groups, "group"
    )
    nodes = map_partitions(blocks, read_counts, "root string, phrase binary, freq long")
    # A node above an extended prefix has leaves in several groups, so sum its partial counts.
    counts = sum_frequencies(
        nodes.withColumn("phrase", F.col("phrase").cast("string")), "root", "phrase"
    )
    return counts.filter(F.col("freq") >= min_count)


def plan_groups(texts: DataFrame, depth: int, budget: int) -> PrefixPlan:
    """Extend prefixes that exceed the budget, with one scan per level, then group all prefixes."""
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    estimated_suffixes = (n_bytes or 0) // _BYTES_PER_WORD + 1
    n_partitions = choose_num_partitions(texts.sparkSession, estimated_suffixes, budget)
    n_slices = math.ceil(n_partitions / MAX_PLANNED_GROUPS)
    capacity = math.ceil(estimated_suffixes / n_partitions) * n_slices

    plan = PrefixPlan(np.zeros(1, np.int32), n_slices=n_slices)
    sizes = np.array([estimated_suffixes])
    oversized = np.array([0])
    for level in range(1, depth + 1):
        fan_outs = -(-sizes[oversized] * _CLASSES_PER_GROUP // capacity)
        n_children = np.pad(plan.n_children, (0, fan_outs.sum()))
        n_children[oversized] = fan_outs
        plan = replace(plan, n_children=n_children)
        if level < depth:
            sizes = _class_sizes(texts, plan, depth)
        else:
            # Duplicate suffixes merge into one leaf, so the last level is balanced without a scan.
            sizes = np.append(
                sizes, np.repeat(-(-sizes[oversized] // fan_outs), fan_outs)
            )
            sizes[oversized] = 0
        oversized = np.flatnonzero(sizes > capacity)
        if not len(oversized):
            break

    groups = np.empty(len(sizes), np.int32)
    for group, members in enumerate(batch_slices_by_size(sizes, capacity)):
        groups[members] = group
    return replace(plan, groups=groups)


def _iter_suffixes(batches: Batches, depth: int) -> Iterator[Suffixes]:
    for batch in batches:
        yield from Suffixes.of_texts(batch["text"], batch["root"], depth)


def _class_sizes(texts: DataFrame, plan: PrefixPlan, depth: int) -> np.ndarray:
    count = partial(np.bincount, minlength=len(plan.n_children))

    def count_classes(batches: Batches) -> Iterator[Columns]:
        sizes = sum(
            (count(plan.classify(s)[0]) for s in _iter_suffixes(batches, depth)),
            count([]),
        )
        yield np.flatnonzero(sizes), sizes[sizes > 0]

    class_counts = sum_frequencies(
        map_partitions(texts, count_classes, "class long, freq long"), "class"
    ).toArrow()
    sizes = count([])
    sizes[class_counts["class"].to_numpy()] = class_counts["freq"].to_numpy()
    return sizes


def _build_suffix_tree(blocks: Batches, budget: int) -> Iterator[SuffixTree]:
    """Yield a single suffix tree built from a group's blocks, or nothing if there are none.

    The same leaf can arrive from every map task, so the buffer is merged whenever it doubles.
    """
    buffer = []
    n_buffered = 0
    merge_threshold = 2 * budget

    def merge_buffer() -> SuffixTree:
        columns = pa.concat_batches(buffer).columns[1:]
        buffer.clear()
        return SuffixTree(Suffixes.unpack(*columns))

    for batch in blocks:
        buffer.append(batch)
        n_buffered += pc.sum(pc.binary_length(batch["counts"])).as_py() // 8
        if n_buffered > merge_threshold:
            leaves = merge_buffer().leaves
            n_buffered = len(leaves.counts)
            merge_threshold = 2 * max(budget, len(leaves.counts))
            buffer.append(
                pa.record_batch(
                    leaves.pack(np.zeros(n_buffered, int)), schema=batch.schema
                )
            )
    if buffer:
        yield merge_buffer()
