"""Estimate per-document topic shares under a fixed topic model using expectation-maximization.

A model is a table of `(word, weights)`, where `weights[t]` is the word's probability in topic `t`.
Shares are initialized uniformly. Each iteration allocates word counts to topics in proportion to
share times weight, then normalizes the topic totals to get the new shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.constants import typed_literal
from wordtide.operators.distribution import sort_before_joins, summing_tasks
from wordtide.operators.lookup import Lookup, get_broadcast_limit, join_lookup
from wordtide.operators.ngrams import sum_frequencies, sum_sparse_frequencies
from wordtide.operators.ranking import top_rows
from wordtide.session import materialize, ship_library

MAX_TOPICS = 10_000

# Maximum size of a document's words-by-topics matrix for it to be solved in a single task.
MAX_CELLS_IN_TASK = 2_000_000
ALLOCATED_ROWS_PER_TASK = 16_000_000


def model_from_counts(
    topic_words: DataFrame, smoothing: float = 0.01
) -> tuple[DataFrame, list[int]]:
    """Return a model built from `(word, topic, freq)` counts and its topic IDs in `weights` order."""
    positive_counts = topic_words.filter(F.col("freq") > 0)
    counts = materialize(
        sum_frequencies(positive_counts, "word", "topic"), "topic-words"
    )
    n_words = counts.agg(F.count_distinct("word")).scalar()
    topic_totals = sum_frequencies(counts, "topic").withColumn(
        "mass", F.col("freq") + n_words * smoothing
    )
    topics = [
        row.asDict()
        for row in topic_totals.orderBy("topic").limit(MAX_TOPICS + 1).collect()
    ]
    if len(topics) > MAX_TOPICS:
        raise ValueError(f"a model can have at most {MAX_TOPICS} topics")

    def compute_weight(topic: Column) -> Column:
        count = F.coalesce(F.col("by_topic")[topic["topic"]], F.lit(0))
        return (count + smoothing) / topic["mass"]

    by_topic = F.map_from_entries(F.collect_list(F.struct("topic", "freq"))).alias(
        "by_topic"
    )
    weights = F.transform(
        typed_literal(topics, "array<struct<topic:int,mass:double>>"), compute_weight
    )
    model = (
        counts.groupBy("word").agg(by_topic).select("word", weights.alias("weights"))
    )
    return materialize(model, "topic-model"), [topic["topic"] for topic in topics]


def estimate_shares(
    counts: DataFrame, model: DataFrame, key: str = "filename", iterations: int = 10
) -> DataFrame:
    """Estimate `(key, shares)` from `(key, word, freq)` counts for documents with model words.

    Documents are independent, so each runs all its iterations in one task with no shuffle between
    them. The rare documents too large for that fall back to one distributed pass per iteration.
    """
    n_words, n_topics = model.agg(F.count("*"), F.max(F.size("weights"))).first()
    max_doc_words = MAX_CELLS_IN_TASK // (n_topics or 1)
    lookup = Lookup.of(model)
    in_vocab_counts = sum_sparse_frequencies(
        lookup.join(counts, "word", "left_semi"), key, "word"
    )
    if n_words <= max_doc_words:
        return _solve_in_tasks(in_vocab_counts, lookup, key, iterations)

    in_vocab_counts = materialize(in_vocab_counts, "model-words")
    large_docs = (
        in_vocab_counts.groupBy(key)
        .count()
        .filter(F.col("count") > max_doc_words)
        .select(key)
    )
    large_docs = Lookup.of(materialize(large_docs, "large-documents"))
    shares = _solve_in_tasks(
        large_docs.join(in_vocab_counts, key, "left_anti"), lookup, key, iterations
    )
    if large_docs.table.isEmpty():
        return shares
    large_doc_counts = materialize(
        lookup.join(large_docs.join(in_vocab_counts, key), "word"), "large-documents"
    )
    return shares.union(
        _solve_across_tasks(large_doc_counts, key, n_topics, iterations)
    )


def allocate_fractional_counts(
    counts: DataFrame, shares: DataFrame, model: DataFrame, key: str
) -> DataFrame:
    """Split each model word's `freq` into fractional counts per `topic` (an index into `weights`).

    Each count explodes into one row per topic, so duplicates are aggregated first. Partitions are
    also sorted before the explode: by the columns other than `key`, then by `key`.
    """
    group_cols = [name for name in counts.columns if name != "freq"]
    n_cells = counts.count() * (model.agg(F.max(F.size("weights"))).first()[0] or 0)
    min_tasks = min(
        counts.sparkSession.sparkContext.defaultParallelism,
        n_cells // MAX_CELLS_IN_TASK,
    )
    n_tasks = max(min_tasks, n_cells // ALLOCATED_ROWS_PER_TASK + 1)

    def join_shares(df: DataFrame) -> DataFrame:
        totals = sum_frequencies(
            df.repartition(n_tasks, key), *(c for c in df.columns if c != "freq")
        )
        sorted_totals = sort_before_joins(
            totals, *(name for name in group_cols if name != key), key
        )
        return sorted_totals.join(
            shares.repartition(n_tasks, key).hint("shuffle_hash"), key
        )

    weighted = with_weights(counts, Lookup.of(model), join_shares)
    weighted = weighted.withColumn(
        "odds", F.zip_with("shares", "weights", lambda share, weight: share * weight)
    )
    scale = F.col("freq") / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    exploded = weighted.select(*group_cols, scale.alias("scale"), "odds").select(
        "*", F.posexplode("odds")
    )
    return exploded.select(
        *group_cols, F.col("pos").alias("topic"), F.expr("scale * col AS freq")
    )


def with_weights(
    counts: DataFrame, model: Lookup, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join `weights` onto `shuffle(counts)`, preserving order and dropping out-of-vocabulary words.

    Weight vectors are much larger than counts, so they are joined after the shuffle. If the model
    is too large to broadcast, only the weights of the less frequent words are shuffled.
    """
    if model.is_small:
        return model.join(shuffle(counts), "word")
    (n_topics,) = model.table.select(F.size("weights")).first()
    n_common = n_common_words(counts.sparkSession, n_topics)
    top_words = top_rows(
        counts.groupBy("word").count(), [F.desc("count"), "word"], n_common
    )
    common_weights = materialize(
        model.table.join(top_words, "word", "left_semi"), "common-weights"
    )
    common_words = Lookup(common_weights.select("word"), is_small=True)
    rare_counts = common_words.join(counts, "word", "left_anti").join(
        model.table, "word"
    )
    df = common_words.join(counts, "word", "left_semi").unionByName(
        rare_counts, allowMissingColumns=True
    )
    broadcast_weights = Lookup(
        common_weights.withColumnRenamed("weights", "_common"), is_small=True
    )
    df = broadcast_weights.join(shuffle(df), "word", "left")
    return df.withColumn("weights", F.coalesce("weights", "_common")).drop("_common")


def n_common_words(spark: SparkSession, n_topics: int) -> int:
    """Return the number of model words that fit in about a quarter of the broadcast limit."""
    return get_broadcast_limit(spark) // (64 * (n_topics + 4))


def uniform_shares(n_topics: int) -> Column:
    """Return a uniform distribution over `n_topics` topics as an array column."""
    return F.array_repeat(F.lit(1 / n_topics), n_topics)


def explode_shares(shares: DataFrame, topics: Sequence[int]) -> DataFrame:
    """Explode `shares` into one `(key, topic, share)` row per element."""
    exploded = shares.select(
        shares.columns[0], F.posexplode("shares").alias("place", "share")
    )
    topic = typed_literal(topics, "array<int>")[F.col("place")].alias("topic")
    return exploded.select(shares.columns[0], topic, "share")


def align_batches_to_documents(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches aligned to document boundaries.

    Each batch's last document is buffered because it may continue in the next batch.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_doc_start = batch[key].index(batch[key][-1]).as_py()
        if last_doc_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_doc_start]])
            buffered = []
        buffered.append(batch[last_doc_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def solve_documents(
    weights: np.ndarray, freq: np.ndarray, sizes: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's topic shares and each row's `freq` allocated across topics.

    `sizes` gives the number of consecutive rows in each document.
    """
    weights, starts = np.ascontiguousarray(weights.T), np.cumsum(sizes) - sizes
    shares = np.full((len(weights), len(sizes)), 1 / len(weights))

    def allocate_counts() -> np.ndarray:
        allocated = shares.repeat(sizes, axis=1)
        allocated *= weights
        allocated *= freq / allocated.sum(axis=0)
        return allocated

    for _ in range(iterations):
        shares = np.add.reduceat(allocate_counts(), starts, axis=1)
        shares /= shares.sum(axis=0)
    return shares.T, allocate_counts().T


def _solve_in_tasks(
    counts: DataFrame, model: Lookup, key: str, iterations: int
) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_documents(batches, key):
            sizes = np.bincount(batch[key].dictionary_encode().indices.to_numpy())
            weights = batch["weights"].flatten().to_numpy().reshape(len(batch), -1)
            shares, _ = solve_documents(
                weights, batch["freq"].to_numpy(), sizes, iterations
            )
            yield pa.record_batch(
                {key: batch[key].unique(), "shares": pa.array(list(shares))}
            )

    def partition_by_document(df: DataFrame) -> DataFrame:
        n_tasks = (
            summing_tasks(counts) or df.sparkSession.sparkContext.defaultParallelism
        )
        return sort_before_joins(df.repartition(n_tasks, key), key)

    ship_library(counts.sparkSession)
    by_document = with_weights(counts, model, partition_by_document).select(
        key, "freq", "weights"
    )
    schema = f"{key} {dict(counts.dtypes)[key]}, shares array<double>"
    return by_document.mapInArrow(solve_partition, schema)


def _solve_across_tasks(
    counts: DataFrame, key: str, n_topics: int, iterations: int
) -> DataFrame:
    joint_probs = F.zip_with("shares", "weights", lambda share, weight: share * weight)
    scale = F.col("freq") / F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)
    updated_shares = [
        F.sum(F.get("parts", t) * F.col("scale")) / F.sum("freq")
        for t in range(n_topics)
    ]

    shares = (
        counts.select(key).distinct().withColumn("shares", uniform_shares(n_topics))
    )
    for _ in range(iterations):
        allocations = (
            join_lookup(counts, shares, key)
            .withColumn("parts", joint_probs)
            .withColumn("scale", scale)
        )
        shares = materialize(
            allocations.groupBy(key).agg(F.array(*updated_shares).alias("shares")),
            "shares",
        )
    return shares
