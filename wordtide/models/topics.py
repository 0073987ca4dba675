"""Train a topic model on word counts with expectation maximisation (EM) over the full corpus.

The model is probabilistic latent semantic analysis (Hofmann 1999), and stays a distributed table
throughout. Each round estimates every document's topic shares under the current model, and sums
the expected counts by word and topic. Documents are materialized once in a bucketed table and
never shuffled again: the weights of the most common words are broadcast, and those of the many
rare words are shuffled to the few documents that contain them.

Training uses all the data, but counts are weighted. A word is down-weighted the closer it comes to
appearing in every document or in only one. Term frequency and document length both contribute
sublinearly, so that a few very large documents cannot dominate topics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.hashing import uniform_hash
from wordtide.models import topic_shares
from wordtide.operators.columns import with_computed
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.operators.ngrams import sum_frequencies, sum_sparse_frequencies
from wordtide.operators.ranking import with_row_numbers
from wordtide.session import (
    materialize,
    materialize_in_buckets,
    scratch_scope,
    ship_library,
)
from wordtide.store import Store
from wordtide.tables import BucketSpec

# A word with this document frequency gets a quarter of its IDF weight.
_EVIDENCE_SHRINKAGE = 5
# Caps the unsmoothed fraction of a word's weight, so that no topic gets zero probability.
_MAX_MIXING_WEIGHT = 0.99

# In cells (words x topics): the target size of a task's bucket, and a batch that fits in CPU cache.
_CELLS_PER_BUCKET = 12_000_000
_CELLS_AT_ONCE = 50_000
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class TopicOptions:
    """Hyperparameters for topic model training.

    Attributes:
        n_topics: Number of topics to learn.
        seed: Random seed for model initialization and for sampling topic counts.
        rounds: Number of EM passes over all documents.
        iterations: Number of updates to a document's topic shares within one pass.
    """

    n_topics: int = 20
    seed: int = 0
    rounds: int = 8
    iterations: int = 15


def fit_topics(
    counts: DataFrame,
    folder: str,
    key: str = "filename",
    options: TopicOptions = TopicOptions(),
) -> Store:
    """Fit a topic model to `(key, word, freq)` counts and write these tables to `folder`:

    model         word, weights; see `wordtide.models.topic_shares`
    shares        key, modelled_words, shares, top_topic
    topic_words   key, word, topic, freq; integers that sum to the input counts
    topics        key, topic, freq
    """
    store = Store(counts.sparkSession, folder)
    with scratch_scope(store.spark):
        counts = materialize(sum_sparse_frequencies(counts, key, "word"), "topic-input")
        staged = store.stage(
            dict(zip(("model", "shares"), learn_model(counts, key, options)))
        )
        sampled_df = sample_topic_counts(
            counts, staged["shares"], staged["model"], key, options
        )
        topic_words_df = store.stage({"topic_words": sampled_df})["topic_words"]
        store.commit({"topics": sum_frequencies(topic_words_df, key, "topic")})
    return store


def learn_model(
    counts: DataFrame, key: str, options: TopicOptions
) -> tuple[DataFrame, DataFrame]:
    """Return `(model, shares)` trained on materialized counts, one row per document and word."""
    length_aggs = F.sum("freq").alias("modelled_words"), F.count("*").alias("n")
    lengths = counts.groupBy(key).agg(*length_aggs)
    lengths = materialize(lengths, "topic-lengths")
    doc_freq = F.count("*")
    n_documents, n_entries = lengths.agg(F.count("*"), F.sum("n")).first()
    idf = F.ln((n_documents + 1) / doc_freq)
    word_weight = (idf * _evidence_weight(doc_freq)).alias("worth")
    words_df = counts.groupBy("word").agg(word_weight, doc_freq.alias("uses"))
    words_df = with_row_numbers(words_df, [F.desc("uses"), "word"], "word_no", after=-1)
    parts = _DocumentParts(
        _weight_and_split_documents(counts, lengths, words_df, key, options),
        key,
        n_entries or 0,
        options,
    )

    topics = range(options.n_topics)
    mass = F.col("worth") * F.col("uses")
    init_counts = [
        mass * (1 + uniform_hash(options.seed, "word", F.lit(t)) / 5) for t in topics
    ]
    # Keep rare words near uniform during training, or they would overfit their documents' shares.
    trust = _MAX_MIXING_WEIGHT * _evidence_weight(F.col("uses"))
    by_word_df = words_df.withColumn("given", F.array(*init_counts))
    for _ in range(options.rounds):
        by_word_df = parts.expected_counts(
            _build_smoothed_model(by_word_df, trust, options), "word_no"
        )
    by_document_df = parts.expected_counts(
        _build_smoothed_model(by_word_df, trust, options), key
    )

    total = F.aggregate("given", F.lit(0.0), lambda acc, x: acc + x)
    shares = F.transform("given", lambda count: count / total).alias("shares")
    shares_df = lengths.join(by_document_df, key)
    top_topic = (F.array_position("shares", F.array_max("shares")) - 1).cast("int")
    shares_df = shares_df.select(key, "modelled_words", shares)
    model_df = _build_smoothed_model(by_word_df, F.lit(_MAX_MIXING_WEIGHT), options)
    model_df = (
        words_df.select("word_no", "word").join(model_df, "word_no").drop("word_no")
    )
    return model_df, shares_df.withColumn("top_topic", top_topic)


def sample_topic_counts(
    counts: DataFrame,
    shares: DataFrame,
    model: DataFrame,
    key: str,
    options: TopicOptions,
) -> DataFrame:
    """Split each row's `freq` by `topic` with unbiased systematic sampling, preserving totals."""
    n_topics = options.n_topics
    key_cols = [name for name in counts.columns if name != "freq"]

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                batch["shares"].flatten().to_numpy()
                * batch["weights"].flatten().to_numpy()
            )
            cum_scores = scores.reshape(-1, n_topics).cumsum(axis=1)
            freq, offset = (
                batch[name].to_numpy()[:, None] for name in ("freq", "offset")
            )
            cum_counts = np.minimum(
                np.floor(cum_scores / cum_scores[:, -1:] * freq + offset).astype(
                    "int64"
                ),
                freq,
            )
            cum_counts[:, -1:] = freq
            topic_counts = np.diff(cum_counts, axis=1, prepend=0)
            row, topic = np.nonzero(topic_counts)
            key_values = {name: batch[name].take(row) for name in key_cols}
            yield pa.record_batch(
                {
                    **key_values,
                    "topic": topic.astype("int32"),
                    "freq": topic_counts[row, topic],
                }
            )

    def join_shares(df: DataFrame) -> DataFrame:
        return Lookup.of(shares.select(key, "shares")).join(df, key, keys_like=counts)

    joined_df = topic_shares.with_weights(counts, Lookup.of(model), join_shares)
    joined_df = joined_df.withColumn("offset", uniform_hash(options.seed, *key_cols))
    schema = (
        f"{counts.select(*key_cols).schema.toNullable().toDDL()}, topic int, freq long"
    )
    return joined_df.mapInArrow(sample_batches, schema)


def _weight_and_split_documents(
    counts: DataFrame,
    lengths: DataFrame,
    words: DataFrame,
    key: str,
    options: TopicOptions,
) -> DataFrame:
    """Return weighted `(key, part, word_no, freq)`, splitting documents too large for one task."""
    with_lengths_df = join_lookup(counts, lengths.select(key, "n"), key)
    joined_df = Lookup.of(words.drop("uses")).join(
        with_lengths_df, "word", keys_like=counts
    )
    n_parts = F.ceil(F.col("n") * options.n_topics / topic_shares.MAX_CELLS_IN_TASK)
    part_id = F.xxhash64(key, F.pmod(F.xxhash64(key, "word"), n_parts))
    weight = F.log2(F.col("freq") + 1) * F.col("worth") / F.sqrt("n")
    return joined_df.select(key, part_id.alias("part"), "word_no", weight.alias("freq"))


class _DocumentParts:
    """Document parts from `_weight_and_split_documents`, materialized for reuse across rounds."""

    def __init__(
        self, df: DataFrame, key: str, n_rows: int, options: TopicOptions
    ) -> None:
        spark, self._options = df.sparkSession, options
        self._n_common = topic_shares.n_common_words(spark, options.n_topics)
        target_buckets = min(
            math.ceil(n_rows * options.n_topics / _CELLS_PER_BUCKET), _MAX_BUCKETS
        )
        self._buckets = BucketSpec(
            max(spark.sparkContext.defaultParallelism, target_buckets), "part"
        )
        entries = F.sort_array(F.collect_list(F.struct("word_no", "freq"))).alias(
            "entries"
        )
        parts_df = df.repartition(*self._buckets).groupBy("part", key).agg(entries)
        parts_df = parts_df.selectExpr(
            key, "part", "entries.word_no AS words", "entries.freq AS freqs"
        )
        self._parts = materialize_in_buckets(parts_df, self._buckets, "topic-documents")
        part_words_df = self._parts.select("part", F.explode("words").alias("word_no"))
        rare_df = materialize(
            part_words_df.filter(F.col("word_no") >= self._n_common), "rare-words"
        )
        self._rare = None if rare_df.isEmpty() else rare_df
        ship_library(spark)

    def expected_counts(self, model: DataFrame, group_col: str) -> DataFrame:
        """Materialize expected topic counts per word or document as `(group_col, uses, given)`."""
        options = self._options
        by_word = group_col == "word_no"
        common_table = model.filter(F.col("word_no") < self._n_common).toArrow()
        word_indices = common_table["word_no"].to_numpy()
        matrix = np.zeros((word_indices.max(initial=-1) + 1, options.n_topics))
        weights = common_table["weights"].combine_chunks().flatten().to_numpy()
        matrix[word_indices] = weights.reshape(-1, options.n_topics)
        broadcast = model.sparkSession.sparkContext.broadcast(matrix)
        topic_cols = [f"topic_{topic}" for topic in range(options.n_topics)]

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            solved = _solve_parts(batches, broadcast.value, options)
            sums = (
                _word_sums(solved, broadcast.value.shape)
                if by_word
                else _part_sums(solved, group_col)
            )
            for keys, n_entries, topic_counts in sums:
                yield pa.record_batch(
                    [keys, n_entries, *topic_counts.T], [group_col, "uses", *topic_cols]
                )

        parts_df = self._with_rare_weights(model)
        key_type = "long" if by_word else dict(parts_df.dtypes)[group_col]
        schema = (
            f"{group_col} {key_type}, uses long, {' double, '.join(topic_cols)} double"
        )
        aggs = F.sum("uses").alias("uses"), F.array(*map(F.sum, topic_cols)).alias(
            "given"
        )
        counts_df = materialize(
            parts_df.mapInArrow(run_e_step, schema).groupBy(group_col).agg(*aggs),
            "topic-counts",
        )
        broadcast.destroy()
        return counts_df

    def _with_rare_weights(self, model: DataFrame) -> DataFrame:
        """Add `rare`, a flattened array of the weights of each part's non-broadcast words."""
        if self._rare is None:
            return self._parts.withColumn("rare", F.array().cast("array<double>"))
        weights_df = self._rare.join(model, "word_no").repartition(*self._buckets)
        entries = F.sort_array(F.collect_list(F.struct("word_no", "weights")))
        by_part_df = weights_df.groupBy("part").agg(
            F.flatten(entries["weights"]).alias("rare")
        )
        parts_df = self._parts.join(by_part_df.hint("shuffle_hash"), "part", "left")
        return parts_df.withColumn("rare", F.coalesce("rare", F.array()))


def _solve_parts(
    batches: Iterator[pa.RecordBatch], common: np.ndarray, options: TopicOptions
) -> Iterator[tuple]:
    """Yield small chunks of parts with their sizes, words and per-word expected topic counts."""
    for batch in filter(len, batches):
        all_sizes = batch["words"].value_lengths().to_numpy().astype(np.int64)
        chunk_ids = np.cumsum(all_sizes) * options.n_topics // _CELLS_AT_ONCE
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            parts, sizes = batch[start:end], all_sizes[start:end]
            words, freq, rare_weights = (
                parts[name].flatten().to_numpy() for name in ("words", "freqs", "rare")
            )
            weights = np.empty((len(words), options.n_topics))
            is_common = words < len(common)
            weights[is_common] = common[words[is_common]]
            weights[~is_common] = rare_weights.reshape(-1, options.n_topics)
            _, topic_counts = topic_shares.solve_documents(
                weights, freq, sizes, options.iterations
            )
            yield parts, sizes, words, topic_counts


def _word_sums(solved: Iterator[tuple], shape: tuple[int, int]) -> Iterator[tuple]:
    """Yield `(words, doc_freq, topic_counts)`, pre-aggregating common words over the whole task."""
    doc_freq = np.zeros(shape[0], np.int64)
    totals = np.zeros(shape, order="F")
    for _, _, words, topic_counts in solved:
        is_common = words < len(doc_freq)
        common_words = words[is_common]
        rare_words = words[~is_common]
        np.add.at(doc_freq, common_words, 1)
        for total, counts in zip(totals.T, topic_counts.T):
            np.add.at(total, common_words, counts[is_common])
        if len(rare_words):
            yield rare_words, np.ones_like(rare_words), topic_counts[~is_common]
    if len(seen_words := np.flatnonzero(doc_freq)):
        yield seen_words, doc_freq[seen_words], totals[seen_words]


def _part_sums(solved: Iterator[tuple], key: str) -> Iterator[tuple]:
    """Yield `(keys, sizes, topic_counts)`, with expected counts summed per document part."""
    for parts, sizes, _, topic_counts in solved:
        yield parts[key], sizes, np.add.reduceat(topic_counts, np.cumsum(sizes) - sizes)


def _build_smoothed_model(
    word_counts: DataFrame, trust: Column, options: TopicOptions
) -> DataFrame:
    """Build `(word_no, weights)` from the materialized expected counts in `given`.

    `trust` is the mixing weight: `1 - trust` of each word's mass is spread uniformly over topics.
    """
    mean_count = (
        F.aggregate("given", F.lit(0.0), lambda acc, x: acc + x) / options.n_topics
    )
    df = with_computed(word_counts, trust=trust, spread=(1 - trust) * mean_count)
    topic_counts = [F.get("given", topic) for topic in range(options.n_topics)]
    smoothed = [count * F.col("trust") + F.col("spread") for count in topic_counts]
    totals = df.agg(*map(F.sum, smoothed)).first()
    weights = [count / (total or 1.0) for count, total in zip(smoothed, totals)]
    return df.select("word_no", F.array(*weights).alias("weights"))


def _evidence_weight(doc_freq: Column) -> Column:
    return (doc_freq / (doc_freq + _EVIDENCE_SHRINKAGE)) ** 2
