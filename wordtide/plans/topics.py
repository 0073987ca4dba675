"""Add topics to a stored corpus, so that requests can filter and group by `topic`.

    topic_words   doc_id, word_id, topic, freq
    topics        doc_id, topic, freq
    topic_model   weights keyed by `word_id`, or by a lowercased `word` for all its case variants

The model is persisted so that later counts can be assigned topics too. This is the expectation
step of incremental EM (Neal and Hinton, 1998), run on the new documents only. The model changes
only when `update_topic_model` runs the maximisation step, for which the stored counts suffice.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import placement
from wordtide.corpus import read_current_catalog
from wordtide.errors import StoreError
from wordtide.functions.constants import typed_literal
from wordtide.models.topic_shares import (
    allocate_fractional_counts,
    estimate_shares,
    model_from_counts,
)
from wordtide.models.topics import TopicOptions, sample_topic_counts, learn_model
from wordtide.operators.lookup import Lookup, join_lookup
from wordtide.operators.ngrams import sum_frequencies, sum_sparse_frequencies
from wordtide.plans.changes import stage_removal, exclude_withdrawn
from wordtide.session import materialize, scratch_scope
from wordtide.store import Store

_COUNT_TABLES = ("topic_words", "topics")


@dataclass(frozen=True)
class _TopicAssignmentConfig:
    """Settings for allocating new counts to topics, persisted in the store's properties.

    Attributes:
        topics: The topic id at each index of the model's weights.
        refinements: Number of iterations on a document's topic shares before the final allocation.
        documents: SQL predicate on the catalog that selects the documents to assign topics to.
        seed: Random seed for sampling integer counts. If None, exact fractions are allocated.
    """

    topics: list[int]
    refinements: int
    documents: str = "true"
    seed: int | None = None


def add_topics(folder: str, topic_words: DataFrame, iterations: int = 10) -> Store:
    """Import an external model's `(doc_id, word_id, topic, freq)` counts, replacing existing ones.

    Rows with an unknown id or without a positive count are dropped, and the model is estimated
    from the rest. A later document's words are allocated to topics over `iterations` passes, the
    last of which is stored as exact fractions. These topic counts, and query results based on
    them, are therefore doubles.
    """
    store = Store(topic_words.sparkSession, folder)
    with scratch_scope(store.spark):
        valid_counts = topic_words.filter(F.col("freq") > 0)
        for table, key in (("catalog", "doc_id"), ("vocabulary", "word_id")):
            id_lookup = Lookup.of(store.read(table).select(key))
            valid_counts = id_lookup.join(
                valid_counts, key, "left_semi", keys_like=topic_words
            )
        store.forget(*placement.include_table_copies(store, _COUNT_TABLES))
        valid_counts = valid_counts.withColumn("freq", F.col("freq").cast("double"))
        staged_counts = _stage_counts(store, _summed(store, valid_counts))
        model, topics = model_from_counts(
            staged_counts.withColumnRenamed("word_id", "word")
        )
        store.properties["topics"] = asdict(
            _TopicAssignmentConfig(topics, refinements=iterations - 1)
        )
        store.commit({"topic_model": model.withColumnRenamed("word", "word_id")})
    return store


def learn_topics(
    spark: SparkSession,
    folder: str,
    document_filter: str = "true",
    word_filter: str = "true",
    options: TopicOptions = TopicOptions(),
) -> Store:
    """Train a topic model on the corpus's counts and store it, replacing any existing topics.

    `document_filter` is a SQL predicate on the catalog that also applies to later documents.
    `word_filter` is a predicate on the lowercased `word`. Topic counts are integers that sum to
    the word counts.
    """
    store = Store(spark, folder)
    unigrams = store.read("unigrams")
    selected_docs = read_current_catalog(store).filter(document_filter)
    with scratch_scope(spark):
        filtered = join_lookup(unigrams, selected_docs.select("doc_id"), "doc_id")
        filtered = Lookup.of(_spellings(store).filter(word_filter)).join(
            filtered, "word_id", keys_like=unigrams
        )
        filtered = materialize(filtered.filter(F.col("freq") > 0), "kept-counts")
        counts = materialize(
            sum_sparse_frequencies(filtered, "doc_id", "word"), "topic-input"
        )
        model, shares = learn_model(counts, "doc_id", options)
        model = store.stage({"topic_model": model})["topic_model"]
        store.forget(*placement.include_table_copies(store, _COUNT_TABLES))
        topic_counts = sample_topic_counts(
            filtered, materialize(shares, "shares"), model, "doc_id", options
        )
        _stage_counts(
            store, _summed(store, materialize(topic_counts, "divided-counts"))
        )
        config = _TopicAssignmentConfig(
            list(range(options.n_topics)),
            options.iterations,
            document_filter,
            options.seed,
        )
        store.properties["topics"] = asdict(config)
        store.commit()
    return store


def update_topic_model(spark: SparkSession, folder: str) -> Store:
    """Re-estimate the model from all stored topic counts, for use on future documents.

    Inference is not rerun on existing documents, so counts and query results are unchanged. Words
    and topics with no remaining counts, e.g. after a withdrawal, are dropped from the model.
    """
    store = Store(spark, folder)
    config = _get_assignment_config(store)
    with scratch_scope(spark):
        counts = exclude_withdrawn(store, store.read("topic_words"))
        model, topics = model_from_counts(_with_model_words(store, counts))
        store.properties["topics"] = asdict(replace(config, topics=topics))
        store.commit({"topic_model": model.toDF(*store.read("topic_model").columns)})
    return store


def model_drift(before: Store, after: Store) -> DataFrame:
    """Compute the drift of a corpus's model between two commits, per word and topic.

    The rows are `(word, topic, weight_before, weight, drift)`, with a weight of 0 where a model
    lacks the word or the topic. A topic's drifts sum to the Jensen-Shannon divergence of its two
    versions, in bits: 0 if they are identical, and 1 if they share no word. High drift means that
    a topic no longer matches its stored counts and the model should be retrained.
    """
    models = _weights_by_topic(before, "old").join(
        _weights_by_topic(after, "new"), "word", "full"
    )
    topics = typed_literal(
        sorted({*stored_topics(before), *stored_topics(after)}), "array<int>"
    )
    old, new = (
        F.coalesce(F.col(version)[F.col("topic")], F.lit(0.0))
        for version in ("old", "new")
    )
    kl_terms = [
        F.when(weight > 0, weight * F.log2(2 * weight / (old + new))).otherwise(0)
        for weight in (old, new)
    ]
    columns = (
        old.alias("weight_before"),
        new.alias("weight"),
        (sum(kl_terms) / 2).alias("drift"),
    )
    return models.withColumn("topic", F.explode(topics)).select(
        "word", "topic", *columns
    )


def stored_topics(store: Store) -> list[int]:
    """Return the topic ids of the corpus's model."""
    return _get_assignment_config(store).topics


def extend_topics(
    store: Store, unigrams: DataFrame, recounted: DataFrame | None = None
) -> None:
    """Stage topic counts for newly stored `unigrams`, if the corpus has a model.

    They are added to a document's existing topic counts, except for `recounted` documents, whose
    existing counts are deleted. Out-of-vocabulary words get no topic counts.
    """
    if "topics" not in store.properties:
        return
    if recounted is not None:
        recounted_ids = materialize(recounted.select("doc_id"), "recounted")
        # Check the small `topics` table first to avoid an unnecessary scan of `topic_words`.
        if placement.slices_holding(store, "topics", Lookup.of(recounted_ids)):
            stage_removal(
                store,
                placement.include_table_copies(store, _COUNT_TABLES),
                recounted_ids,
            )

    config = _get_assignment_config(store)
    model = store.read("topic_model").toDF("word", "weights")
    if config.documents != _TopicAssignmentConfig.documents:
        selected_docs = Lookup(
            read_current_catalog(store).filter(config.documents).select("doc_id"), False
        )
        unigrams = selected_docs.narrowed_to(unigrams, "doc_id").join(
            unigrams, "doc_id", "left_semi"
        )
    counts = materialize(_with_model_words(store, unigrams), "new-counts")
    shares = materialize(
        estimate_shares(counts, model, "doc_id", config.refinements), "shares"
    )
    if config.seed is None:
        topic_counts = allocate_fractional_counts(counts, shares, model, "doc_id")
    else:
        options = TopicOptions(len(config.topics), config.seed)
        topic_counts = sample_topic_counts(counts, shares, model, "doc_id", options)
        topic_counts = _summed(store, materialize(topic_counts, "divided-counts"))
    topic_id = typed_literal(config.topics, "array<int>")[F.col("topic")]
    _stage_counts(store, topic_counts.withColumn("topic", topic_id))


def _get_assignment_config(store: Store) -> _TopicAssignmentConfig:
    if "topics" not in store.properties:
        raise StoreError(f"{store.root} has no topic model")
    return _TopicAssignmentConfig(**store.properties["topics"])


def _weights_by_topic(store: Store, output_col: str) -> DataFrame:
    """Return each of the model's words as text, with a topic-to-weight map in `output_col`."""
    model = store.read("topic_model")
    if "word_id" in model.columns:
        model = model.join(
            store.read("vocabulary").select("word_id", "word"), "word_id"
        )
    topics = typed_literal(stored_topics(store), "array<int>")
    return model.select("word", F.map_from_arrays(topics, "weights").alias(output_col))


def _spellings(store: Store) -> DataFrame:
    return store.read("vocabulary").select("word_id", F.lower("word").alias("word"))


def _with_model_words(store: Store, counts: DataFrame) -> DataFrame:
    """Add a `word` column with the model's join key for each `word_id`."""
    if "word_id" in store.read("topic_model", []).columns:
        return counts.withColumn("word", F.col("word_id"))
    return join_lookup(counts, _spellings(store), "word_id")


def _summed(store: Store, topic_words: DataFrame) -> DataFrame:
    """Aggregate and sort topic counts in one shuffle. Materialize the input, as it is read twice."""
    return placement.aggregate_and_apply_layouts(store, {"topic_words": topic_words})[
        "topic_words"
    ].rows


def _stage_counts(store: Store, topic_words: DataFrame) -> DataFrame:
    """Stage topic counts. Rows must be unique and sorted by word within each partition."""
    counts = topic_words.select("doc_id", "word_id", "topic", "freq")
    presorted = placement.wrap_presorted(counts.filter("freq > 0"))
    staged = store.stage(append={"topic_words": presorted})
    topic_totals = sum_frequencies(staged["topic_words"], "doc_id", "topic")
    store.stage(append={"topics": topic_totals, **placement.copies(store, staged)})
    return staged["topic_words"]
