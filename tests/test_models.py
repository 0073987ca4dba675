"""Test sketches against exact counts, and trained models on synthetic data with known topics."""

import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_rows,
    executed_nodes,
    create_df,
    collect_sorted_rows,
    settings,
)
from wordtide import Corpus, answer, count, learn_topics
from wordtide.models import topic_shares
from wordtide.models import topics as training
from wordtide.models.labels import NaiveBayes, fill_missing_labels, word_weights
from wordtide.models.topics import TopicOptions, fit_topics
from wordtide.operators import sketches
from wordtide.operators.lookup import BROADCAST_LIMIT
from wordtide.operators.ngrams import sum_frequencies
from wordtide.session import materialize
from wordtide.store import Store

COUNT_SCHEMA = "filename string, word string, freq long"


def generate_topic_counts():
    """Generate counts where document `n` mixes topic `n % 3` with common words; one is huge."""
    rng = random.Random(5)
    rows = [("0", "theme0-0", 10**12), ("only rare words", "hapax", 3)]
    for doc_id in range(300):
        topic_words = [f"theme{doc_id % 3}-{rng.randrange(60)}" for _ in range(12)]
        common_words = [f"common{rng.randrange(5)}" for _ in range(12)]
        rows += [
            (str(doc_id), word, rng.randint(1, 3))
            for word in topic_words + common_words
        ]
    return rows


def test_frequent_rows_stay_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_EVERY", 1000)
    long_tailed_col = (
        F.floor(F.pow(F.lit(100_000), F.rand(1))).cast("string").alias("item")
    )
    items = spark.range(200_000, numPartitions=4).select(long_tailed_col)
    exact_counts = dict(items.groupBy("item").count().collect())
    estimates = sketches.frequent_rows(items, min_share=0.01).collect()
    assert {row.total for row in estimates} == {200_000}
    assert {item for item, n in exact_counts.items() if n >= 2000} <= {
        row.item for row in estimates
    }
    assert all(exact_counts[row.item] >= 1000 for row in estimates)
    assert all(0 < exact_counts[row.item] - row.approx_freq <= 500 for row in estimates)


def test_vocabulary_estimates_are_within_tolerance(spark):
    documents = create_df(
        spark, "filename string, year int", [("0", 1900), ("1", None), ("wordless", 1)]
    )
    words = spark.range(90_000).selectExpr(
        "string(id % 3) AS filename", "string(id DIV 2) AS word", "2L AS freq"
    )
    assert collect_sorted_rows(
        sketches.estimate_vocabulary(documents, words, "year")
    ) == [
        ("corpus", None, 120_000, pytest.approx(45_000, rel=0.03), 2),
        ("year", 1900, 60_000, pytest.approx(30_000, rel=0.03), 1),
        ("year", None, 60_000, pytest.approx(30_000, rel=0.03), 1),
    ]
    assert_rows(
        sketches.estimate_vocabulary(documents, words.limit(0), "year"),
        [("corpus", None, 0, 0, 0)],
    )


@pytest.mark.parametrize("cells_in_task", [10**6, 4], ids=["in tasks", "across tasks"])
def test_topic_shares_match_numpy_reference(spark, monkeypatch, cells_in_task):
    monkeypatch.setattr(topic_shares, "MAX_CELLS_IN_TASK", cells_in_task)
    topic_words = [
        ("a", 3, 5),
        ("a", 3, 1),
        ("b", 3, 1),
        ("b", 8, 2),
        ("c", 8, 4),
        ("d", 9, 0),
    ]
    counts = [
        ("x", "a", 2),
        ("x", "a", 1),
        ("x", "b", 1),
        ("x", "c", 4),
        ("y", "b", 7),
        ("y", "A", 9),
        ("w", "a", 1),
        ("w", "c", 1),
        ("z", "d", 1),
    ]
    weights = dict(
        zip("abc", (np.array([[6, 0], [1, 2], [0, 4]]) + 0.01) / [7.03, 6.03])
    )
    expected = []
    for filename in "xyw":
        known_terms = [
            (weights[word], freq)
            for row_filename, word, freq in counts
            if row_filename == filename and word in weights
        ]
        shares = np.array([0.5, 0.5])
        for _ in range(3):
            shares = sum(
                freq * shares * p / (shares @ p) for p, freq in known_terms
            ) / sum(f for _, f in known_terms)
        expected += [
            (filename, topic, float(share)) for topic, share in zip((3, 8), shares)
        ]

    model, topics = topic_shares.model_from_counts(
        create_df(spark, "word string, topic int, freq long", topic_words)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        shares = topic_shares.estimate_shares(
            create_df(spark, COUNT_SCHEMA, counts), model, iterations=3
        )
        assert_rows(topic_shares.explode_shares(shares, topics), expected)


def test_weights_are_not_sorted_and_partial_broadcast_gives_same_shares(spark):
    counts = materialize(
        create_df(spark, COUNT_SCHEMA, generate_topic_counts()[1:]), "test"
    )
    topic_counts = counts.withColumn("topic", F.pmod(F.hash("filename"), F.lit(3)))
    model, topics = topic_shares.model_from_counts(
        topic_counts.filter("word != 'hapax'")
    )
    shares = topic_shares.estimate_shares(counts, model)
    sort_nodes = [node for node in executed_nodes(shares) if node.nodeName() == "Sort"]
    assert sort_nodes and not any(
        "weights" in node.output().toString() for node in sort_nodes
    )
    with settings(spark, {BROADCAST_LIMIT: "10000"}):
        partial_broadcast_shares = topic_shares.explode_shares(
            topic_shares.estimate_shares(counts, model), topics
        )
    assert_rows(
        partial_broadcast_shares,
        collect_sorted_rows(topic_shares.explode_shares(shares, topics)),
    )


def test_fractional_counts_are_aggregated_and_sorted_by_word(spark):
    counts = create_df(
        spark,
        COUNT_SCHEMA,
        [("y", "b", 4), ("x", "b", 1), ("y", "a", 8), ("x", "b", 3)],
    )
    shares = create_df(
        spark, "filename string, shares array<double>", [(n, [0.5, 0.5]) for n in "xy"]
    )
    model = create_df(
        spark, "word string, weights array<double>", [(w, [0.25, 0.75]) for w in "ab"]
    )
    allocated = topic_shares.allocate_fractional_counts(
        counts, shares, model, "filename"
    )
    assert [
        (row.word, row.filename, row.topic, row.freq) for row in allocated.collect()
    ] == [
        (word, filename, topic, freq * weight)
        for word, filename, freq in [("a", "y", 8), ("b", "x", 4), ("b", "y", 4)]
        for topic, weight in enumerate([0.25, 0.75])
    ]


def test_fit_topics_recovers_true_topics_and_allocates_all_counts(spark, tmp_path):
    counts = create_df(spark, COUNT_SCHEMA, generate_topic_counts())
    store = fit_topics(counts, str(tmp_path), options=TopicOptions(n_topics=6, seed=1))
    contingency_table = defaultdict(Counter)
    for filename, _, shares, top_topic in store.read("shares").collect():
        assert sum(shares) == pytest.approx(1) and top_topic == shares.index(
            max(shares)
        )
        contingency_table[top_topic][
            int(filename) % 3 if filename.isdigit() else None
        ] += 1
    assert sum(doc_counts.total() for doc_counts in contingency_table.values()) == 301
    assert (
        sum(max(doc_counts.values()) for doc_counts in contingency_table.values()) > 270
    )

    assert_rows(
        sum_frequencies(store.read("topic_words"), "filename", "word"),
        collect_sorted_rows(sum_frequencies(counts, "filename", "word")),
    )
    assert_rows(
        sum_frequencies(store.read("topics"), "filename"),
        collect_sorted_rows(sum_frequencies(counts, "filename")),
    )
    assert topic_shares.estimate_shares(counts, store.read("model")).count() == 301

    corpus = Corpus(store.read("shares"), topic_words=store.read("topic_words"))
    by_topic = count(
        corpus, limits={"word": "hapax"}, groups="topic", measures="WordCount"
    )
    assert sum(row.word_count for row in by_topic.collect()) == 3


@pytest.mark.usefixtures("nothing_is_small")
def test_training_uses_every_document_and_word(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic_shares, "MAX_CELLS_IN_TASK", 48)
    # Each document has twelve words unique to it, so their topic can only be learned from it.
    counts = spark.range(5000 * 48).selectExpr(
        "string(id DIV 48) AS filename",
        """if(id % 48 < 12, concat('own', id DIV 48 % 2, '-', id),
            concat('theme', id DIV 48 % 2, '-', pmod(hash(id), 200))) AS word""",
        "1L AS freq",
    )
    store = fit_topics(counts, str(tmp_path), options=TopicOptions(n_topics=2))
    first_topic_dominates = F.col("weights")[0] > 5 * F.col("weights")[1]
    unique_words = store.read("model").filter("word LIKE 'own%'")
    prefix_stats = unique_words.groupBy(F.left("word", F.lit(4))).agg(
        F.count("*"), F.avg(first_topic_dominates.cast("int"))
    )
    assert sorted(row[1:] for row in prefix_stats.collect()) == [
        (30_000, pytest.approx(share, abs=0.01)) for share in (0, 1)
    ]
    assert_rows(
        store.read("shares").groupBy("top_topic").count(), [(0, 2500), (1, 2500)]
    )


def test_training_round_shuffles_only_rare_word_weights(spark, monkeypatch):
    counts = materialize(
        sum_frequencies(
            create_df(spark, COUNT_SCHEMA, generate_topic_counts()), "filename", "word"
        ),
        "test",
    )
    options = TopicOptions(n_topics=3, rounds=1)
    shuffle_record_counts = []

    def materialize_spy(df, label):
        if label == "topic-counts":
            exchanges = [
                node for node in executed_nodes(df) if node.nodeName() == "Exchange"
            ]
            payload_exchanges = [
                n
                for n in exchanges
                if re.search("weights|given|freq", n.output().toString())
            ]
            shuffle_record_counts.extend(
                n.metrics().apply("shuffleRecordsWritten").value()
                for n in payload_exchanges
            )
        return materialize(df, label)

    def fit_shares():
        _, shares = training.learn_model(counts, "filename", options)
        return topic_shares.explode_shares(shares, [0, 1, 2])

    expected = collect_sorted_rows(fit_shares())
    monkeypatch.setattr(training, "materialize", materialize_spy)
    with settings(spark, {BROADCAST_LIMIT: "15000"}):
        assert_rows(fit_shares(), expected)
    assert 0 < max(shuffle_record_counts) < 0.6 * counts.count()


@pytest.mark.parametrize("n_rows", [0, 1])
def test_insufficient_data_gives_uniform_shares(spark, tmp_path, n_rows):
    counts = create_df(spark, COUNT_SCHEMA, [("a", "word", 4)] * n_rows)
    store = fit_topics(
        counts, str(tmp_path), options=TopicOptions(n_topics=2, rounds=1)
    )
    assert_rows(store.read("shares"), [("a", 4, [0.5, 0.5], 0)] * n_rows)
    assert_rows(store.read("topics"), [("a", 0, 2), ("a", 1, 2)] * n_rows)


def labelled_documents(spark, label_fn):
    rows = [(doc_id, str(doc_id), label_fn(doc_id)) for doc_id in range(300)]
    rows += [(301, "only rare words", None), (302, "wordless", "ghost")]
    return create_df(spark, "line_no long, filename string, label string", rows)


def test_missing_labels_are_predicted_from_training_documents_only(spark, tmp_path):
    def get_label(doc_id):
        if doc_id == 5:
            return "only held out"
        return None if doc_id % 7 == 1 else f"theme {doc_id % 3}"

    counts = create_df(spark, COUNT_SCHEMA, generate_topic_counts())
    fill_missing_labels(
        labelled_documents(spark, get_label),
        counts,
        F.col("line_no") % 5 == 0,
        str(tmp_path),
        "theme",
    )
    store = Store(spark, str(tmp_path))
    model = NaiveBayes.load(store)
    assert model.labels == ["theme 0", "theme 1", "theme 2"]
    assert store.properties["test_accuracy"] == pytest.approx(50 / 51)
    assert_rows(
        model.predict(word_weights(counts)),
        collect_sorted_rows(store.read("predictions").select("filename", "predicted")),
    )

    imputed_labels = {
        record["filename"]: record["theme"]
        for record in map(
            json.loads, (r.line for r in store.read("supplement").collect())
        )
    }
    assert imputed_labels.pop("only rare words") in model.labels
    assert imputed_labels == {
        str(doc_id): f"theme {doc_id % 3}" for doc_id in range(1, 300, 7)
    }


def test_outlier_document_does_not_dominate_label_predictions(spark, tmp_path):
    rows = generate_topic_counts()
    outlier_rows = [("3", word, 10**12) for word in {word for _, word, _ in rows}]
    documents = labelled_documents(spark, lambda doc_id: f"theme {doc_id % 3}")
    counts = create_df(spark, COUNT_SCHEMA, rows + outlier_rows)
    held_out = F.col("line_no") % 5 == 0
    store = fill_missing_labels(documents, counts, held_out, str(tmp_path), "theme")
    assert store.properties["test_accuracy"] > 0.95


def test_predictions_are_null_without_training_documents(spark, tmp_path):
    documents = labelled_documents(spark, lambda _: None)
    counts = create_df(spark, COUNT_SCHEMA, [("1", "a", 1)])
    store = fill_missing_labels(documents, counts, F.lit(False), str(tmp_path), "theme")
    assert_rows(
        store.read("predictions").select("filename", "split", "predicted"),
        [("1", "unlabelled", None)],
    )
