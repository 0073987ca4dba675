"""Tests for topic inference on counts added to a stored corpus that already has a topic model."""

from collections import Counter

import numpy as np
import pytest

from tests import small_library
from tests.small_library import DOCUMENTS
from tests.support import assert_rows, create_df, collect_sorted_rows
from wordtide import add_topics, append_documents, cli, count, learn_topics
from wordtide.models.topics import TopicOptions
from wordtide.operators.ngrams import sum_frequencies
from wordtide.plans.append import import_corpus
from wordtide.plans.topics import model_drift, update_topic_model
from wordtide.session import materialize
from wordtide.store import Store
from wordtide.streaming.ingest import ingest_texts

BATCH_SCHEMA = "line_no long, filename string, text string"
WORDS = {1: "sea", 2: "ship", 3: "war", 4: "unmodelled"}
TOPICS = [3, 8]
SUPPLIED_TOPIC_COUNTS = [
    (1, 1, 3, 6),
    (1, 2, 3, 2),
    (1, 2, 8, 1),
    (2, 3, 8, 5),
    (3, 2, 8, 1),
    (4, 1, 3, 1),
]


@pytest.fixture
def folder(spark, tmp_path):
    """Return the path of a four-document corpus with supplied topics; only doc 1 is completed."""
    registry = [
        (1, "done", True),
        (2, "redone", False),
        (3, "emptied", False),
        (4, "idle", False),
    ]
    import_corpus(
        str(tmp_path / "corpus"),
        create_df(spark, "doc_id long, filename string, completed boolean", registry),
        create_df(
            spark,
            "word_id long, word string, freq long",
            [(*w, 0) for w in WORDS.items()],
        ),
    )
    invalid_rows = [(99, 1, 5, 9), (1, 99, 5, 9), (1, 1, 5, 0)]
    counts = create_df(
        spark,
        "doc_id long, word_id long, topic int, freq long",
        SUPPLIED_TOPIC_COUNTS + invalid_rows,
    )
    return add_topics(str(tmp_path / "corpus"), counts).root


def reference_model(topic_words):
    counts = np.zeros((3, len(TOPICS)))
    for _, word_id, topic, freq in topic_words:
        counts[word_id - 1, TOPICS.index(topic)] += freq
    return (counts + 0.01) / (counts.sum(axis=0) + 0.03)


def reference_topic_allocation(doc_id, word_ids):
    weights, topic_probs, counts = (
        reference_model(SUPPLIED_TOPIC_COUNTS),
        np.full(2, 0.5),
        Counter(word_ids),
    )
    for _ in range(10):
        joint_probs = {
            word_id: topic_probs * weights[word_id - 1] for word_id in counts
        }
        allocations = {
            word_id: counts[word_id] * p / p.sum() for word_id, p in joint_probs.items()
        }
        topic_probs = sum(allocations.values()) / counts.total()
    return [
        (doc_id, w, t, float(n))
        for w in allocations
        for t, n in zip(TOPICS, allocations[w])
    ]


def test_drift_measures_divergence_of_models_with_different_words_and_topics(
    spark, folder, capsys
):
    old_store = Store(spark, folder)
    assert cli.main(["update-topics", folder]) == 0
    assert "|3|0.0|" in capsys.readouterr().out.replace(" ", "")

    new_counts = create_df(
        spark, "doc_id long, word_id long, topic int, freq long", [(1, 4, 3, 2)]
    )
    drift = model_drift(old_store, add_topics(folder, new_counts))
    old_weights = {
        (WORDS[index + 1], topic): weight
        for index, weights in enumerate(reference_model(SUPPLIED_TOPIC_COUNTS).tolist())
        for topic, weight in zip(TOPICS, weights)
    }
    removed = [(*key, weight, 0.0, weight / 2) for key, weight in old_weights.items()]
    assert_rows(
        drift,
        [*removed, ("unmodelled", 3, 0.0, 1.0, 0.5), ("unmodelled", 8, 0.0, 0.0, 0.0)],
    )
    assert_rows(drift.groupBy("topic").sum("drift"), [(3, 1.0), (8, 0.5)])


@pytest.mark.usefixtures("nothing_is_small")
def test_streamed_texts_and_feature_counts_update_topic_counts(spark, folder, tmp_path):
    create_df(spark, BATCH_SCHEMA, [(1, "idle", "war ship")]).write.parquet(
        str(tmp_path / "in")
    )
    texts = spark.readStream.schema(BATCH_SCHEMA).parquet(str(tmp_path / "in"))
    ingest_texts(texts, folder).awaitTermination()
    features = create_df(
        spark, "filename string, ngram string, freq long", [("done", "war", 2)]
    )
    store = append_documents(
        folder, create_df(spark, BATCH_SCHEMA, []), feature_counts=features
    )
    expected = [(*row[:3], float(row[3])) for row in SUPPLIED_TOPIC_COUNTS]
    expected += reference_topic_allocation(4, [3, 2]) + reference_topic_allocation(
        1, [3, 3]
    )
    assert_rows(store.read("topic_words"), expected)


def test_topics_are_inferred_for_appended_documents_matching_training_filter(
    spark, corpus_folder
):
    options = TopicOptions(n_topics=3, rounds=1)
    learn_topics(spark, corpus_folder, "year < 1900", "word != 'the'", options)
    update_topic_model(spark, corpus_folder)
    new_docs = [
        {
            **DOCUMENTS[0],
            "filename": str(year),
            "year": year,
            "texts": ["The Cat saw the cat"],
        }
        for year in (1880, 1900)
    ]
    records = small_library.create_records_df(spark, new_docs)
    texts = small_library.texts(spark, new_docs)
    store = append_documents(corpus_folder, records, texts)
    matching_doc_ids = store.read("catalog").filter("year < 1900").select("doc_id")
    model_word_ids = (
        store.read("vocabulary").filter("word_lower != 'the'").select("word_id")
    )
    counts = (
        store.read("unigrams")
        .join(model_word_ids, "word_id")
        .join(matching_doc_ids, "doc_id")
    )
    assert counts.filter(f"doc_id > {len(DOCUMENTS)}").count() == 3
    assert_rows(
        sum_frequencies(store.read("topic_words"), "doc_id", "word_id"),
        collect_sorted_rows(counts),
    )
    assert_rows(
        sum_frequencies(store.read("topics"), "doc_id"),
        collect_sorted_rows(sum_frequencies(counts, "doc_id")),
    )
