"""Predict a missing catalog field from word counts using naive Bayes.

Training is a single aggregation and prediction a single join, so the vocabulary needs no size
limit and the model is stored as a regular table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.constants import typed_literal
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ngrams import sum_frequencies
from wordtide.session import materialize
from wordtide.store import Store

log = logging.getLogger(__name__)

MAX_LABELS = 1000

# Feature selection: keep a word if its G-test statistic across labels exceeds this multiple of the
# value expected by chance. Otherwise, noise from the many rare words masks the few informative ones.
MIN_EVIDENCE = 3.0

# Strength of the smoothing prior that a word is equally frequent under all labels.
SHRINKAGE = 3.0

# Cap on a training document's total weight, as a multiple of the average. Without it, a long serial
# would make every word in it look typical of its label.
MAX_INFLUENCE = 2.0


@dataclass(frozen=True)
class NaiveBayes:
    """A trained naive Bayes classifier.

    `words` holds each informative `word` and its `log_odds`: for each label, the log ratio of the
    word's frequency under that label to its overall frequency.
    """

    labels: Sequence[str]
    log_priors: Sequence[float]
    words: DataFrame

    @classmethod
    def train(cls, weights: DataFrame, labelled_docs: DataFrame) -> NaiveBayes:
        """Train a model on `word_weights` output and `(filename, label, length)` rows.

        A document's `length` is the sum of its weights.
        """
        label_counts = (
            labelled_docs.groupBy("label")
            .count()
            .orderBy("label")
            .limit(MAX_LABELS + 1)
            .collect()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(
                f"a field with over {MAX_LABELS} values is no set of classes"
            )
        labels = [label for label, _ in label_counts]
        max_length = labelled_docs.agg(F.avg("length") * MAX_INFLUENCE).scalar()
        scale = F.least(F.lit(1.0), max_length / F.col("length")).alias("scale")
        examples = join_lookup(
            weights, labelled_docs.select("filename", "label", scale), "filename"
        )
        examples = examples.withColumn("weight", F.col("weight") * F.col("scale"))
        return cls(
            labels,
            [math.log(count) for _, count in label_counts],
            _select_informative_words(examples, labels),
        )

    @classmethod
    def load(cls, store: Store) -> NaiveBayes:
        """Load a model saved to the store by `stage`."""
        return cls(
            store.properties["labels"],
            store.properties["log_priors"],
            store.read("model"),
        )

    def stage(self, store: Store) -> None:
        """Stage the model for the store's next commit."""
        store.stage({"model": self.words})
        store.properties |= {
            "labels": list(self.labels),
            "log_priors": list(self.log_priors),
        }

    def predict(self, weights: DataFrame) -> DataFrame:
        """Return `(filename, predicted)` for each document, ignoring out-of-vocabulary words."""
        scores = [
            F.coalesce(F.sum(F.col("weight") * F.col("log_odds")[index]), F.lit(0.0))
            + log_prior
            for index, log_prior in enumerate(self.log_priors)
        ]
        scored = (
            join_lookup(weights, self.words, "word", "left")
            .groupBy("filename")
            .agg(F.array(*scores).cast("array<double>").alias("scores"))
        )
        best_index = F.array_position("scores", F.array_max("scores")).cast("int") - 1
        labels = typed_literal(self.labels, "array<string>")
        return scored.select("filename", F.get(labels, best_index).alias("predicted"))


def word_weights(counts: DataFrame) -> DataFrame:
    """Return `(filename, word, weight)`, log-scaling the counts so no single word dominates."""
    totals = sum_frequencies(counts, "filename", "word")
    return totals.select("filename", "word", F.log1p("freq").alias("weight"))


def fill_missing_labels(
    documents: DataFrame, counts: DataFrame, held_out: Column, folder: str, field: str
) -> Store:
    """Train a classifier on `(filename, word, freq)` counts and predict each document's `label`.

    Labelled documents matching `held_out` are used only to measure `test_accuracy`, which is
    logged and saved in the store's properties. The store also contains the model, `predictions`
    for all documents with words, and a `supplement` of JSON lines for `add_json_metadata` that
    sets `field` to the predicted label for unlabelled documents.
    """
    store = Store(documents.sparkSession, folder)
    weights = materialize(word_weights(counts), "word-weights")
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )
    lengths = weights.groupBy("filename").agg(F.sum("weight").alias("length"))
    doc_splits = documents.select("line_no", "filename", split.alias("split"), "label")
    examples = materialize(doc_splits.join(lengths, "filename"), "cases")

    NaiveBayes.train(weights, examples.filter(F.col("split") == "train")).stage(store)
    predicted = examples.join(NaiveBayes.load(store).predict(weights), "filename")
    predictions = store.stage({"predictions": predicted})["predictions"]

    is_correct = F.equal_null("label", "predicted").cast("int")
    (accuracy,) = (
        predictions.filter(F.col("split") == "test").agg(F.avg(is_correct)).first()
    )
    log.info("accuracy of %s on held-out documents: %s", field, accuracy)
    store.properties["test_accuracy"] = accuracy
    json_line = F.to_json(F.struct("filename", F.col("predicted").alias(field))).alias(
        "line"
    )
    store.commit(
        {
            "supplement": predictions.filter(F.isnull("label")).select(
                "line_no", json_line
            )
        }
    )
    return store


def _select_informative_words(examples: DataFrame, labels: Sequence[str]) -> DataFrame:
    def to_double_array(values: Iterable[Column]) -> Column:
        return F.array(*values).cast("array<double>")

    def zip_observed_expected(func: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with("observed", "expected", func)

    label_weights = [
        F.when(F.col("label") == label, F.col("weight")).otherwise(0)
        for label in labels
    ]
    word_stats = examples.groupBy("word").agg(
        to_double_array(map(F.sum, label_weights)).alias("observed"),
        F.sum("weight").alias("overall"),
    )
    label_shares = to_double_array(
        F.sum(F.get("observed", i)) / F.sum("overall") for i in range(len(labels))
    )
    word_stats = word_stats.withColumn(
        "shares", word_stats.agg(label_shares).scalar()
    ).withColumn(
        "expected", F.transform("shares", lambda share: share * F.col("overall"))
    )
    g_terms = zip_observed_expected(
        lambda obs, exp: F.when(obs > 0, 2 * obs * F.ln(obs / exp)).otherwise(0)
    )
    g_statistic = F.aggregate(g_terms, F.lit(0.0), lambda acc, x: acc + x)
    log_odds = zip_observed_expected(
        lambda obs, exp: F.ln((obs + SHRINKAGE) / (exp + SHRINKAGE))
    )
    informative_words = word_stats.filter(
        g_statistic > MIN_EVIDENCE * (len(labels) - 1)
    )
    return informative_words.select("word", log_odds.alias("log_odds"))
