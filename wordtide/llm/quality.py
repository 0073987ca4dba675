"""An interpretable quality classifier: an additive model using only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.additive_model import AdditiveModel, BoostingConfig
from wordtide.llm.arrays import from_lists, to_lists
from wordtide.llm.rows import bounded_sample, texts_by_id
from wordtide.llm.tasks import map_text
from wordtide.llm.text_statistics import STATISTICS, text_statistics
from wordtide.operators.lookup import join_lookup
from wordtide.session import materialize

MIN_QUALITY_SCORE = 0.3


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Return whether a document is in the evaluation holdout, one of `n_folds` hash-based folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a classifier for `labels.quality` (0 or 1) on at most `max_examples` labelled documents.

    Features are computed on executors and collected only for the sample. Labels that are null,
    conflict or match no document are ignored. For a duplicate `doc_id`, the lexicographically
    greatest text is used. With no labels, every text scores 0.5.
    """
    texts = texts_by_id(docs)
    label = F.col("quality").cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.avg(label).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = materialize(
        bounded_sample(valid_labels, "doc_id", max_examples), "examples"
    )

    statistics = map_text(F.col("text"), _statistics_lists, "array<float>").alias(
        "statistics"
    )
    examples = join_lookup(texts, sampled_labels, "doc_id").select(
        "doc_id", "label", statistics
    )
    examples = examples.toArrow().sort_by("doc_id")
    features, _ = from_lists(examples["statistics"].combine_chunks())
    features = features.reshape(-1, len(STATISTICS))
    return AdditiveModel.fit(features, examples["label"].to_numpy(), boosting_config)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return map_text(text, score_batch, "double")


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. Only the text affects the score."""
    return docs.filter(quality_score(F.col("text"), model) >= min_score)


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return to_lists(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )
