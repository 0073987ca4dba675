"""Tests for the additive model on known functions and the classifier on held-out documents."""

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_docs,
    words,
)
from tests.support import create_df
from wordtide.llm.additive_model import AdditiveModel, BoostingConfig
from wordtide.llm.quality import fit_quality_model, filter_by_quality, quality_score
from wordtide.llm.text_statistics import STATISTICS, text_statistics

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(seed, 80)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * 80)][
        seed % 3
    ]


TEXTS = [
    generate_corrupted_text(n) if n % 4 == 0 else generate_text(n, 20 + n)
    for n in range(300)
]


def test_histogram_boosting_matches_exhaustive_tree_search():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 2))
    labels = (features[:, 0] + features.prod(axis=1) + rng.normal(size=300) > 0).astype(
        float
    )
    config = BoostingConfig(
        bins=6, pair_bins=4, n_pairs=1, rounds=3, pair_rounds=2, learning_rate=0.5
    )
    model = AdditiveModel.fit(features, labels, config)

    def enumerate_trees(term):
        """Return the per-row leaf indices of every possible tree for the term."""
        axes = zip(term.features, term.edges)
        masks = [
            [features[:, feature] > edge for edge in (*edges, np.inf)]
            for feature, edges in axes
        ]
        split_pairs = (
            product(*masks)
            if len(masks) > 1
            else combinations_with_replacement(masks[0], 2)
        )
        return [2 * first + second for first, second in split_pairs]

    def compute_newton_steps(leaves, probability):
        gradient = np.bincount(leaves, labels - probability)
        return (gradient / (np.bincount(leaves, probability * (1 - probability)) + 2))[
            leaves
        ]

    log_odds = np.full(300, model.intercept)
    for term in [*model.terms[:2] * 3, *model.terms[2:] * 2]:
        probability = 1 / (1 + np.exp(-log_odds))
        steps = [
            compute_newton_steps(leaves, probability)
            for leaves in enumerate_trees(term)
        ]
        log_odds += 0.5 * max(steps, key=lambda step: step @ (labels - probability))
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:4000], labels[:4000], BoostingConfig(n_pairs=n_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert (
        accuracy > 0.95
        and fit_and_evaluate(0)[1] < 0.6
        and model.terms[-1].features == (1, 3)
    )
    restored = AdditiveModel.from_json(model.to_json())
    assert np.array_equal(
        restored.probabilities(features), model.probabilities(features)
    )


def test_model_fits_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.uniform(-3, 3, 20_000), np.ones(20_000)])
    true_probs = 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    model = AdditiveModel.fit(
        features, rng.random(20_000) < true_probs, BoostingConfig(rounds=100)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_text_statistics_match_hand_computed_values():
    rows = text_statistics(pa.array(["Ab ab ab 12.\n##\n##", None, ""]))
    actual = dict(zip(STATISTICS, rows[0].tolist()))
    expected = {
        "upper_case": 1 / 18,
        "symbols": 4 / 18,
        "n_words": 6,
        "words_without_letters": 3 / 6,
        "distinct_words": 4 / 6,
        "commonest_word": 2 / 6,
        "stutters": 2 / 6,
        "repeated_trigrams": 0,
        "finished_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[1:].any() and not text_statistics(pa.array([""])).any()


def test_quality_filter_generalizes_to_held_out_documents(spark):
    train_labels = [(n, int(n % 4 > 0)) for n in range(200)]
    invalid_labels = [(201, None), (202, 0), (202, 1), (None, 0), (9999, 0)]
    docs = make_dirty_docs(documents(spark, TEXTS), "score", "label", "statistics")
    model = fit_quality_model(
        docs,
        create_df(spark, LABEL_SCHEMA, train_labels + train_labels + invalid_labels),
        150,
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    held_out_ids = sorted(
        row.doc_id for row in filtered_df.filter("doc_id >= 200").collect()
    )
    assert held_out_ids == sorted(2 * [n for n in range(200, 300) if n % 4])

    clean_prefix = generate_text(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_prefix,
        clean_prefix + generate_corrupted_text(3) * 3000,
    ]
    scored_df = documents(spark, texts).select(
        "text", quality_score(F.col("text"), model)
    )
    scores = dict(scored_df.collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert scores[texts[-1]] < 0.3 < scores[clean_prefix]


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    scored_df = documents(spark, ["a", None]).select(
        quality_score(F.col("text"), model)
    )
    assert [score for (score,) in scored_df.collect()] == [0.5, 0.5]
    assert filter_by_quality(documents(spark, []), model).collect() == []
