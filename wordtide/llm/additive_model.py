"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are a sum of table lookups: one per binned feature and one per selected feature pair.
The tables are trained by cyclic boosting, which fits a shallow tree to each term in turn using only
that term's features. Trees are built from histograms and accumulated directly into the term's
table, so each table represents the term's total effect.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Maps per-cell gradient and Hessian sums to the fitted tree's gain and per-cell values.
TreeFitter = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

# L2 regularisation: shrinks the values of leaves with little supporting data.
_LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 64
    pair_bins: int = 16
    n_pairs: int = 8
    rounds: int = 30
    pair_rounds: int = 15
    learning_rate: float = 0.08


@dataclass(frozen=True, eq=False)
class Term:
    """A log-odds lookup table with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(splits) + 1 for splits in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True, eq=False)
class AdditiveModel:
    """A binary classifier whose log-odds are `intercept` plus one lookup per term."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit main effects first, then the pairwise interactions that best explain the residuals.

        If either class is missing, the model predicts the smoothed positive rate for every row.
        """
        n_positive = labels.sum()
        intercept = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
        if n_positive in (0, len(labels)):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)

        def boost(terms: list[Term], fit_tree: TreeFitter, rounds: int) -> None:
            term_cells = [(term, term.cells(values)) for term in terms]
            for term, cells in term_cells * rounds:
                _, step = fit_tree(
                    *_histograms(
                        cells,
                        term.table.shape,
                        *_compute_gradients_and_hessians(log_odds, labels),
                    )
                )
                term.table[...] += config.learning_rate * step
                log_odds[...] += config.learning_rate * step.take(cells)

        edges = [_quantile_edges(column, config.bins) for column in values.T]
        main_effects = [
            Term.blank((f,), edges) for f, splits in enumerate(edges) if len(splits)
        ]
        boost(main_effects, _fit_main_effect_tree, config.rounds)
        interactions = _select_top_interactions(
            values, _compute_gradients_and_hessians(log_odds, labels), config
        )
        boost(interactions, _fit_interaction_tree, config.pair_rounds)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        """Serialise the model to a JSON string that `from_json` can load."""
        terms = [[term.features, term.edges, term.table] for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        """Load a model serialised by `to_json`."""
        payload = json.loads(text)
        terms = (
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in payload["terms"]
        )
        return cls(payload["intercept"], tuple(terms))


def _quantile_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two observed values."""
    distinct = np.unique(column).astype(np.float64)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    lower = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (
        (distinct[lower] + distinct[lower + 1]) / 2
        if len(distinct) > 1
        else distinct[:0]
    )


def _select_top_interactions(
    values: np.ndarray, derivatives: tuple, config: BoostingConfig
) -> list[Term]:
    edges = [_quantile_edges(column, config.pair_bins) for column in values.T]
    bins = {
        f: np.searchsorted(splits, values[:, f])
        for f, splits in enumerate(edges)
        if len(splits)
    }

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index([bins[f] for f in term.features], term.table.shape)
        return _fit_interaction_tree(
            *_histograms(cells, term.table.shape, *derivatives)
        )[0]

    candidates = [Term.blank(pair, edges) for pair in combinations(bins, 2)]
    return sorted(candidates, key=compute_gain, reverse=True)[: config.n_pairs]


def _fit_main_effect_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with two splits on a single feature."""
    low, high = np.triu_indices(len(gradient))

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        cumsum = np.cumsum(histogram)
        return np.stack(
            [cumsum[low], cumsum[high] - cumsum[low], cumsum[-1] - cumsum[high]]
        )

    best, gain, leaf_values = _select_best_tree(
        sum_by_leaf(gradient), sum_by_leaf(hessian)
    )
    return (
        gain,
        leaf_values[np.searchsorted([low[best], high[best]], np.arange(len(gradient)))],
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        bottom_right = top_left[-1, -1] - top - left + top_left
        return np.stack(
            [top_left, top - top_left, left - top_left, bottom_right]
        ).reshape(4, -1)

    best, gain, leaf_values = _select_best_tree(
        sum_by_leaf(gradient), sum_by_leaf(hessian)
    )
    split_row, split_column = np.unravel_index(best, gradient.shape)
    row, column = np.indices(gradient.shape)
    return gain, leaf_values[2 * (row > split_row) + (column > split_column)]


def _select_best_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, float, np.ndarray]:
    """Return the best tree's index, gain and Newton steps, given sums indexed `[leaf, tree]`."""
    steps = gradients / (hessians + _LEAF_PENALTY)
    gains = (steps * gradients).sum(0)
    best = int(gains.argmax())
    return best, float(gains[best]), steps[:, best]


def _histograms(
    cells: np.ndarray, shape: tuple, *weights: np.ndarray
) -> list[np.ndarray]:
    return [
        np.bincount(cells, weight, np.prod(shape)).reshape(shape) for weight in weights
    ]


def _compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each row's log-likelihood."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
