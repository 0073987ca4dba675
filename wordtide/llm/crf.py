"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) for span tagging.

The score of a tag sequence is the sum of each token's feature weights for its tag, plus a
transition weight for each pair of adjacent tags. Features are row indices into `weights`, and
every token has the same number of features.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wordtide.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_CHAIN_LENGTH = 64
_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True, eq=False)
class Crf:
    """A CRF with parameters `weights[feature, tag]` and `transitions[tag, next_tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, n_features: int, epochs: int = 4
    ) -> Crf:
        """Split tagged tokens into fixed-length chains and maximise the likelihood with AdaGrad."""
        n_chains = len(tags) // _CHAIN_LENGTH
        is_used = sum(np.bincount(ids, minlength=n_features) for ids in features) > 0
        dense_ids = (np.cumsum(is_used) - 1).astype(np.int32)
        n_used = int(is_used.sum())
        model = cls(np.zeros((n_used, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
        parameters = model.weights, model.transitions
        accumulators = [np.ones_like(parameter) for parameter in parameters]

        rng = np.random.default_rng(0)
        chains = np.concatenate([rng.permutation(n_chains) for _ in range(epochs)])
        for start in range(0, len(chains), _CHAINS_PER_STEP):
            batch = chains[start : start + _CHAINS_PER_STEP]
            tokens = batch * _CHAIN_LENGTH + np.arange(_CHAIN_LENGTH)[:, None]
            gradients = model.gradients(dense_ids[features[:, tokens]], tags[tokens])
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient -= _WEIGHT_DECAY * parameter
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        weights = np.zeros((n_features, len(TAGS)), np.float32)
        weights[is_used] = model.weights
        return cls(weights, model.transitions)

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag from one array of ids per feature type."""
        return sum(self.weights.take(ids, axis=0) for ids in features)

    def gradients(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for `tags[position, chain]` using forward-backward."""
        emissions = self.emissions(features)
        exp_emit = np.exp(emissions - emissions.max(-1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = _normalize(exp_emit)
        backward = np.ones_like(exp_emit)
        for t in range(1, len(exp_emit)):
            forward[t] = _normalize(forward[t - 1] @ exp_trans * exp_emit[t])
            backward[-t - 1] = _normalize(backward[-t] * exp_emit[-t] @ exp_trans.T)
        weighted_backward = (exp_emit * backward)[1:]
        weighted_backward /= (forward[:-1] @ exp_trans * weighted_backward).sum(
            -1, keepdims=True
        )

        observed = np.eye(len(TAGS))[tags]
        residuals = (observed - _normalize(forward * backward)).reshape(-1, len(TAGS))
        weight_gradients = [
            np.bincount(
                features.ravel(), np.tile(column, len(features)), len(self.weights)
            )
            for column in residuals.T
        ]
        sum_axes = ([0, 1], [0, 1])
        expected_transitions = exp_trans * np.tensordot(
            forward[:-1], weighted_backward, sum_axes
        )
        observed_transitions = np.tensordot(observed[:-1], observed[1:], sum_axes)
        return (
            np.column_stack(weight_gradients),
            observed_transitions - expected_transitions,
        )

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each chain's best tag sequence, assuming an `OUTSIDE` token before and after it.

        Tokens that are provably `OUTSIDE` split the chains into independent segments. Each Viterbi
        step is then vectorised across all segments.
        """
        starts, ends = find_true_runs(self._may_be_in_a_span(emissions), offsets)
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        n_active = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()

        backpointers = np.zeros(emissions.shape, np.int8)
        scores = np.full((len(starts), len(TAGS)), -np.inf)
        scores[:, OUTSIDE] = 0
        for step, n in enumerate(n_active):
            candidate_scores = scores[:n, :, None] + self.transitions
            backpointers[starts[:n] + step] = candidate_scores.argmax(1)
            scores[:n] = candidate_scores.max(1) + emissions[starts[:n] + step]

        tags = np.full(len(emissions), OUTSIDE, np.int8)
        current_tags = (scores + self.transitions[:, OUTSIDE]).argmax(1)
        for step, n in reversed(list(enumerate(n_active))):
            tags[starts[:n] + step] = current_tags[:n]
            current_tags[:n] = backpointers[starts[:n] + step, current_tags[:n]]
        return tags

    def confidences(
        self,
        emissions: np.ndarray,
        tags: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the probability of each span's tags versus tagging the whole span `OUTSIDE`."""
        relative_trans = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        tokens = concat_ranges(starts, ends - starts)
        span_offsets = lengths_to_offsets(ends - starts)[:-1]
        span_tags = tags[tokens]
        prev_tags = tags[tokens - 1]
        prev_tags[span_offsets] = OUTSIDE
        gains = (
            emissions[tokens, span_tags]
            - emissions[tokens, OUTSIDE]
            + relative_trans[prev_tags, span_tags]
        )
        log_odds = (
            np.add.reduceat(gains, span_offsets)
            + relative_trans[tags[ends - 1], OUTSIDE]
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def _may_be_in_a_span(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens in any segment whose score upper bound could beat an all-`OUTSIDE` tagging."""
        relative_trans = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        begin, inside = (
            emissions[:, tag] + relative_trans[:, tag].max() for tag in (BEGIN, INSIDE)
        )
        cum_gain = np.append(
            0, np.cumsum(np.maximum(begin, inside) - emissions[:, OUTSIDE])
        )
        max_gain = np.maximum.accumulate(cum_gain[:0:-1])[::-1] - np.minimum.accumulate(
            cum_gain[:-1]
        )
        return max_gain + relative_trans[BEGIN:, OUTSIDE].max() > -1e-3


def tagged_spans(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end token index of each span."""
    return find_true_runs(
        tags != OUTSIDE, np.append(offsets, np.flatnonzero(tags == BEGIN))
    )


def _normalize(potentials: np.ndarray) -> np.ndarray:
    return potentials / potentials.sum(-1, keepdims=True)
