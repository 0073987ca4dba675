"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing is an array that maps each item to its bin, and each bin is a gene. Crossover takes some
of the fullest bins from one parent, plus the other parent's bins that share no items with them.
Any unassigned items are then reinserted using best fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_MAX_INJECTED_BINS = 8
_MAX_REMOVED_BINS = 6


class Island:
    """Evolves a population of packings for items with `lengths` between 1 and `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = lower_bound(lengths, capacity)

    def founders(self, count: int) -> list[np.ndarray]:
        """Create an initial population from best-fit decreasing and randomised variants of it.

        Including plain best-fit decreasing ensures the result is never worse than that baseline.
        """
        unassigned = np.full(len(self._lengths), -1)
        return [self._complete(unassigned, disorder=0.1 * i) for i in range(count)]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve for up to `generations` and return the `size` fittest packings, best first.

        Stops early if the best packing reaches the lower bound on the number of bins.
        """
        population = self.fittest(packings, size)
        for _ in range(generations):
            if population[0].max() + 1 == self._fewest_bins:
                break
            # Tournament selection: the population is sorted, so the lower index is fitter.
            parents = self._random.integers(len(population), size=(size, 3))
            children = [
                self.cross(population[min(a, b)], population[c]) for a, b, c in parents
            ]
            population = self.fittest(population + children, size)
        return population

    def fittest(self, packings: list[np.ndarray], size: int) -> list[np.ndarray]:
        """Return the top `size` distinct packings by fewest bins, then highest sum of squared loads.

        Uneven loads are preferred because they are closer to eliminating a bin.
        """

        def fitness_key(packing: np.ndarray) -> tuple[int, int, bytes]:
            loads = self._loads(packing)
            return len(loads), -int(loads @ loads), packing.tobytes()

        distinct = {packing.tobytes(): packing for packing in packings}
        return sorted(distinct.values(), key=fitness_key)[:size]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over two packings, mutating the child by repacking a few underfilled bins."""
        slack = self._capacity - self._loads(receiver)
        donor_slack = self._capacity - self._loads(donor)
        # Prefer well-filled donor bins whose items are in underfilled bins of the receiver.
        current_slack = np.bincount(donor, slack[receiver])
        is_injected = self._draw(
            (1 + current_slack) / (1 + donor_slack) ** 2, _MAX_INJECTED_BINS
        )
        is_moved = is_injected[donor]

        is_removed = self._draw(slack + 1e-3, _MAX_REMOVED_BINS)
        is_removed[receiver[is_moved]] = True
        child = np.where(is_removed[receiver], -1, receiver)
        child[is_moved] = len(slack) + donor[is_moved]
        return self._complete(child, disorder=self._random.choice([0.0, 0.2]))

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample up to `max_bins` bins in proportion to their weights and return a boolean mask."""
        cum_weights = np.cumsum(weights)
        samples = (
            self._random.random(self._random.integers(1, max_bins + 1))
            * cum_weights[-1]
        )
        is_sampled = np.zeros(len(weights), bool)
        is_sampled[np.searchsorted(cum_weights, samples)] = True
        return is_sampled

    def _complete(self, partial_packing: np.ndarray, disorder: float) -> np.ndarray:
        """Renumber bins consecutively and best-fit unassigned items (-1), roughly longest first."""
        loads = self._loads(partial_packing + 1)[1:]
        packing = np.append(np.cumsum(loads > 0) - 1, -1)[partial_packing].astype(
            np.int32
        )
        unassigned = np.flatnonzero(partial_packing < 0)
        priority = self._lengths[unassigned] * self._random.lognormal(
            0, disorder, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        slack = self._capacity - loads[loads > 0]
        packing[unassigned] = best_fit(
            self._lengths[unassigned].tolist(), slack, self._capacity
        )
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths).astype(np.int64)


def best_fit(lengths: list[int], bin_slack: np.ndarray, capacity: int) -> list[int]:
    """Assign each item in order to the tightest bin that fits it, opening a new bin if needed."""
    bins_by_slack = defaultdict(list)
    usable_bins = np.flatnonzero(bin_slack >= min(lengths, default=capacity))
    for bin_id, slack in zip(usable_bins.tolist(), bin_slack[usable_bins].tolist()):
        bins_by_slack[slack].append(bin_id)
    # Bit r is set while at least one bin has a remaining capacity of exactly r.
    slack_mask = sum(1 << slack for slack in bins_by_slack)
    n_bins, assignments = len(bin_slack), []
    for length in lengths:
        if fit_mask := slack_mask >> length:
            slack = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_slack[slack].pop()
            if not bins_by_slack[slack]:
                slack_mask ^= 1 << slack
        else:
            slack, bin_id, n_bins = capacity, n_bins, n_bins + 1
        bins_by_slack[slack - length].append(bin_id)
        slack_mask |= 1 << (slack - length)
        assignments.append(bin_id)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Martello and Toth 1990).

    Items over half the capacity each need their own bin. For any length threshold, the other items
    at or above it need extra bins for whatever exceeds the total size of the gaps at or above it.
    """
    is_large = 2 * lengths > capacity
    gaps = capacity - lengths[is_large]
    small = lengths[~is_large]
    excess = np.bincount(small, small, capacity) - np.bincount(gaps, gaps, capacity)
    overflow = max(0, int(np.cumsum(excess[::-1]).max()))
    return int(is_large.sum()) + -(-overflow // capacity)
