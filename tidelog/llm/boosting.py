"""Gradient-boosted trees for two classes, small enough to be sent to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, BINS = 4, 32


@dataclass(frozen=True)
class Trees:
    """Complete trees of ``DEPTH`` levels: feature and limit per inner node, value per leaf."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[each, features[at]] > limits[at])
            total += leaves[at - (2**DEPTH - 1)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, rate: float = 0.2, ridge: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; splits are tried at quantiles of each feature."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    width = rows.shape[1]
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    flat = binned + np.arange(width) * BINS
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    odds = np.full(len(rows), np.log(share / (1 - share)))
    start, inner = float(odds[0]), 2**DEPTH - 1
    made = ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(rows), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own) >= 20:
                sums = [np.bincount(flat[own].ravel(), np.repeat(v[own], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for v in (slope, bend)]
                (left, left_bend), (all_, all_bend) = sums, (sums[0][:, -1:], sums[1][:, -1:])
                gain = left**2 / (left_bend + ridge) + (all_ - left) ** 2 / (all_bend - left_bend + ridge)
                gain = gain[:, :-1] - all_**2 / (all_bend + ridge)
                feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[feature, cut] > 1e-6:
                    features[node], limits[node] = feature, edges[cut, feature]
            at[own] = 2 * node + 1 + (rows[own, features[node]] > limits[node])
        leaf = at - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += leaves[leaf]
        for kept, part in zip(made, (features, limits, leaves), strict=True):
            kept.append(part)
    return Trees(start, *(np.array(part) for part in made))
