"""A generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so have a few pairs of
features. Cyclic boosting fits them: in every round each table in turn gets a
small step of a shallow tree on what the others leave unexplained. A score is
the sum of one entry of each table, so every part of it can be read off.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
ROUNDS = 120
PAIR_ROUNDS = 60
PAIRS = 6
STEP = 0.15
LEAF_WEIGHT = 1.0  # added to a leaf's weight, so that small leaves stay near zero


class AdditiveModel(NamedTuple):
    """``cuts[f]`` bound the bins of feature f; bin 0 takes missing values."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """A row of bin numbers for each feature."""
        return np.stack([np.where(np.isnan(x), 0, np.searchsorted(cut, x, "right") + 1) for x, cut in zip(features.T, self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        at = self.bins(features)
        total = np.full(len(features), self.base)
        for f, table in enumerate(self.tables):
            total += table[at[f]]
        for (f, g), table in zip(self.pairs, self.pair_tables):
            total += table[at[f], at[g]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient, weight):
    return gradient / (weight + LEAF_WEIGHT)


def _gain(gradient, weight):
    return gradient * gradient / (weight + LEAF_WEIGHT)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Best regression tree of the given depth on one feature's histogram."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if depth and len(left_g):
        gains = _gain(left_g, left_w) + _gain(gradient.sum() - left_g, weight.sum() - left_w)
        cut = int(np.argmax(gains))
        if gains[cut] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            parts = (slice(None, cut + 1), slice(cut + 1, None))
            return np.concatenate([_tree(gradient[part], weight[part], depth - 1) for part in parts])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a two-feature histogram into four leaves: its gain and its values."""
    sums = []
    for x in (gradient, weight):
        corner = np.cumsum(np.cumsum(x, 0), 1)
        low, high = corner[:-1, -1:], corner[-1:, :-1]
        a = corner[:-1, :-1]
        sums.append((a, low - a, high - a, corner[-1, -1] - low - high + a))
    gains = sum(_gain(g, w) for g, w in zip(*sums))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    leaves = [_leaf(g[i, j], w[i, j]) for g, w in zip(*sums)]
    values = np.empty(gradient.shape)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves
    return float(gains[i, j]), values


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to 0/1 labels. Without both classes it scores their share, or 0.5 for no rows."""
    n, width = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    cuts = []
    for x in features.T:
        known = x[~np.isnan(x)]
        cuts.append(np.unique(np.quantile(known, np.linspace(0, 1, BINS + 1)[1:-1])) if len(known) else np.zeros(0))
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(BINS + 1) for _ in range(width)], [], [])
    if not 0 < labels.sum() < n:
        return model
    at = model.bins(features)
    total = np.full(n, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(width):
            gradient, weight = slopes()
            step = STEP * _tree(np.bincount(at[f], gradient, BINS + 1), np.bincount(at[f], weight, BINS + 1))
            model.tables[f][:] += step
            total += step[at[f]]

    def histogram(f: int, g: int, of: np.ndarray) -> np.ndarray:
        return np.bincount(at[f] * (BINS + 1) + at[g], of, (BINS + 1) ** 2).reshape(BINS + 1, BINS + 1)

    gradient, weight = slopes()
    gains = {(f, g): _quadrants(histogram(f, g, gradient), histogram(f, g, weight))[0] for f in range(width) for g in range(f)}
    for pair in sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]:
        model.pairs.append(pair)
        model.pair_tables.append(np.zeros((BINS + 1, BINS + 1)))
    for _ in range(PAIR_ROUNDS):
        for (f, g), table in zip(model.pairs, model.pair_tables):
            gradient, weight = slopes()
            step = STEP * _quadrants(histogram(f, g, gradient), histogram(f, g, weight))[1]
            table += step
            total += step[at[f], at[g]]
    return model
