"""Gradient-boosted trees on numpy arrays, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
SHRINKAGE = 1.0


@dataclass
class TreeScorer:
    """Trees of one depth, flattened: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``limit`` have a row per tree and a column per inner node: a
    value above the limit goes right. ``value`` has a column per leaf.
    """

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features, all trees at once."""
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        inner = self.feature.shape[1]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-self.start - self.value[tree, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, rising: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, least_rows: int = 20) -> TreeScorer:
    """Boost ``trees`` trees for the log loss of ``y`` (0 or 1).

    With a feature in ``rising`` the probability never falls when only that
    feature grows: its splits keep the left value at or below the right one, and
    both sides' later leaves are held to their side of the middle.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    score = np.full(len(y), start)
    inner = 2**depth - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        nodes = [(np.arange(len(y)), -np.inf, np.inf)]
        for node in range(inner):
            rows, low, high = nodes[node]
            split = _best_split(binned, cuts, slope, bend, rows, low, high, rising, least_rows)
            if split is None:
                nodes += [(rows, low, high), (rows[:0], low, high)]
                continue
            feature, place, middle = split
            features[tree, node], limits[tree, node] = feature, cuts[feature][place]
            right = binned[feature][rows] > place
            held = feature in rising
            nodes += [(rows[~right], low, middle if held else high), (rows[right], middle if held else low, high)]
        for leaf, (rows, low, high) in enumerate(nodes[inner:]):
            values[tree, leaf] = rate * np.clip(slope[rows].sum() / (bend[rows].sum() + SHRINKAGE), low, high)
            score[rows] += values[tree, leaf]
    return TreeScorer(features, limits, values, start)


def _best_split(binned, cuts, slope, bend, rows, low, high, rising, least_rows):
    """The feature, bin and middle value of the split that lowers the loss most, or None."""
    best, found = 1e-6, None
    leaf = lambda s, b: np.clip(s / (b + SHRINKAGE), low, high)
    gain = lambda s, b: s * leaf(s, b) - 0.5 * (b + SHRINKAGE) * leaf(s, b) ** 2
    for feature, cut in enumerate(cuts):
        if not len(cut) or len(rows) < 2 * least_rows:
            continue
        own = binned[feature][rows]
        count, s, b = (np.bincount(own, weight, len(cut) + 1).cumsum() for weight in (None, slope[rows], bend[rows]))
        left_s, left_b, right_s, right_b = s[:-1], b[:-1], s[-1] - s[:-1], b[-1] - b[:-1]
        better = gain(left_s, left_b) + gain(right_s, right_b) - gain(s[-1], b[-1])
        allowed = (count[:-1] >= least_rows) & (count[-1] - count[:-1] >= least_rows)
        if feature in rising:
            allowed &= leaf(left_s, left_b) <= leaf(right_s, right_b)
        better = np.where(allowed, better, 0)
        if better.max() > best:
            place = int(better.argmax())
            best = better[place]
            found = feature, place, float(leaf(left_s[place], left_b[place]) + leaf(right_s[place], right_b[place])) / 2
    return found
