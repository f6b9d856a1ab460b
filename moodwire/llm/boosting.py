"""Gradient-boosted decision trees for yes-or-no labels."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of equal depth whose sum is the log-odds of a yes.

    Each tree is fitted to what the earlier ones leave unexplained.  Splits
    are chosen among ``bins`` quantiles of every feature.
    """

    def __init__(self, x: np.ndarray, truth: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.25,
                 penalty: float = 2.0, bins: int = 32):
        self.depth = depth
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)]
        share = truth.mean()
        self.base = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        score, self.trees = np.full(len(x), self.base), []
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = truth - p, p * (1 - p)
            feature, limit = np.zeros(2 ** depth - 1, dtype=int), np.full(2 ** depth - 1, np.inf)
            node = np.zeros(len(x), dtype=int)
            for level in range(depth):
                width, first = 2 ** level, 2 ** level - 1
                best = np.full(width, 1e-6)
                for f, (cut, column) in enumerate(zip(cuts, binned)):
                    cell = (node - first) * (len(cut) + 1) + column
                    sums = [np.bincount(cell, part, width * (len(cut) + 1)).reshape(width, -1).cumsum(axis=1)
                            for part in (slope, curve)]
                    (g, h), (all_g, all_h) = [s[:, :-1] for s in sums], [s[:, -1:] for s in sums]
                    gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
                    if gain.size:
                        at = gain.argmax(axis=1)
                        most = gain[np.arange(width), at]
                        better = most > best
                        best[better] = most[better]
                        feature[first:first + width][better] = f
                        limit[first:first + width][better] = cut[at[better]]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            leaf = node - (2 ** depth - 1)
            value = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, curve, 2 ** depth) + penalty)
            self.trees.append((feature, limit, value))
            score += value[leaf]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), dtype=int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += value[node - (2 ** self.depth - 1)]
        return score
