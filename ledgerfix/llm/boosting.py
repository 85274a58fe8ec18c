"""Gradient-boosted trees on binned features, held in flat arrays.

Every tree is a complete binary tree of fixed depth laid out level by level,
so all rows walk all levels together with array indexing. Training builds a
histogram of gradients for each feature and node and takes the best cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """feature and cut have a row for each tree and a column for each inner node; leaf one for each leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, penalty: float = 5.0) -> Trees:
    """Fits trees to 0/1 labels by the logistic loss.

    Without rows of label 0 (or any rows) there is nothing to tell apart, and every row scores about 1.
    """
    inner, n = 2**depth - 1, len(rows)
    share = (labels.sum() + 1) / (n + 1.001)
    base = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        none = np.zeros((0, inner))
        return Trees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)])
    width, total = bins, np.full(n, base)
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-9)
            for f, (bin_of, cuts_of) in enumerate(zip(binned, cuts, strict=True)):
                if not len(cuts_of):
                    continue
                at = (node - first) * width + bin_of
                g, h = (np.bincount(at, w, count * width).reshape(count, width).cumsum(axis=1) for w in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
                gain = gain[:, : len(cuts_of)]
                where = gain.argmax(axis=1)
                better = np.flatnonzero(gain.max(axis=1) > best)
                best[better] = gain[better, where[better]]
                feature[t, first + better], cut[t, first + better] = f, cuts_of[where[better]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > cut[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t, node - inner]
    return Trees(base, feature, cut, leaf)
