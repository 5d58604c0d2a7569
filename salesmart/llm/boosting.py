"""Gradient-boosted trees for yes-or-no questions on small, bounded training sets."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth, each fitted to what the ones before it leave open."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _leaf(self, x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return node - (2**self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        inner = 2**self.depth - 1
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
        total = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(x), np.int64)
            for n in range(inner):
                rows = np.flatnonzero(node == n)
                g, h = gradient[rows], weight[rows]
                best = g.sum() ** 2 / (h.sum() + 1)
                for f, column in enumerate(cuts):
                    right = x[rows, f][:, None] > column
                    gr, hr = g @ right, h @ right
                    gain = gr**2 / (hr + 1) + (g.sum() - gr) ** 2 / (h.sum() - hr + 1)
                    if gain.max() > best + 1e-9:
                        best, feature[n], threshold[n] = gain.max(), f, column[gain.argmax()]
                node[rows] = 2 * n + 1 + (x[rows, feature[n]] > threshold[n])
            leaf = node - inner
            size = 2**self.depth
            value = np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1) * self.rate
            self.trees.append((feature, threshold, value))
            total += value[leaf]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        total = sum(value[self._leaf(x, feature, threshold)] for feature, threshold, value in self.trees)
        return 1 / (1 + np.exp(-total))


def threshold_for(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Score from which on at least that share of rows are yes; above 1 if there is none.

    It lies halfway to the next score below, so that rows like the last one accepted pass too.
    """
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(labels[order]) / np.arange(1, len(scores) + 1)
    last_of_score = np.append(scores[order][1:] != scores[order][:-1], True)
    good = np.flatnonzero((share >= precision) & last_of_score)
    if not len(good):
        return 1.1
    return float(np.append(scores[order], 0.0)[good[-1] : good[-1] + 2].mean())
