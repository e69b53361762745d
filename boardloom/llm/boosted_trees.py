"""Gradient-boosted trees over binned features, held as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth; the children of node i are 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` hold a row of inner nodes per tree, and
    ``leaf`` a row of leaf values. A row of features goes right where it is
    above the threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        ridge: float = 5.0) -> Trees:
    """Boost ``trees`` trees on the log loss of labels 0 and 1.

    Each feature is cut into at most ``BINS`` bins at its quantiles, and each
    split is found on sums of gradients by bin. Without rows, every score is
    one half.
    """
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(y):
        return Trees(0.0, feature, threshold, leaf)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    n_features = x.shape[1]
    share = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total, rows = np.full(len(y), base), np.arange(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            slot = (((node - first)[:, None] * n_features + np.arange(n_features)) * BINS + binned).ravel()
            shape, size = (width, n_features, BINS), width * n_features * BINS
            g = np.bincount(slot, np.repeat(gradient, n_features), size).reshape(shape).cumsum(2)
            h = np.bincount(slot, np.repeat(weight, n_features), size).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            f, b = np.divmod(best, BINS - 1)
            useful = gain[np.arange(width), f, b] > 1e-9
            feature[t, first:first + width] = f
            threshold[t, first:first + width] = np.where(useful, cuts[b, f], np.inf)
            node = 2 * node + 1 + (x[rows, feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + ridge)
        total += leaf[t, at]
    return Trees(base, feature, threshold, leaf)
