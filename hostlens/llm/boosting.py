"""Gradient-boosted decision trees on feature histograms, in numpy.

Trees are grown level by level on binned features and kept as flat arrays, so
scoring a batch of rows is one array lookup per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. Arrays have one row per tree and one column per node of a full binary tree.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``; a row goes to the
    second one where its feature exceeds the threshold. ``value`` holds the
    leaves' log-odds.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.1,
    ridge: float = 5.0,
    least_rows: int = 20,
) -> BoostedTrees:
    """Fit log-loss boosting on 0/1 labels.

    Without rows, or with one class only, the model is the smoothed share of
    ones and has no splits.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if not 0 < labels.sum() < len(labels):
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if not trees:
        return BoostedTrees(base, feature, threshold, value)

    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, k], side="left") for k, e in enumerate(edges)], 1)
    cell = binned + np.arange(width) * bins
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count = 2**level
            local = node - (count - 1)
            index = (cell + local[:, None] * (width * bins)).ravel()
            size = count * width * bins
            sums = [
                np.bincount(index, np.repeat(v, width), size).reshape(count, width, bins).cumsum(2)
                for v in (slope, curve, np.ones(n))
            ]
            g, h, c = sums
            whole = [x[:, :, -1:] for x in sums]
            gain = g**2 / (h + ridge) + (whole[0] - g) ** 2 / (whole[1] - h + ridge) - whole[0] ** 2 / (whole[1] + ridge)
            gain[(c < least_rows) | (whole[2] - c < least_rows)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                f, cut = divmod(int(best[k]), bins)
                feature[t, count - 1 + k], threshold[t, count - 1 + k] = f, edges[f][cut]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        score += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)
