"""Histogram gradient-boosted trees for two classes, stored as flat arrays.

Fitting takes a bounded sample that fits in memory. Scoring is numpy over all
rows of a batch at once, or a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of the arrays.

    A row goes from node ``i`` to ``2i + 1``, or to ``2i + 2`` if its feature is
    above the threshold. Nodes that were not split have an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        margin = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))

    def probability_column(self, x: Column) -> Column:
        """The same as an expression over an array column of features."""
        inner = self.feature.shape[1]

        def below(tree: int, node: int) -> Column:
            if node >= inner:
                return F.lit(float(self.leaf[tree, node - inner]))
            if np.isinf(self.threshold[tree, node]):
                return below(tree, 2 * node + 1)
            above = x[int(self.feature[tree, node])] > float(self.threshold[tree, node])
            return F.when(above, below(tree, 2 * node + 2)).otherwise(below(tree, 2 * node + 1))

        margin = F.lit(float(self.base))
        for tree in range(len(self.feature)):
            margin = margin + below(tree, 0)
        return 1 / (1 + F.exp(-margin))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2, bins: int = 64, l2: float = 1.0
) -> BoostedTrees:
    """Fit trees to features ``x`` and classes ``y`` (0 or 1) by logistic loss.

    Features are binned once at their quantiles; each level of a tree then needs
    one histogram of gradients per feature. Without rows, or with one class
    only, all trees are constant and the score is the smoothed share of class 1.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(base, feature, threshold, leaf)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = [np.searchsorted(edges[j], x[:, j]) for j in range(width)]
    margin = np.full(n, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)  # within its level
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            for j in range(width):
                shape, key = (nodes, bins), node * bins + binned[j]
                g = np.bincount(key, gradient, nodes * bins).reshape(shape).cumsum(1)
                h = np.bincount(key, hessian, nodes * bins).reshape(shape).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
                gain[(h < 1) | (all_h - h < 1)] = 0
                gain = gain[:, : len(edges[j])]
                if not gain.size:
                    continue
                at = gain.argmax(1)
                better = gain[np.arange(nodes), at] > best
                best[better] = gain[np.arange(nodes), at][better]
                feature[tree, first : first + nodes][better] = j
                threshold[tree, first : first + nodes][better] = edges[j][at][better]
            goes = feature[tree, first + node]
            node = 2 * node + (x[np.arange(n), goes] > threshold[tree, first + node])
        leaf[tree] = rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, hessian, inner + 1) + l2)
        margin += leaf[tree][node]
    return BoostedTrees(base, feature, threshold, leaf)
