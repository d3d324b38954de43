"""Gradient-boosted trees for binary classification, trained on an in-memory sample.

Trees are grown level by level from histograms of the logistic loss gradients and Hessians (Friedman
2001; Chen and Guestrin 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree, stored as per-level feature indices and thresholds, and leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), dtype=np.intp)
        for level in self.levels:
            nodes = _route_to_children(rows, nodes, *level)
        return self.values[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the log odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        size: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, rows.T)))
        feature_bins = bins + BINS * np.arange(rows.shape[1])
        trees, margins = [], np.zeros(len(rows))
        for _ in range(size):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            levels, nodes = [], np.zeros(len(rows), dtype=np.intp)
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    feature_bins, nodes, 2**level, gradients, hessians
                )
                levels.append((split_features, bin_edges[split_features, split_bins]))
                nodes = _route_to_children(rows, nodes, *levels[-1])
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, 2**depth)
                for weights in (gradients, hessians)
            )
            trees.append(
                Tree(levels, -learning_rate * grad_sum / (hess_sum + LEAF_PENALTY))
            )
            margins += trees[-1].values[nodes]
        return cls(trees)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree(rows) for tree in self.trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between distinct values, ending in infinity."""
    distinct_values = np.unique(values)
    edges = np.append((distinct_values[1:] + distinct_values[:-1]) / 2, np.inf)
    return edges[np.linspace(0, len(edges) - 1, BINS).round().astype(int)]


def _find_best_splits(
    feature_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a level."""
    n_features = feature_bins.shape[1]
    histogram_indices = (feature_bins + nodes[:, None] * n_features * BINS).ravel()
    cum_grad, cum_hess = (
        np.bincount(
            histogram_indices,
            np.repeat(weights, n_features),
            n_nodes * n_features * BINS,
        )
        .reshape(n_nodes, n_features, BINS)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )
    left_gain = cum_grad**2 / (cum_hess + LEAF_PENALTY)
    right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + LEAF_PENALTY
    )
    return np.divmod((left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), BINS)


def _route_to_children(
    rows: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        rows[np.arange(len(rows)), split_features[nodes]] > thresholds[nodes]
    )
