"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 2.0
    min_leaf_hessian: float = 0.5


class Forest(NamedTuple):
    """Complete binary trees, one per row of each array. Node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature exceeds the threshold, which is infinite at a node that does not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over rows and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.bias + self.leaves[tree, node - n_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Minimise the logistic loss with Newton steps. Labels are in [0, 1]; with no data, the model predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, settings.bins) for column in rows.T])
    binned = np.stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds, trees = np.full(len(rows), bias), []
    for _ in range(settings.trees):
        predicted = sigmoid(log_odds)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        features, split_bins, leaf = _grow_tree(binned, gradient, hessian, settings)
        leaf_sums = [
            np.bincount(leaf, stat, 2**settings.depth) for stat in (gradient, hessian)
        ]
        leaf_values = (
            -settings.learning_rate * leaf_sums[0] / (leaf_sums[1] + settings.l2)
        )
        log_odds += leaf_values[leaf]
        trees.append((features, edges[features, split_bins], leaf_values))
    return Forest(bias, *map(np.stack, zip(*trees)))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges halfway between each quantile and the next distinct value, padded with infinity."""
    edges = np.full(n_bins, np.inf)
    values = np.unique(column)
    if len(values) > 1:
        quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        lower_indices = np.unique(
            np.searchsorted(values, quantiles).clip(max=len(values) - 2)
        )
        edges[: len(lower_indices)] = (
            values[lower_indices] + values[lower_indices + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and split bin (the last to go left), and each row's leaf index."""
    node, features, split_bins = np.zeros(len(gradient), np.int64), [], []
    for level in range(settings.depth):
        left_g, left_h = (
            _cumulative_histograms(binned, node, stat, 2**level, settings.bins)
            for stat in (gradient, hessian)
        )
        total_g = left_g[..., -1:]
        total_h = left_h[..., -1:]
        gain = (
            left_g**2 / (left_h + settings.l2)
            + (total_g - left_g) ** 2 / (total_h - left_h + settings.l2)
            - total_g**2 / (total_h + settings.l2)
        )
        gain[np.minimum(left_h, total_h - left_h) < settings.min_leaf_hessian] = 0
        gain = gain.reshape(2**level, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
        split_bin[gain.max(axis=1) <= 1e-9] = settings.bins - 1
        node = 2 * node + (
            binned[feature[node], np.arange(len(node))] > split_bin[node]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node


def _cumulative_histograms(
    binned: np.ndarray, node: np.ndarray, values: np.ndarray, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Return the cumulative sum of ``values`` over bins, with shape (node, feature, bin)."""
    node_offsets = node * n_bins
    histograms = [
        np.bincount(node_offsets + column, values, n_nodes * n_bins).reshape(
            n_nodes, n_bins
        )
        for column in binned
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2, dtype=np.float64)
