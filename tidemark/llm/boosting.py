"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are discretized into quantile bins once. Trees grow level by level: a gradient histogram over nodes, features
and bins gives the gain of every candidate split. Trees are complete, so node `i` has children `2i + 1` and
`2i + 2`, and prediction traverses all trees for all rows in one vectorized NumPy step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Split features, split thresholds and leaf values, with one row per tree. Values above a threshold go right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - num_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss and an L2 penalty of `ridge` on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Train a tree ensemble. With no training samples, the model always predicts 0.5."""
        edges, binned = self._binned(samples)
        num_internal = (1 << self.depth) - 1
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        features = np.zeros((self.trees, num_internal), np.intp)
        thresholds = np.zeros((self.trees, num_internal))
        leaves = np.zeros((self.trees, num_internal + 1))
        margins = np.full(len(samples), base_margin)
        for tree in range(self.trees):
            probabilities = sigmoid(margins)
            derivatives = probabilities - labels, probabilities * (1 - probabilities)
            nodes = np.zeros(len(samples), np.intp)
            for num_nodes in (1 << level for level in range(self.depth)):
                feature, split_bin = self._best_splits(
                    binned, nodes, num_nodes, derivatives
                )
                level_slice = slice(num_nodes - 1, 2 * num_nodes - 1)
                features[tree, level_slice], thresholds[tree, level_slice] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, derivative, num_internal + 1)
                for derivative in derivatives
            )
            leaves[tree] = -self.learning_rate * gradient / (hessian + self.ridge)
            margins += leaves[tree, nodes]
        return TreeEnsemble(base_margin, features, thresholds, leaves)

    def _binned(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's upper bin edges and sample bin indices. Edges lie midway between observed values."""
        edges = np.full((samples.shape[1], self.bins), np.inf)
        for upper_edges, column in zip(edges, samples.T):
            values = np.unique(column)
            midpoints = (values[1:] + values[:-1]) / 2
            if len(midpoints) >= self.bins:
                midpoints = midpoints[
                    np.linspace(0, len(midpoints) - 1, self.bins - 1).astype(int)
                ]
            upper_edges[: len(midpoints)] = midpoints
        return edges, np.array(
            [
                np.searchsorted(upper_edges, column)
                for upper_edges, column in zip(edges, samples.T)
            ]
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        derivatives: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split for each node in a level, as the feature and the last bin that goes left.

        If no split has a positive gain, all of the node's samples go left.
        """
        histogram_idx = nodes * self.bins + binned
        gradient, hessian = (
            np.array(
                [
                    np.bincount(indices, derivative, num_nodes * self.bins)
                    for indices in histogram_idx
                ]
            )
            .reshape(-1, num_nodes, self.bins)
            .cumsum(axis=2)
            for derivative in derivatives
        )
        total_gradient = gradient[..., -1:]
        total_hessian = hessian[..., -1:]
        gains = (
            gradient**2 / (hessian + self.ridge)
            + (total_gradient - gradient) ** 2 / (total_hessian - hessian + self.ridge)
            - total_gradient**2 / (total_hessian + self.ridge)
        )
        gains = gains.transpose(1, 0, 2).reshape(num_nodes, -1)
        return np.divmod(
            np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), self.bins - 1),
            self.bins,
        )
