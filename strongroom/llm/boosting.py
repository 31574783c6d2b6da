"""Gradient-boosted oblivious trees for small integer features, and probability calibration of their margins.

All nodes at one level of an oblivious tree share the same split, so a task scores a batch with a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature values are integers in [0, NUM_BINS).
NUM_BINS = 64

_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one row per tree in ``features``, ``thresholds`` (its splits) and ``leaves`` (leaf values)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.4,
    ):
        """Fit the ensemble by minimising logistic loss. Each tree takes a Newton step scaled by ``learning_rate``."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            gradient, hessian = labels - probabilities, probabilities * (
                1 - probabilities
            )
            leaf_ids, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                feature, threshold = _find_best_split(
                    feature_matrix, leaf_ids, 1 << level, gradient, hessian
                )
                leaf_ids += (feature_matrix[:, feature] > threshold) << level
                splits.append((feature, threshold))
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, weights, 1 << depth)
                for weights in (gradient, hessian)
            )
            leaf_values = learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
            margins += leaf_values[leaf_ids]
            trees.append((*zip(*splits, strict=True), leaf_values))
        return cls(*map(np.array, zip(*trees, strict=True)))

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        total = np.zeros(len(feature_matrix))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            total += leaf_values[
                (feature_matrix[:, features] > thresholds) @ bit_weights
            ]
        return total


def _find_best_split(
    feature_matrix: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and threshold with the highest split gain summed over all leaves."""
    gains = []
    for column in feature_matrix.T:
        bin_ids = leaf_ids * NUM_BINS + column
        grad_sum, hess_sum = (
            np.bincount(bin_ids, weights, num_leaves * NUM_BINS)
            .reshape(num_leaves, NUM_BINS)
            .cumsum(axis=1)
            for weights in (gradient, hessian)
        )
        right_gain = (grad_sum[:, -1:] - grad_sum) ** 2 / (
            hess_sum[:, -1:] - hess_sum + _L2_REGULARIZATION
        )
        gains.append(
            (grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + right_gain).sum(axis=0)
        )
    return divmod(int(np.argmax(gains)), NUM_BINS)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(coefficients @ inputs)
        hessian = (
            inputs * probabilities * (1 - probabilities)
        ) @ inputs.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])
