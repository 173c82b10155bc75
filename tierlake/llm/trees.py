"""Gradient-boosted trees for binary classification, stored as flat node arrays for vectorized scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Candidate thresholds per feature. Evenly spaced thresholds cover the gaps between classes that quantiles miss.
_QUANTILE_EDGES, _EVEN_EDGES = 39, 24
_BINS = _QUANTILE_EDGES + _EVEN_EDGES + 1
_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. The children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its ``feature`` value exceeds ``threshold``, which is infinite for nodes without a split.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of features."""
        values = np.ascontiguousarray(features, np.float32).ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        n_internal_nodes = self.feature.shape[1]
        scores = np.full(len(features), self.bias)
        for feature, threshold, leaf_values in zip(
            self.feature, self.threshold, self.leaf, strict=True
        ):
            node = np.zeros(len(features), np.intp)
            for _ in range(n_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_starts + feature[node]] > threshold[node])
                )
            scores += leaf_values[node - n_internal_nodes]
        return scores


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int] | None = None,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_gain: float = 1.0,
    feature_fraction: float = 0.6,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. Training is deterministic for the same rows in the same order.

    A monotone constraint of 1 makes the score non-decreasing in that feature, and -1 makes it non-increasing. Each
    tree samples ``feature_fraction`` of the features. With no training rows, the model always predicts log-odds 0.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (trees if len(labels) else 0, 2**depth - 1)
    forest = Forest(
        bias,
        np.zeros(shape, np.intp),
        np.zeros(shape, np.float32),
        np.zeros((shape[0], 2**depth)),
    )
    if not len(labels):
        return forest

    columns = features.astype(np.float32).T
    monotone_constraints = (
        np.zeros(len(columns))
        if monotone_constraints is None
        else np.asarray(monotone_constraints)
    )
    bin_edges = np.stack([_candidate_thresholds(column) for column in columns])
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, columns, strict=True)
        ]
    )
    rng = np.random.default_rng(0)
    scores = np.full(len(labels), bias)
    for tree in range(trees):
        subset = rng.permutation(len(columns))[
            : int(np.ceil(feature_fraction * len(columns)))
        ]
        probs = sigmoid(scores)
        grad_stats = np.stack([labels - probs, probs * (1 - probs)])
        feature, split_bin, leaf_values, leaf_idx = _grow_tree(
            bins[subset], grad_stats, monotone_constraints[subset], depth, min_gain
        )
        forest.feature[tree], forest.threshold[tree] = (
            subset[feature],
            bin_edges[subset[feature], split_bin],
        )
        forest.leaf[tree] = learning_rate * leaf_values
        scores += forest.leaf[tree, leaf_idx]
    return forest


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    quantiles = np.quantile(column, np.linspace(0, 1, _QUANTILE_EDGES, endpoint=False))
    uniform_edges = np.linspace(
        *np.quantile(column, [0.002, 0.998]), _EVEN_EDGES, endpoint=False
    )
    return np.sort(np.concatenate([quantiles, uniform_edges, [np.inf]])).astype(
        np.float32
    )


def _compute_leaf_value_and_gain(
    grad_stats: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step for summed (residual, hessian) and its gain, twice the loss reduction."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + _L2_PENALTY
    value = np.clip(residual / hessian, low, high)
    return value, 2 * residual * value - hessian * value**2


def _grow_tree(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    monotone_constraints: np.ndarray,
    depth: int,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise. Return its split features, split bins, leaf values and each sample's leaf index.

    The split bin is the last bin sent to the left child. A split on a constrained feature bounds the values
    of its descendants to preserve monotonicity.
    """
    node = np.zeros(bins.shape[1], np.intp)
    low = np.array([-np.inf])
    high = np.array([np.inf])
    splits = []
    for level in range(depth):
        n_nodes = 2**level
        node_bins = node * _BINS + bins
        histograms = np.array(
            [
                [np.bincount(idx, weights, n_nodes * _BINS) for idx in node_bins]
                for weights in grad_stats
            ]
        )
        left = histograms.reshape(2, len(bins), n_nodes, _BINS).cumsum(axis=3)
        left_value, left_gain = _compute_leaf_value_and_gain(
            left, low[:, None], high[:, None]
        )
        right_value, right_gain = _compute_leaf_value_and_gain(
            left[..., -1:] - left, low[:, None], high[:, None]
        )
        gain = left_gain + right_gain - left_gain[..., -1:]
        gain[monotone_constraints[:, None, None] * (right_value - left_value) < 0] = 0

        low, high = np.repeat(low, 2), np.repeat(high, 2)
        for parent in range(n_nodes):
            feature = int(gain[:, parent].max(axis=1).argmax())
            bin_gains = gain[feature, parent]
            if bin_gains.max() <= min_gain:
                splits.append((0, _BINS - 1))
                continue
            best_bins = np.flatnonzero(bin_gains == bin_gains.max())
            split_bin = best_bins[len(best_bins) // 2]
            splits.append((feature, split_bin))
            if monotone_constraints[feature]:
                lower_child, upper_child = (2 * parent, 2 * parent + 1)[
                    :: int(monotone_constraints[feature])
                ]
                high[lower_child] = low[upper_child] = (left_value + right_value)[
                    feature, parent, split_bin
                ] / 2
        feature, split_bin = np.array(splits[-n_nodes:]).T
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])

    leaf_values, _ = _compute_leaf_value_and_gain(
        np.array([np.bincount(node, weights, 2**depth) for weights in grad_stats]),
        low,
        high,
    )
    return *np.array(splits).T, leaf_values, node
