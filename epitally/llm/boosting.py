"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    ``ridge`` is the L2 penalty, which shrinks the values of leaves with few rows. Each tree samples
    a random ``feature_share`` of the features to avoid relying on one of several correlated ones.
    """

    n_trees: int = 100
    depth: int = 3
    n_bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.3


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, with nodes in level order.

    Values above the threshold of node ``n`` go to node ``2n + 2``, and all others to ``2n + 1``.
    A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaf_values[trees, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss. With no training rows, it predicts 0.5."""
    n_trees = params.n_trees if len(rows) else 0
    n_leaves = 1 << params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_leaves - 1), np.int64),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaf_values=np.zeros((n_trees, n_leaves)),
    )
    edges = np.array([_bin_edges(column, params.n_bins) for column in rows.T])
    bins = np.array(
        [np.searchsorted(upper, column) for upper, column in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), forest.bias)
    rng = np.random.default_rng(0)
    n_sampled = math.ceil(params.feature_share * len(bins))
    for tree in range(n_trees):
        sampled = rng.choice(len(bins), n_sampled, replace=False)
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(params.depth):
            best, split_bins = _best_splits(
                bins[sampled], nodes, width, gradients, hessians, params
            )
            features = sampled[best]
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        grad_sums = np.bincount(nodes, gradients, n_leaves)
        hess_sums = np.bincount(nodes, hessians, n_leaves)
        forest.leaf_values[tree] = (
            -params.learning_rate * grad_sums / (hess_sums + params.ridge)
        )
        margins += forest.leaf_values[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints of distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= n_bins:
        gap_idx = np.argsort(np.diff(distinct))[-(n_bins // 4) :]
        quantile_idx = np.linspace(
            0, len(midpoints) - 1, n_bins - 1 - len(gap_idx)
        ).astype(int)
        midpoints = midpoints[np.union1d(gap_idx, quantile_idx)]
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.n_bins
    hist_idx = nodes * n_bins + bins

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [np.bincount(row, weights, n_nodes * n_bins) for row in hist_idx]
        )
        left = histograms.reshape(len(bins), n_nodes, n_bins).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    scores = (
        sum_by_child(gradients) ** 2 / (sum_by_child(hessians) + params.ridge)
    ).sum(0)
    is_valid = sum_by_child(None).min(axis=0) >= params.min_leaf_rows
    gains = np.hstack((scores - scores[:, :, -1:]) * is_valid)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
