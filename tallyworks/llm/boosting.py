"""Histogram gradient boosting for binary classification (Friedman 2001; Ke et al. 2017), fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.calibration import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees flattened into arrays with one row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes right if its feature exceeds the threshold,
    which is infinite for nodes that do not split.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds by traversing all trees for all rows, one level at a time."""
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return self.prior + self.leaf[trees, node - n_splits].sum(axis=1)

    def log_odds_sql(self, features: Sequence[str]) -> str:
        """Build the SQL equivalent of :meth:`log_odds` over the given feature expressions."""
        n_trees, n_splits = self.feature.shape

        def node_to_sql(tree: int, node: int) -> str:
            if node >= n_splits:
                return f"{self.leaf[tree, node - n_splits]}D"
            left = node_to_sql(tree, 2 * node + 1)
            threshold = self.threshold[tree, node]
            if np.isinf(threshold):
                return left
            return f"if({features[self.feature[tree, node]]} > {threshold}D, {node_to_sql(tree, 2 * node + 2)}, {left})"

        trees_sql = ", ".join(node_to_sql(tree, 0) for tree in range(n_trees))
        return f"aggregate(array({trees_sql}), {self.prior}D, (total, leaf) -> total + leaf)"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton boosting. Empty input gives a model that predicts probability 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.int64),
        np.full(split_shape, np.inf),
        np.zeros((trees, 2**depth)),
    )
    if not len(labels):
        return model
    edges = np.array([_bin_edges(column) for column in features.T])
    binned = np.column_stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
    )
    rows = np.arange(len(labels))
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    for tree in range(trees):
        # Subsample half of the features per tree, so that the model does not rely on a single dominant feature.
        sampled_features = rng.permutation(n_features)[: max(n_features // 2, 4)]
        sampled_bins = np.ascontiguousarray(binned[:, sampled_features])
        probability = sigmoid(log_odds)
        gradient = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            sampled_idx, last_left_bin = _best_splits(
                sampled_bins, node, n_nodes, gradient, hessian
            )
            feature = sampled_features[sampled_idx]
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, last_left_bin
            ]
            node = 2 * node + (binned[rows, feature[node]] > last_left_bin[node])
        step = np.bincount(node, gradient, 2**depth) / (
            np.bincount(node, hessian, 2**depth) + _L2_PENALTY
        )
        model.leaf[tree] = learning_rate * step
        log_odds += model.leaf[tree, node]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between observed values and padded with infinity."""
    values = np.unique(column)
    lower = (
        values
        if len(values) < _BINS
        else np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
    )
    edges = np.unique(
        (lower + np.append(values, np.inf)[np.searchsorted(values, lower, "right")]) / 2
    )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level, using the top bin if the gain is too low."""
    n_features = binned.shape[1]
    histogram_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + binned
    ).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            histogram_idx, np.repeat(weights, n_features), n_nodes * n_features * _BINS
        )
        return histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)

    g = cumulative_histogram(gradient)
    h = cumulative_histogram(hessian)
    split_score = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + _L2_PENALTY
    )
    gain = (split_score - split_score[..., -1:]).reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > _MIN_GAIN, last_left_bin, _BINS - 1)
