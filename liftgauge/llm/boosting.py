"""Histogram gradient-boosted trees for binary classification, stored as three flat arrays."""

from dataclasses import dataclass

import numpy as np

from liftgauge.llm.arrays import sigmoid


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature exceeds the threshold. Unsplit nodes have an infinite
    threshold, so all samples reach the same depth and traversal can be vectorised.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trains a tree ensemble using Newton steps on the log loss and histogram-based splits."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 labels. With no training data, the model always predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.column_stack(list(map(np.searchsorted, edges, samples.T)))
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probabilities = sigmoid(margins)
            features, split_bins, leaf_values, leaf_ids = self._grow(
                binned, labels - probabilities, probabilities * (1 - probabilities)
            )
            margins += leaf_values[leaf_ids]
            fitted_trees.append((features, edges[features, split_bins], leaf_values))
        return TreeEnsemble(
            base_margin, *map(np.array, zip(*fitted_trees, strict=True))
        )

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Place upper bin edges midway between adjacent values, at quantiles and the widest gaps."""
        edges = np.full(self.bins, np.inf)
        uniques, counts = np.unique(values, return_counts=True)
        ranks = np.arange(1, self.bins * 3 // 4) * len(values) / (self.bins * 3 // 4)
        widest_gaps = np.argsort(-np.diff(uniques), kind="stable")[: self.bins // 4]
        lower_idx = np.union1d(np.searchsorted(np.cumsum(counts), ranks), widest_gaps)
        lower_idx = lower_idx[lower_idx < len(uniques) - 1]
        edges[: len(lower_idx)] = (uniques[lower_idx] + uniques[lower_idx + 1]) / 2
        return edges

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple:
        """Grow a tree level-wise. Return split features, split bins, leaf values and leaf ids."""
        num_samples, num_features = binned.shape
        flat_bins = binned + np.arange(num_features) * self.bins
        nodes = np.zeros(num_samples, np.int64)
        features = []
        split_bins = []
        for level in range(self.depth):
            hist_idx = (flat_bins + nodes[:, None] * num_features * self.bins).ravel()
            grad_sums, hess_sums = (
                np.bincount(
                    hist_idx,
                    np.repeat(values, num_features),
                    (num_features * self.bins) << level,
                )
                .reshape(-1, num_features, self.bins)
                .cumsum(axis=2)
                for values in (gradients, hessians)
            )
            left_scores = grad_sums**2 / (hess_sums + self.ridge)
            right_scores = (grad_sums[..., -1:] - grad_sums) ** 2 / (
                hess_sums[..., -1:] - hess_sums + self.ridge
            )
            gains = (left_scores + right_scores - left_scores[..., -1:]).reshape(
                1 << level, -1
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) < 1e-9] = self.bins - 1
            nodes = 2 * nodes + (
                binned[np.arange(num_samples), feature[nodes]] > split_bin[nodes]
            )
            features.append(feature)
            split_bins.append(split_bin)
        grad_sums = np.bincount(nodes, gradients, 1 << self.depth)
        hess_sums = np.bincount(nodes, hessians, 1 << self.depth)
        leaf_values = self.learning_rate * grad_sums / (hess_sums + self.ridge)
        return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes
