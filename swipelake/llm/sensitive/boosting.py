"""Histogram-based gradient-boosted decision trees with logistic loss and level-wise growth.

Splits and leaf values use Newton steps, as in Chen and Guestrin, "XGBoost", KDD 2016.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from swipelake.llm.common.learning import sigmoid

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n routes to 2n + 2 above its threshold, and to 2n + 1 otherwise."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        rate: float = 0.25,
        l2_reg: float = 1.0,
    ) -> BoostedTrees:
        """Fit the ensemble to boolean `labels`. `l2_reg` shrinks the values of leaves with few examples towards 0."""
        matrix = np.array(examples, np.float32)
        bin_edges = np.array([_compute_bin_edges(column) for column in matrix.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, matrix.T)
            ]
        )
        margins, trees = np.zeros(len(matrix)), []
        for _ in range(num_trees):
            predicted = sigmoid(margins)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            nodes, splits = np.zeros(len(matrix), np.intp), []
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    bins, nodes, 1 << level, residuals, hessians, l2_reg
                )
                nodes = 2 * nodes + (
                    bins[split_features[nodes], np.arange(len(matrix))]
                    > split_bins[nodes]
                )
                splits.append((split_features, bin_edges[split_features, split_bins]))
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaf_values = rate * residual_sums / (hessian_sums + l2_reg)
            margins += leaf_values[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the log-odds of each example."""
        matrix = np.array(examples, np.float32)
        rows = np.arange(len(matrix))[:, None]
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(matrix), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    matrix[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute a feature's upper bin edges from quantiles of its distinct values. The last edge is infinite."""
    return np.append(
        np.quantile(np.unique(values), np.arange(1, _NUM_BINS) / _NUM_BINS), np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as its feature and the left child's last bin."""
    histogram_indices = bins + nodes * _NUM_BINS
    left_residual, left_hessian = (
        np.array(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[:, :, -1:] - left_residual
    right_hessian = left_hessian[:, :, -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + l2_reg) + right_residual**2 / (
        right_hessian + l2_reg
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
