"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
# Minimum Hessian sum per leaf, equivalent to a few samples with uncertain predictions.
_MIN_HESSIAN = 0.5


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The children of node ``i`` are ``2i+1`` and ``2i+2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    """Values above the threshold go right. A node that does not split has an infinite threshold."""
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        tree_offsets = n_internal * np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), dtype=np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(tree_offsets + node), axis=1
            )
            node = 2 * node + 1 + (values > self.thresholds.take(tree_offsets + node))
        return logistic(
            self.base + self.leaves[np.arange(n_trees), node - n_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees by minimising log loss with Newton steps. With no samples, the model predicts 0.5."""
    bin_edges = np.full((samples.shape[1], _BINS), np.inf)
    binned = np.zeros(samples.T.shape, dtype=np.int64)
    for feature, values in enumerate(samples.T):
        cuts = _cuts(values)
        bin_edges[feature, : len(cuts)] = cuts
        binned[feature] = np.searchsorted(cuts, values)

    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = BoostedTrees(
        base_log_odds,
        np.zeros((trees, 2**depth - 1), dtype=np.int64),
        np.zeros((trees, 2**depth - 1)),
        np.zeros((trees, 2**depth)),
    )
    log_odds = np.full(len(samples), base_log_odds)
    sample_idx = np.arange(len(samples))
    for tree in range(trees):
        probability = logistic(log_odds)
        residuals, hessians = labels - probability, probability * (1 - probability)
        node = np.zeros(len(samples), dtype=np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, residuals, hessians
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, w, 2**depth) for w in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _cuts(values: np.ndarray) -> np.ndarray:
    """Choose bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    widest_gap_idx = np.argsort(np.diff(distinct), kind="stable")[-(_BINS // 8) :]
    ranks = np.linspace(0, len(values), _BINS - len(widest_gap_idx) + 1)[1:-1]
    quantile_idx = np.searchsorted(counts.cumsum(), ranks).clip(max=len(midpoints) - 1)
    return midpoints[np.union1d(quantile_idx, widest_gap_idx)]


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = np.empty((2, n_nodes, len(binned), _BINS))
    for feature, bins in enumerate(binned):
        flat_idx = node * _BINS + bins
        for hist, weights in zip(histograms, (residuals, hessians)):
            hist[:, feature] = np.bincount(flat_idx, weights, n_nodes * _BINS).reshape(
                n_nodes, _BINS
            )
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    is_valid = np.minimum(left[1], right[1]) >= _MIN_HESSIAN
    gain = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        n_nodes, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, _BINS - 1)
