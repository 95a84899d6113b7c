"""Gradient-boosted decision trees for binary classification with logistic loss.

The trees are oblivious (symmetric): all nodes at a level share the same split, so evaluating a
tree on a batch takes one vectorized comparison per level.
"""

from typing import NamedTuple

import numpy as np

NUM_TREES = 400
_TREE_DEPTH = 6
_NUM_BINS = 32
_LEARNING_RATE = 0.25
_L2_PENALTY = 2.0
_ROWS_PER_TREE = 3_000
_FEATURE_FRACTION = 0.3


class Ensemble(NamedTuple):
    """Split features and thresholds (one per level) and leaf values for each tree."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample in a matrix of shape (num_features, num_samples)."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self, strict=True):
            scores += leaf_values.take(
                _get_leaf_indices(feature_matrix, features, thresholds)
            )
        return scores


def fit_ensemble(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_trees: int,
    seed: int,
) -> Ensemble:
    """Fit with Newton boosting, choosing each tree's splits from a feature subset and a gradient-weighted sample."""
    rng = np.random.default_rng(seed)
    binning_sample = feature_matrix[:, rng.integers(len(labels), size=_ROWS_PER_TREE)]
    bin_edges = [_compute_bin_edges(row) for row in binning_sample]
    bins = np.array(
        [
            np.searchsorted(edges, row)
            for edges, row in zip(bin_edges, feature_matrix, strict=True)
        ],
        np.uint8,
    )

    scores, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = 0.5 + 0.5 * np.tanh(scores / 2)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        sampling_probs = np.minimum(
            1,
            _ROWS_PER_TREE
            * (0.9 * np.abs(gradients) / np.abs(gradients).sum() + 0.1 / len(labels)),
        )
        sample_ids = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_ids = rng.permutation(len(feature_matrix))[
            : int(len(feature_matrix) * _FEATURE_FRACTION) + 1
        ]
        inverse_probs = 1 / sampling_probs[sample_ids]
        splits = _grow_tree(
            bins[np.ix_(feature_ids, sample_ids)],
            gradients[sample_ids] * inverse_probs,
            hessians[sample_ids] * inverse_probs,
        )

        features = [feature_ids[feature] for feature, _ in splits]
        thresholds = [
            bin_edges[feature_ids[feature]].take(split_bin, mode="clip")
            for feature, split_bin in splits
        ]
        leaf_indices = _get_leaf_indices(feature_matrix, features, thresholds)
        gradient_sums, hessian_sums = (
            np.bincount(leaf_indices, values, 1 << _TREE_DEPTH)
            for values in (gradients, hessians)
        )
        leaf_values = -_LEARNING_RATE * gradient_sums / (hessian_sums + _L2_PENALTY)
        scores += leaf_values.take(leaf_indices)
        trees.append((features, thresholds, leaf_values))
    return Ensemble(*map(np.array, zip(*trees, strict=True)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the quantile bin edges for one feature."""
    return np.unique(
        np.quantile(values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower")
    )


def _get_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds, strict=True):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold).view(
            np.uint8
        )
    return leaf_indices


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (feature, last left bin) split for each level, chosen greedily from histograms."""
    num_features = len(bins)
    flat_bins = bins + np.arange(num_features)[:, None] * _NUM_BINS
    tiled_stats = [np.tile(values, num_features) for values in (gradients, hessians)]
    leaf_indices = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(_TREE_DEPTH):
        histogram_keys = (flat_bins + leaf_indices * (num_features * _NUM_BINS)).ravel()
        cum_gradients, cum_hessians = (
            np.bincount(histogram_keys, values, num_features * _NUM_BINS << level)
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in tiled_stats
        )
        left_gain = cum_gradients**2 / (cum_hessians + _L2_PENALTY)
        right_gain = (cum_gradients[..., -1:] - cum_gradients) ** 2 / (
            cum_hessians[..., -1:] - cum_hessians + _L2_PENALTY
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), _NUM_BINS
        )
        leaf_indices = 2 * leaf_indices + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return splits
