"""In-memory NumPy models for one asset's hourly data, used by jobs that run thousands of fits in parallel.

MLlib distributes a single model across the cluster, which takes several Spark jobs. A year of hourly data for one
asset is under 9,000 rows, which a single task can fit in a fraction of a second.
"""

import sys

import numpy as np
from pyspark import cloudpickle


def forest_predictions(
    x_train: np.ndarray,
    labels: np.ndarray,
    x_test: np.ndarray,
    *,
    trees: int,
    depth: int,
    bins: int,
    seed: int
) -> np.ndarray:
    """Fit a random forest regressor and return its predictions for ``x_test``.

    Follows MLlib's algorithm for three features: Poisson bootstrap, quantile binning, one random feature per node,
    and splits chosen by variance reduction. All trees are grown together, level by level. Test samples are routed
    through the trees alongside the training samples with zero weight, and branches with no test samples are pruned.
    """
    rng = np.random.default_rng(seed)
    x_all = np.vstack([x_train, x_test])
    binned = np.stack(
        [
            np.searchsorted(_cuts(train_col, bins), col)
            for train_col, col in zip(x_train.T, x_all.T)
        ]
    )
    centred_labels = np.pad(labels - labels.mean(), (0, len(x_test)))

    # One entry per (tree, sample) pair: its node index, sample index and bootstrap weight.
    bootstrap_counts = np.pad(
        rng.poisson(1.0, (trees, len(labels))), ((0, 0), (0, len(x_test)))
    )
    node_idx, sample_idx = np.nonzero(
        (bootstrap_counts > 0) | (np.arange(len(x_all)) >= len(labels))
    )
    weights = bootstrap_counts[node_idx, sample_idx].astype(float)
    node_ids = np.arange(trees)

    for level in range(depth):
        bin_idx = binned[
            rng.integers(len(binned), size=trees << level)[node_ids][node_idx],
            sample_idx,
        ]
        bin_weights, bin_sums = (
            np.bincount(
                node_idx * bins + bin_idx, values, len(node_ids) * bins
            ).reshape(-1, bins)
            for values in (weights, weights * centred_labels[sample_idx])
        )
        child_idx = 2 * node_idx + (
            bin_idx > _best_splits(bin_weights, bin_sums)[node_idx]
        )
        has_test = (
            np.bincount(
                child_idx[sample_idx >= len(labels)], minlength=2 * len(node_ids)
            )
            > 0
        )
        active = np.flatnonzero(has_test[child_idx])
        node_idx, sample_idx, weights = (
            (has_test.cumsum() - 1)[child_idx[active]],
            sample_idx[active],
            weights[active],
        )
        node_ids = (2 * node_ids[:, None] + [0, 1]).ravel()[has_test]

    leaf_means = np.bincount(
        node_idx, weights * centred_labels[sample_idx]
    ) / np.maximum(np.bincount(node_idx, weights), 1)
    centred_predictions = (
        np.bincount(sample_idx, leaf_means[node_idx])[len(labels) :] / trees
    )
    return np.clip(labels.mean() + centred_predictions, labels.min(), labels.max())


def least_squares(x_train: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the least-squares intercept and weights, choosing the minimum-norm weights if the fit is not unique.

    Singular values within the rounding error of the features are truncated.
    """
    feature_means = x_train.mean(axis=0)
    u, singular_values, vt = np.linalg.svd(x_train - feature_means, full_matrices=False)
    above_cutoff = singular_values > 1e-13 * np.abs(x_train).max() * np.sqrt(
        len(x_train)
    )
    weights = vt[above_cutoff].T @ (
        u[:, above_cutoff].T @ (labels - labels.mean()) / singular_values[above_cutoff]
    )
    return float(labels.mean() - feature_means @ weights), weights


def _best_splits(bin_weights: np.ndarray, bin_sums: np.ndarray) -> np.ndarray:
    """Return the last left-child bin of each node's best split. A node with no valid split routes all samples left."""
    left_weight = bin_weights.cumsum(axis=1)
    left_sum = bin_sums.cumsum(axis=1)
    right_weight = left_weight[:, -1:] - left_weight
    right_sum = left_sum[:, -1:] - left_sum
    split_scores = left_sum**2 / np.maximum(
        left_weight, 1
    ) + right_sum**2 / np.maximum(right_weight, 1)
    is_valid = (left_weight > 0) & (right_weight > 0)
    return np.where(
        is_valid.any(axis=1),
        np.where(is_valid, split_scores, -1).argmax(axis=1),
        bin_weights.shape[1],
    )


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Return at most ``bins - 1`` split thresholds, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    quantile_idx = np.searchsorted(
        distinct, np.sort(values)[np.arange(1, bins) * len(values) // bins]
    )
    return midpoints[np.unique(np.minimum(quantile_idx, len(midpoints) - 1))]


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
