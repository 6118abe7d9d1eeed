"""Gradient-boosted trees for binary classification with isotonic calibration, trained on a bounded sample."""

from dataclasses import dataclass

import numpy as np

N_TREES = 60
DEPTH = 3
LEARNING_RATE = 0.2
N_BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_WEIGHT = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. The root is node 1; node n has children 2n and 2n + 1."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds as the bias plus the sum of its leaf values."""
        tree_indices = np.arange(len(self.leaves))
        nodes = np.ones((len(samples), len(tree_indices)), np.intp)
        for _ in range(DEPTH):
            feature_values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (feature_values > self.thresholds[tree_indices, nodes])
        return self.bias + self.leaves[tree_indices, nodes - 2**DEPTH].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic calibration curve from log-odds (`knots`) to probabilities (`rates`)."""

    trees: BoostedTrees
    knots: np.ndarray
    rates: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        return np.interp(self.trees.log_odds(samples), self.knots, self.rates)


def fit_calibrated(
    samples: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    monotone_mask: np.ndarray,
) -> CalibratedTrees:
    """Fit trees on all samples and calibrate them on out-of-fold predictions.

    If all labels are identical, the predicted probability is always that label. With no labels, it is 0.
    """
    oof_scores = np.zeros(len(labels))
    for fold in np.unique(folds):
        in_fold = folds == fold
        oof_scores[in_fold] = fit_trees(
            samples[~in_fold], labels[~in_fold], monotone_mask
        ).log_odds(samples[in_fold])
    return CalibratedTrees(
        fit_trees(samples, labels, monotone_mask), *fit_isotonic(oof_scores, labels)
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, monotone_mask: np.ndarray
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Splits on `monotone_mask` features must favor higher values."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    ).T
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    shape = (N_TREES, 2**DEPTH)
    model = BoostedTrees(
        bias, np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape)
    )

    log_odds = np.full(len(labels), bias)
    for tree in range(N_TREES):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_indices = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(DEPTH):
            features, split_bins = _find_best_splits(
                bins, node_indices, n_nodes, residuals, hessians, monotone_mask
            )
            model.features[tree, n_nodes : 2 * n_nodes] = features
            model.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                features, split_bins
            ]
            node_indices = 2 * node_indices + (
                bins[np.arange(len(node_indices)), features[node_indices]]
                > split_bins[node_indices]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_indices, values, 2**DEPTH)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = LEARNING_RATE * residual_sums / (hessian_sums + L2_PENALTY)
        log_odds += model.leaves[tree, node_indices]
    return model


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators (PAVA) and return the knots and their fitted values."""
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    unique_scores, group_ids, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in zip(
        unique_scores.tolist(), np.bincount(group_ids, labels).tolist(), counts.tolist()
    ):
        min_score = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            min_score, _, previous_sum, previous_count = pools.pop()
            label_sum, count = label_sum + previous_sum, count + previous_count
        pools.append((min_score, score, label_sum, count))
    knots = {
        score: label_sum / count
        for min_score, max_score, label_sum, count in pools
        for score in (min_score, max_score)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return N_BINS upper bin edges at midpoints between distinct values, padded with at least one infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) >= N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, N_BINS - 1).astype(np.intp)
        ]
    return np.append(midpoints, np.full(N_BINS - len(midpoints), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    monotone_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left bin per node in a level. If no split has gain, all samples go left."""
    n_features = bins.shape[1]
    flat_indices = (
        (node_indices[:, None] * n_features + np.arange(n_features)) * N_BINS + bins
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.repeat(values, n_features), n_nodes * n_features * N_BINS
        )
        left_sums = histogram.reshape(n_nodes, n_features, N_BINS).cumsum(axis=2)
        return np.stack((left_sums, left_sums[..., -1:] - left_sums))

    residual_sums = compute_split_sums(residuals)
    hessian_sums = compute_split_sums(hessians)
    leaf_values = residual_sums / (hessian_sums + L2_PENALTY)
    is_valid = (hessian_sums >= MIN_LEAF_WEIGHT).all(axis=0) & (
        ~monotone_mask[:, None] | (leaf_values[1] > leaf_values[0])
    )
    is_valid[:, 0, -1] = True
    gain = np.where(
        is_valid, (residual_sums * leaf_values).sum(axis=0).round(9), -np.inf
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
