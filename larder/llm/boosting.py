"""Gradient-boosted trees with isotonic calibration, for a sample that fits in memory."""

from typing import NamedTuple

import numpy as np

NUM_BINS = 32
LEARNING_RATE = 0.2
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5


class TreeEnsemble(NamedTuple):
    """Complete binary trees in heap order, one per row. Values above a split threshold go right."""

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of each sample, traversing all trees at once."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.cuts.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_indices, nodes])
        return self.prior + self.leaves[tree_indices, nodes - num_internal_nodes].sum(
            axis=1
        )


class CalibratedClassifier(NamedTuple):
    """One tree ensemble per fold, and an isotonic mapping from margins to probabilities."""

    folds: list[TreeEnsemble]
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        margins = np.mean(
            [ensemble.margins(samples) for ensemble in self.folds], axis=0
        )
        return np.interp(margins, self.knots, self.levels)


def fit_classifier(
    samples: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    trees: int,
    depth: int,
) -> CalibratedClassifier:
    """Fit one ensemble per held-out fold, and calibrate on the out-of-fold margins."""
    margins, ensembles = np.zeros(len(samples)), []
    for fold in np.unique(fold_ids) if len(fold_ids) else [0]:
        holdout_mask = fold_ids == fold
        ensembles.append(
            fit_trees(samples[~holdout_mask], labels[~holdout_mask], trees, depth)
        )
        margins[holdout_mask] = ensembles[-1].margins(samples[holdout_mask])
    return CalibratedClassifier(ensembles, *fit_isotonic(margins, labels))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_internal_nodes = 2**depth - 1
    features = np.zeros((trees, num_internal_nodes), np.int64)
    thresholds = np.full((trees, num_internal_nodes), np.inf)
    model = TreeEnsemble(
        prior, features, thresholds, np.zeros((trees, num_internal_nodes + 1))
    )
    if not len(samples):
        return model
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    margins = np.full(len(samples), prior)
    for tree in range(trees):
        probs = 1 / (1 + np.exp(-margins))
        derivatives = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, width, derivatives
            )
            features[tree, width - 1 : 2 * width - 1] = split_features
            thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, derivative, num_internal_nodes + 1)
            for derivative in derivatives
        )
        model.leaves[tree] = LEARNING_RATE * grad_sum / (hess_sum + L2_REGULARIZATION)
        margins += model.leaves[tree, nodes]
    return model


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators; return the knots and fitted values."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    pool_stats = np.array(pools or [(0.0, 0.0, 0.0, 1.0)])
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between values. The last is infinite (no split)."""
    values = np.unique(column).astype(np.float64)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, NUM_BINS).round().astype(int)]


def _find_best_splits(
    binned: np.ndarray, nodes: np.ndarray, width: int, derivatives: tuple
) -> tuple:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + nodes * NUM_BINS
    grad_sum, hess_sum = (
        np.array(
            [
                np.bincount(column, derivative, width * NUM_BINS)
                for column in histogram_indices
            ]
        )
        .reshape(-1, width, NUM_BINS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    left_score = grad_sum**2 / (hess_sum + L2_REGULARIZATION)
    right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + L2_REGULARIZATION
    )
    # Round so that ties go to the first feature rather than depending on floating-point error.
    gains = (
        (left_score + right_score - left_score[..., -1:])
        .round(6)
        .transpose(1, 0, 2)
        .reshape(width, -1)
    )
    return np.divmod(
        np.where(gains.max(axis=1) > MIN_GAIN, gains.argmax(axis=1), NUM_BINS - 1),
        NUM_BINS,
    )
