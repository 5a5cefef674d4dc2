"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample and applied to whole batches.

MLlib would launch a Spark job for each level of each tree, even though the sample fits in a few megabytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, LEARNING_RATE = 48, 3, 0.2
_NUM_BINS = 96
_L2_PENALTY, _MIN_LEAF_ROWS = 1.0, 3
# Fraction of features sampled per tree, so a feature that separates the sample by chance cannot dominate.
_FEATURE_FRACTION = 0.6
# Weight of the uncalibrated probability in the score. It breaks ties where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class Forest:
    """Full binary trees in heap order. A sample takes the right branch when its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        total = np.full(len(samples), self.base)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), int)
            for _ in range(DEPTH):
                node = (
                    2 * node
                    + 1
                    + (samples[row_indices, features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


@dataclass(frozen=True)
class CalibratedForest:
    """A forest with an isotonic calibration curve that maps log odds (``knots``) to probabilities (``shares``)."""

    forest: Forest
    knots: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedForest:
        """Fit a forest and calibrate it on out-of-fold log odds."""
        forest = fit_forest(samples, labels)
        oof_log_odds = forest.log_odds(samples)
        for fold in np.unique(folds):
            if len(np.unique(labels[train_mask := folds != fold])) == 2:
                oof_log_odds[~train_mask] = fit_forest(
                    samples[train_mask], labels[train_mask]
                ).log_odds(samples[~train_mask])
        return cls(forest, *fit_isotonic(oof_log_odds, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = self.forest.log_odds(samples)
        return (1 - _RAW_SCORE_WEIGHT) * np.interp(
            log_odds, self.knots, self.shares
        ) + _RAW_SCORE_WEIGHT * _sigmoid(log_odds)


def fit_forest(samples: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    num_samples, num_features = samples.shape
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (num_samples - labels.sum() + 0.5))
    )
    split_shape = (TREES, 2**DEPTH - 1)
    forest = Forest(
        base_log_odds,
        np.zeros(split_shape, int),
        np.zeros(split_shape),
        np.zeros((TREES, 2**DEPTH)),
    )
    log_odds = np.full(num_samples, base_log_odds)
    rng = np.random.default_rng(0)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = _sigmoid(log_odds)
        grad_stats = (labels - probs, probs * (1 - probs), np.ones(num_samples))
        feature_subset = np.sort(
            rng.permutation(num_features)[
                : max(1, round(_FEATURE_FRACTION * num_features))
            ]
        )
        node = np.zeros(num_samples, int)
        for level in range(DEPTH):
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            gains = np.stack(
                [
                    _compute_split_gains(
                        node * _NUM_BINS + bins[:, i], grad_stats, 2**level
                    )
                    for i in feature_subset
                ],
                axis=1,
            )
            best_feature, best_bin = np.divmod(
                gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
            )
            features[level_nodes] = feature_subset[best_feature]
            thresholds[level_nodes] = np.where(
                gains.max(axis=(1, 2)) > 0,
                edges[feature_subset[best_feature], best_bin],
                np.inf,
            )
            node = 2 * node + (
                samples[np.arange(num_samples), features[level_nodes][node]]
                > thresholds[level_nodes][node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, stat, len(leaves)) for stat in grad_stats[:2]
        )
        leaves[:] = LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
        log_odds += leaves[node]
    return forest


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA). Return each pool's endpoints and positive rate, or zeros for empty input."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_values, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        endpoint: positives / count
        for low, high, positives, count in pools
        for endpoint in (low, high)
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``_NUM_BINS`` upper bin edges at midpoints between distinct values, padded with infinity."""
    unique_values = np.unique(column)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.concatenate([midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)])


def _compute_split_gains(
    bin_ids: np.ndarray, grad_stats: tuple[np.ndarray, ...], num_nodes: int
) -> np.ndarray:
    """Compute the loss reduction from splitting each node after each bin of one feature."""
    left = np.array(
        [
            np.bincount(bin_ids, stat, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for stat in grad_stats
        ]
    ).cumsum(2)
    parent = left[:, :, -1:]
    right = parent - left
    left_gain, right_gain, parent_gain = (
        sums[0] ** 2 / (sums[1] + _L2_PENALTY) for sums in (left, right, parent)
    )
    return np.where(
        np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS,
        left_gain + right_gain - parent_gain,
        0,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
