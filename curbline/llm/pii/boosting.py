"""Gradient-boosted trees (Friedman, 2001), trained on a bounded sample and evaluated as a SQL expression."""

from typing import NamedTuple

import numpy as np

from curbline.llm.kernels.logistic import sigmoid


class ObliviousTree(NamedTuple):
    """A decision tree with one ``feature > threshold`` split per level. Each split sets one bit of the leaf index."""

    tests: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to the log odds of each row."""
        return np.array(self.leaves)[_compute_leaf_indices(features, self.tests)]

    def sql(self, features: str) -> str:
        """Return the SQL equivalent of :meth:`predict` for the array expression ``features``."""
        bits = [
            f"if({features}[{index}] > {threshold}, {1 << level}, 0)"
            for level, (index, threshold) in enumerate(self.tests)
        ]
        return f"array({', '.join(f'{leaf}D' for leaf in self.leaves)})[{' + '.join(bits)}]"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 48,
    depth: int = 5,
    learning_rate: float = 0.4,
    ridge: float = 2.0,
) -> list[ObliviousTree]:
    """Fit ``num_trees`` trees by Newton boosting on the logistic loss. Their outputs sum to the predicted log odds."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        p = sigmoid(log_odds)
        residuals, hessians, splits = labels - p, p * (1 - p), ()
        for _ in range(depth):
            leaf_indices = _compute_leaf_indices(features, splits)
            gains = [
                _compute_split_gains(
                    leaf_indices, bin_indices, residuals, hessians, ridge
                )
                for _, bin_indices in feature_bins
            ]
            best_feature = int(np.argmax([gain.max() for gain in gains]))
            best_bin = gains[best_feature].argmax()
            splits += (
                (
                    best_feature,
                    int(feature_bins[best_feature][0][best_bin : best_bin + 2].mean()),
                ),
            )
        residual_sums, hessian_sums = (
            np.bincount(_compute_leaf_indices(features, splits), values, 1 << depth)
            for values in (residuals, hessians)
        )
        trees.append(
            ObliviousTree(
                splits,
                tuple(
                    (learning_rate * residual_sums / (hessian_sums + ridge))
                    .round(4)
                    .tolist()
                ),
            )
        )
        log_odds += trees[-1].predict(features)
    return trees


def _compute_leaf_indices(
    features: np.ndarray, splits: tuple[tuple[int, int], ...]
) -> np.ndarray:
    bits = (
        (features[:, index] > threshold) << level
        for level, (index, threshold) in enumerate(splits)
    )
    return sum(bits, np.zeros(len(features), np.int64))


def _compute_split_gains(
    leaf_indices: np.ndarray,
    bin_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Return the loss reduction, up to a constant, from splitting all leaves after each distinct feature value."""
    num_leaves = leaf_indices.max() + 1
    num_bins = bin_indices.max() + 1
    cum_residuals, cum_hessians = (
        np.bincount(
            leaf_indices * num_bins + bin_indices, values, num_leaves * num_bins
        )
        .reshape(num_leaves, num_bins)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    return (
        cum_residuals**2 / (cum_hessians + ridge)
        + (cum_residuals[:, -1:] - cum_residuals) ** 2
        / (cum_hessians[:, -1:] - cum_hessians + ridge)
    ).sum(axis=0)
