"""Gradient boosting with oblivious trees, for binary classification on a few dozen numeric features.

All nodes at the same depth of a tree share one split, so the whole ensemble is evaluated with a few array operations.
"""

import dataclasses

import numpy as np

from comarca.llm.ordinal import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclasses.dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with a split feature and threshold per tree and level, and a log-odds contribution per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        leaf_indices = (samples[:, self.features] > self.cuts) @ 2 ** np.arange(
            self.cuts.shape[1]
        )
        return sigmoid(
            self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)
        )


def _find_best_split(
    binned: np.ndarray,
    leaf_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    shape = (leaf_indices.max() + 1, binned.shape[1], _NUM_BINS)
    histogram_indices = (
        (leaf_indices[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + binned
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + _LEAF_L2_PENALTY) + (
        cum_residual[..., -1:] - cum_residual
    ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _LEAF_L2_PENALTY)
    return np.unravel_index(gain.sum(axis=0).argmax(), shape[1:])


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble by minimizing logistic loss, with one Newton step per tree."""
    bin_edges = np.quantile(
        samples, np.arange(_NUM_BINS) / (_NUM_BINS - 1), axis=0, method="lower"
    ).T
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    model = BoostedTrees(
        np.zeros((num_trees, depth), int),
        np.zeros((num_trees, depth)),
        np.zeros((num_trees, 2**depth)),
    )
    logits = np.zeros(len(samples))
    for tree in range(num_trees):
        probabilities, leaf_indices = sigmoid(logits), np.zeros(len(samples), int)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        for level in range(depth):
            feature, split_bin = _find_best_split(
                binned, leaf_indices, residuals, hessians
            )
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            leaf_indices += (binned[:, feature] > split_bin) * 2**level
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, values, 2**depth)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
        )
        logits += model.leaves[tree, leaf_indices]
    return model


def threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest score threshold, at least 0.5, that achieves `target_precision` on held-out labels."""
    for threshold in np.unique([0.5, *scores[scores > 0.5]]):
        if (
            selected_labels := labels[scores > threshold]
        ).sum() >= target_precision * len(selected_labels):
            break
    return float(threshold)
