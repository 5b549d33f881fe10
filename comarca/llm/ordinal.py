"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(weights . x - thresholds[k]).

All grades share one weight vector and differ only in their thresholds, which are increasing by construction.
"""

import dataclasses
from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclasses.dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row indices, column indices and values of non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. `vector` must have one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclasses.dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with shared weights and one threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and each k. Each row sums to its expected grade."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective`, which returns its value and gradient, with L-BFGS until the value stops decreasing."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / (1 + np.linalg.norm(gradient))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if not value - trial[0] > _TOLERANCE * (1 + abs(value)):
            return params + direction
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit a model to integer grades 0, 1, 2, ... by maximum likelihood, with an L2 (ridge) `penalty` on the weights."""
    num_features = features.shape[1]
    num_thresholds = int(grades.max(initial=0))
    features_t = features.transposed()

    def unpack_params(params: np.ndarray) -> OrdinalModel:
        gaps = np.logaddexp(0, params[num_features + 1 :])
        return OrdinalModel(
            params[:num_features],
            np.cumsum([*params[num_features : num_features + 1], *gaps]),
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        edges = np.array([-np.inf, *model.thresholds, np.inf])
        scores = features.times(model.weights)
        p_at_least = sigmoid(scores - edges[grades])
        p_above = sigmoid(scores - edges[grades + 1])
        likelihood = p_at_least - p_above + 1e-15
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(grades, lower, num_thresholds + 1)[1:]
            - np.bincount(grades, upper, num_thresholds + 1)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1], dtype=float)[::-1]
        gap_grad[1:] *= sigmoid(params[num_features + 1 :])
        weight_grad = features_t.times(upper - lower) + penalty * model.weights
        loss = penalty / 2 * model.weights @ model.weights - np.log(likelihood).sum()
        return loss, np.concatenate([weight_grad, gap_grad])

    return unpack_params(
        minimise_lbfgs(
            compute_loss_and_gradient, np.zeros(num_features + num_thresholds)
        )
    )
