"""Regularised logistic regression on a small labelled sample, with dense or sparse features."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


Features = np.ndarray | SparseMatrix


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: Features) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: Features,
    labels: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LogisticModel:
    """Minimise the summed log loss plus `penalty / 2` times the squared L2 norm of the weights.

    The intercept uses 1% of that penalty, so it stays finite if there is only one class.
    With no training rows, all predicted probabilities are 0.5.
    """
    penalties = np.append(np.full(features.shape[1], penalty), penalty / 100)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params[:-1] + params[-1]
        loss = np.sum(sample_weight * (np.logaddexp(0, log_odds) - labels * log_odds))
        errors = sample_weight * (sigmoid(log_odds) - labels)
        grad = np.append(features.transpose() @ errors, errors.sum())
        return loss + penalties @ params**2 / 2, grad + penalties * params

    solution = _minimise(objective, np.zeros(len(penalties)))
    return LogisticModel(solution[:-1], float(solution[-1]))


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex function until convergence."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(grad, history)
        if -grad @ step <= _TOLERANCE * max(loss, 1):
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if trial[0] >= loss:
            return params
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
