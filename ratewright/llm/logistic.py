"""Sparse logistic regression on a bounded sample, used for each model in a classifier chain."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

_L1_PENALTY = 0.1
_L2_PENALTY = 0.02
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 40

# Convergence tolerance: the minimum relative decrease in loss per step.
_MIN_IMPROVEMENT = 1e-6

# Pseudo-count of negative examples, so that a model with no training data flags no text.
_PRIOR_NEGATIVES = 0.5


@dataclass(frozen=True)
class SparseRows:
    """A non-negative sparse matrix in coordinate (COO) format.

    The last ``n_links`` columns hold probabilities predicted by earlier models in the chain.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]
    n_links: int = 0

    def with_link(self, probabilities: np.ndarray) -> "SparseRows":
        """Return a copy with ``probabilities`` appended as the last column."""
        n_rows, n_columns = self.shape
        return SparseRows(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_columns)]),
            np.concatenate([self.values, probabilities]),
            (n_rows, n_columns + 1),
            self.n_links + 1,
        )

    def narrowed(self, column_mask: np.ndarray) -> "SparseRows":
        """Select columns by a boolean mask. Columns past the end of the mask are always kept."""
        column_mask = np.pad(
            column_mask, (0, self.shape[1] - len(column_mask)), constant_values=True
        )
        entry_indices = np.flatnonzero(column_mask[self.columns])
        column_map = np.cumsum(column_mask) - 1
        entries = (
            self.rows[entry_indices],
            column_map[self.columns[entry_indices]],
            self.values[entry_indices],
        )
        return SparseRows(
            *entries, (self.shape[0], int(column_mask.sum())), self.n_links
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def predict(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row. The last weight is the intercept."""
    return _sigmoid(features.times(weights) + weights[-1])


def fit_logistic(
    features: SparseRows, targets: np.ndarray, sample_weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit an elastic-net logistic regression and return its weights, with the intercept last.

    Text feature weights are constrained to be non-negative, so adding harmless words cannot offset
    a toxic one. Weights on earlier models' probabilities are unconstrained, since categories may be
    negatively correlated. Rows are weighted by ``sample_weights``, and NaN targets are ignored.
    """
    is_bounded = np.arange(features.shape[1] + 1) < features.shape[1] - features.n_links
    l1_penalties = _L1_PENALTY * is_bounded
    row_weights = np.where(np.isnan(targets), 0.0, sample_weights)
    targets, squared_features = np.nan_to_num(targets), replace(
        features, values=features.values**2
    )

    def evaluate_loss(weights: np.ndarray) -> _LossEvaluation:
        margins = features.times(weights) + weights[-1]
        intercept = weights[-1]
        loss = row_weights @ (np.logaddexp(0, margins) - targets * margins)
        loss += _PRIOR_NEGATIVES * np.logaddexp(0, intercept)
        loss += l1_penalties @ weights + _L2_PENALTY * weights @ weights / 2

        probs = _sigmoid(margins)
        residuals = row_weights * (probs - targets)
        variances = row_weights * probs * (1 - probs)
        intercept_gradient = residuals.sum() + _PRIOR_NEGATIVES * _sigmoid(intercept)
        gradient = (
            np.append(features.transposed_times(residuals), intercept_gradient)
            + l1_penalties
        )
        hessian_diag = np.append(
            squared_features.transposed_times(variances), variances.sum()
        )
        return _LossEvaluation(
            weights, loss, gradient + _L2_PENALTY * weights, hessian_diag + _L2_PENALTY
        )

    return _minimize(evaluate_loss, lowest=np.where(is_bounded, 0, -np.inf))


class _LossEvaluation(NamedTuple):
    weights: np.ndarray
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def _minimize(
    evaluate_loss: Callable[[np.ndarray], _LossEvaluation], lowest: np.ndarray
) -> np.ndarray:
    """Run projected L-BFGS from zero, with ``lowest`` as the lower bound of each weight."""
    current, history = evaluate_loss(np.zeros(len(lowest))), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    while True:
        is_free = (current.weights > lowest) | (current.slope < 0)
        direction = _lbfgs_direction(
            current, [(s * is_free, y * is_free) for s, y in history], is_free
        )
        step_sizes = 0.5 ** np.arange(_MAX_LINE_SEARCH_STEPS)
        trials = (
            evaluate_loss(np.maximum(current.weights - x * direction, lowest))
            for x in step_sizes
        )
        accepted = next(
            (trial for trial in trials if trial.loss < current.loss), current
        )
        if current.loss - accepted.loss > _MIN_IMPROVEMENT * current.loss:
            history.append(
                (accepted.weights - current.weights, accepted.slope - current.slope)
            )
        elif history:
            history.clear()
        else:
            return accepted.weights
        current = accepted


def _lbfgs_direction(
    current: _LossEvaluation,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    is_free: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion.

    ``history`` holds recent ``(s, y)`` pairs: the change in weights and the change in gradient.
    """
    pairs = [(s, y) for s, y in history if s @ y > 0]
    direction, alphas = current.slope * is_free, []
    for s, y in reversed(pairs):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    direction = direction / current.curvature
    for s, y in pairs[-1:]:
        direction *= s @ y / (y @ (y / current.curvature))
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
