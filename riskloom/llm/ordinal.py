"""Cumulative-link regression on sparse features: ``P(grade >= k) = sigmoid(weights . x - thresholds[k - 1])``."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MIN_FEATURE_ROWS = 2
L2_PENALTY = 1e-3
MAX_ITERATIONS = 1000
TOLERANCE = 1e-4
CELLS_AT_ONCE = 2**18


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``count`` rows and 32-bit feature hashes as columns."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


class OrdinalModel(NamedTuple):
    """One weight per sorted feature, shared by all grades, and an ascending threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, matrix: SparseRows) -> np.ndarray:
        """Return each row's tail probabilities ``P(grade >= k)`` for k = 1, 2 and so on."""
        return sigmoid(
            DesignMatrix(matrix, self.features).scores(self.weights)[:, None]
            - self.thresholds
        )


class DesignMatrix:
    """A sparse matrix over the given sorted features, stored in chunks to limit the memory used by products."""

    def __init__(self, matrix: SparseRows, features: np.ndarray):
        self.height = matrix.count
        self.width = len(features)
        self.stretches = []
        padded_features = np.append(features.astype(np.int64), -1)
        for start in range(0, len(matrix.rows), CELLS_AT_ONCE):
            chunk = slice(start, start + CELLS_AT_ONCE)
            columns = np.searchsorted(features, matrix.features[chunk]).astype(np.int32)
            is_known = padded_features[columns] == matrix.features[chunk]
            self.stretches.append(
                (
                    matrix.rows[chunk][is_known],
                    columns[is_known],
                    matrix.values[chunk][is_known],
                )
            )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        total = np.zeros(self.height)
        for rows, columns, values in self.stretches:
            total += np.bincount(rows, weights.take(columns) * values, self.height)
        return total

    def column_sums(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return the row-weighted sum of each column's values, or of their squares if ``squared``."""
        total = np.zeros(self.width)
        for rows, columns, values in self.stretches:
            total += np.bincount(
                columns,
                weights.take(rows) * (values**2 if squared else values),
                self.width,
            )
        return total


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    matrix: SparseRows, grades: np.ndarray, top_grade: int, sparsity: float
) -> OrdinalModel:
    """Fit the model by minimising the negative log-likelihood plus an L1 weight penalty of strength ``sparsity``.

    One featureless pseudo-observation is added per grade, so unobserved grades still have finite thresholds.
    """
    features, feature_counts = np.unique_counts(matrix.features)
    features, grades = features[feature_counts >= MIN_FEATURE_ROWS], np.append(
        grades, np.arange(top_grade + 1)
    )
    design = DesignMatrix(matrix._replace(count=len(grades)), features)
    n_features = len(features)
    # Scale the columns to similar norms, which makes the solver converge much faster.
    scale = np.sqrt(1 + design.column_sums(np.ones(len(grades)), squared=True)) ** -0.5

    def compute_thresholds(params):
        """Build ascending thresholds from an unconstrained first value and positive (softplus) increments."""
        return np.append(
            params[n_features], np.logaddexp(0, params[n_features + 1 :])
        ).cumsum()

    def objective(params):
        weights = params[:n_features]
        bounds = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = design.scores(weights * scale)
        lower_margin = scores - bounds[grades]
        upper_margin = bounds[grades + 1] - scores
        gap = np.diff(bounds)[grades]
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)), which stays accurate in the tails.
        gap_factor = np.maximum(-np.expm1(-gap), 1e-300)
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        gap_term = np.exp(-gap) / gap_factor
        threshold_grad = (
            np.bincount(grades, lower_term + gap_term)[1:]
            - np.bincount(grades, upper_term + gap_term)[:-1]
        )
        increment_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
            1, sigmoid(params[n_features + 1 :])
        )
        l2_grad = L2_PENALTY * weights * scale**2
        weight_grad = design.column_sums(upper_term - lower_term) * scale + l2_grad
        return loss + l2_grad @ weights / 2, np.append(weight_grad, increment_grad)

    params = minimise(objective, np.append(sparsity * scale, np.zeros(top_grade)))
    weights = params[:n_features] * scale
    return OrdinalModel(
        features[weights != 0], weights[weights != 0], compute_thresholds(params)
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], l1_penalty: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` plus ``l1_penalty . |params|`` with orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007).

    Stops once the relative improvement over ten iterations is below ``TOLERANCE``, or after ``MAX_ITERATIONS``.
    """
    params = np.zeros(len(l1_penalty))
    history = deque(maxlen=10)
    loss, grad = objective(params)
    recent_losses = deque([np.inf, loss], maxlen=11)
    for _ in range(MAX_ITERATIONS):
        grad_at_zero = np.sign(grad) * np.maximum(np.abs(grad) - l1_penalty, 0)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, grad + l1_penalty * np.sign(params)
        )
        if recent_losses[0] - loss < TOLERANCE * loss or not pseudo_grad.any():
            break
        direction = -_apply_inverse_hessian(history, pseudo_grad)
        direction[(params == 0) & (direction * pseudo_grad >= 0)] = 0
        orthant = np.sign(np.where(params == 0, -pseudo_grad, params))
        for step_size in 0.5 ** np.arange(40):
            trial_params = params + step_size * direction
            trial_params[(np.sign(trial_params) != orthant) & (l1_penalty > 0)] = 0
            trial_loss, trial_grad = objective(trial_params)
            trial_loss += l1_penalty @ np.abs(trial_params)
            if trial_loss <= loss + 1e-4 * pseudo_grad @ (trial_params - params):
                break
        param_delta = trial_params - params
        grad_delta = np.where(param_delta == 0, 0, trial_grad - grad)
        if param_delta @ grad_delta > 1e-12:
            history.append((param_delta, grad_delta))
        params = trial_params
        loss = trial_loss
        grad = trial_grad
        recent_losses.append(loss)
    return params


def _apply_inverse_hessian(history: deque, grad: np.ndarray) -> np.ndarray:
    """Multiply ``grad`` by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return grad / np.linalg.norm(grad)
    result, alphas = grad.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ result / (param_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - grad_delta @ result / (param_delta @ grad_delta)
        ) * param_delta
    return result
