"""Newton's method for L2-regularised logistic regression.

The objective is ``C * sum(log loss) + sum(weights^2) / 2``. Coefficient vectors hold the weights
followed by the intercept, which is not penalised. Loss, gradient and Hessian are sums over rows, so
batches can be evaluated independently and summed.
"""

from __future__ import annotations

import numpy as np

# Convergence is quadratic, so the remaining error is roughly the square of this step size.
STEP_TOLERANCE = 1e-4
MAX_EVALUATIONS = 200


def design_matrix(
    values: np.ndarray, centers: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardize the values to z-scores and append an intercept column of ones."""
    design = np.ones((len(values), len(centers) + 1), order="F")
    np.subtract(values, centers, out=design[:, :-1])
    design[:, :-1] /= scales
    return design


def loss_terms(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, its gradient and its Hessian as one flat vector."""
    margin = design @ coefficients
    exp_neg_abs_margin = np.exp(-np.abs(margin))
    min_prob = exp_neg_abs_margin / (1 + exp_neg_abs_margin)
    loss = np.log1p(exp_neg_abs_margin).sum() + np.abs(margin) @ (
        (margin > 0) != labels
    )
    gradient = (np.where(margin > 0, 1 - min_prob, min_prob) - labels) @ design
    weighted_design = design * np.sqrt(min_prob * (1 - min_prob))[:, None]
    return np.concatenate(
        [[loss], gradient, (weighted_design.T @ weighted_design).ravel()]
    )


class NewtonSearch:
    """Newton solver. Call ``advance`` with ``loss_terms`` at ``coefficients`` until ``done``."""

    def __init__(
        self, initial_coefficients: np.ndarray, n_rows: int, inverse_penalty: float
    ) -> None:
        self.coefficients = initial_coefficients
        self.done = False
        # The all-zero model is the first accepted point; a worse start backtracks toward it.
        self.objective = inverse_penalty * n_rows * np.log(2)
        self._accepted = np.zeros_like(initial_coefficients)
        self._inverse_penalty = inverse_penalty
        self._penalised = np.append(np.ones(len(initial_coefficients) - 1), 0)
        self._evaluations = 0

    def advance(self, terms: np.ndarray) -> None:
        self._evaluations += 1
        if self._evaluations > MAX_EVALUATIONS:
            raise ArithmeticError("logistic regression did not converge")
        size = len(self.coefficients)
        loss, gradient, hessian = np.split(self._inverse_penalty * terms, [1, 1 + size])
        weights = self._penalised * self.coefficients
        objective = loss[0] + weights @ weights / 2
        if not objective <= self.objective * (1 + 1e-12):
            self.coefficients = (self._accepted + self.coefficients) / 2
            return
        gradient = gradient + weights
        step = np.linalg.solve(
            hessian.reshape(size, size) + np.diag(self._penalised), gradient
        )
        self._accepted, self.objective = self.coefficients, objective
        self.coefficients = self.coefficients - step
        if np.abs(step).max() < STEP_TOLERANCE:
            self.objective = float(objective - gradient @ step / 2)
            self.done = True


def minimise(
    design: np.ndarray, labels: np.ndarray, inverse_penalty: float
) -> NewtonSearch:
    """Run Newton's method on one batch of rows and return the converged solver."""
    solver = NewtonSearch(np.zeros(design.shape[1]), len(labels), inverse_penalty)
    while not solver.done:
        solver.advance(loss_terms(design, labels, solver.coefficients))
    return solver
