"""Sparse logistic regression with a counterfactual logit pairing penalty."""

import warnings
from typing import NamedTuple

import numpy as np

_POWER_ITERATIONS = 20


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pairing_weight: float,
    l1_penalty: float = 0.5,
    l2_penalty: float = 0.01,
    tolerance: float = 1e-4,
    max_steps: int = 20_000,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression model and return its non-negative weights and its bias.

    Minimises the sum of the log loss on `examples`, `pairing_weight` times the squared logit of
    each row of `pair_diffs`, and L1 (lasso) and L2 (ridge) penalties. Uses accelerated projected
    gradient descent with diagonal preconditioning, restarting momentum on overshoot.
    """
    examples_t = examples.transposed()
    pair_diffs_t = pair_diffs.transposed()

    def compute_gradient(residuals: np.ndarray, params: np.ndarray) -> np.ndarray:
        pairing_grad = 2 * pairing_weight * pair_diffs_t.times(pair_diffs.times(params))
        return (
            np.append(examples_t.times(residuals) + pairing_grad, residuals.sum())
            + l2_penalty * params
        )

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return examples.times(params) + params[-1]

    # The second derivative of the logistic loss is at most 1/4, which bounds the safe step size.
    hessian_diag = _squared_row_norms(
        examples_t
    ) / 4 + 2 * pairing_weight * _squared_row_norms(pair_diffs_t)
    hessian_diag = np.append(hessian_diag, len(labels) / 4) + l2_penalty
    eigenvector = np.random.default_rng(0).random(len(hessian_diag))
    for _ in range(_POWER_ITERATIONS):
        eigenvector /= np.linalg.norm(eigenvector)
        eigenvector = (
            compute_gradient(compute_logits(eigenvector) / 4, eigenvector)
            / hessian_diag
        )
    step_sizes = 0.9 / (np.linalg.norm(eigenvector) * hessian_diag)

    params = lookahead = np.zeros(len(hessian_diag))
    momentum = 0
    for _ in range(max_steps):
        updated = lookahead - step_sizes * compute_gradient(
            sigmoid(compute_logits(lookahead)) - labels, lookahead
        )
        updated[:-1] = np.maximum(updated[:-1] - l1_penalty * step_sizes[:-1], 0)
        if (
            max(np.abs(updated - params).max(), np.abs(updated - lookahead).max())
            < tolerance
        ):
            break
        momentum = (
            0
            if ((lookahead - updated) / step_sizes) @ (updated - params) > 0
            else momentum + 1
        )
        params, lookahead = updated, updated + momentum / (momentum + 3) * (
            updated - params
        )
    else:
        warnings.warn(
            f"The classifier has not converged in {max_steps} steps", stacklevel=2
        )
    return updated[:-1], float(updated[-1])


def _squared_row_norms(matrix: SparseRows) -> np.ndarray:
    return np.bincount(matrix.rows, matrix.values**2, matrix.shape[0])
