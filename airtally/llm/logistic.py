"""Logistic regression on a bounded sample, with soft targets and a prior on the weights."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SparseRows":
        """Convert a dense matrix to sparse format."""
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    row_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimize the summed cross-entropy plus `penalty / 2` times the squared distance to `prior`.

    Targets are probabilities. Returns the prior if there are no rows. The optimizer is resilient
    backpropagation (Rprop), which needs no learning rate or feature scaling.
    """
    weights = prior.astype(float)
    step_sizes = np.full(len(prior), 0.1)
    prev_sign = np.zeros(len(prior))
    for _ in range(_MAX_ITERATIONS):
        errors = row_weights * (sigmoid(features.times(weights)) - targets)
        gradient = np.bincount(
            features.columns, features.values * errors[features.rows], len(prior)
        )
        gradient_sign = np.sign(gradient + penalty * (weights - prior))
        sign_product = gradient_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, gradient_sign)
        weights -= prev_sign * step_sizes
    return weights
