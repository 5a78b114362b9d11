"""Chebyshev-filtered subspace iteration for the leading eigenpairs of a small sparse scatter matrix.

Banded matrices have tightly clustered leading eigenvalues, so convergence takes thousands of
multiplications. A Spark job for each is too expensive, but their scatter matrices fit on the driver.
"""

import math
from typing import NamedTuple

import numpy as np

from matweave.solvers.iteration import ConvergenceError

_GUARD_VECTORS = 12
_TOLERANCE = 1e-12
_MAX_ROUNDS, _MAX_DEGREE = 500, 4096
# Cap the first vector's gain relative to the last per iteration, so the last is not lost to rounding.
_MAX_GAIN = 1e8


class SparseScatter(NamedTuple):
    """X'X - centre * centre', with X'X in COO format sorted by row. Every row must have a diagonal entry."""

    rows: np.ndarray
    cols: np.ndarray
    vals: np.ndarray
    centre: np.ndarray

    def leading_eigenpairs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` largest eigenvalues in descending order and their eigenvectors as columns."""
        dim = len(self.centre)
        row_offsets = np.searchsorted(self.rows, np.arange(dim))

        def apply_scatter(vectors: np.ndarray) -> np.ndarray:
            gram_products = [
                np.add.reduceat(self.vals * vector[self.cols], row_offsets)
                for vector in vectors.T
            ]
            return np.stack(gram_products, axis=1) - np.outer(
                self.centre, self.centre @ vectors
            )

        basis = np.random.default_rng(0).normal(
            size=(dim, min(dim, k + _GUARD_VECTORS))
        )
        degree = 1
        for _ in range(_MAX_ROUNDS):
            basis = np.linalg.qr(basis).Q
            products = apply_scatter(basis)
            ritz_values, rotation = (
                part[..., ::-1] for part in np.linalg.eigh(basis.T @ products)
            )
            basis, products = basis @ rotation, products @ rotation
            residual_norms = np.linalg.norm(products - basis * ritz_values, axis=0)
            if (
                residual_norms[:k]
                <= _TOLERANCE * (ritz_values[0] + self.centre @ self.centre)
            ).all():
                return ritz_values[:k].clip(0), basis[:, :k]
            # The polynomial stays in [-1, 1] from 0 to the smallest Ritz value and grows rapidly above it.
            half_width = max(ritz_values[-1], ritz_values[0] / _MAX_GAIN) / 2
            growth_rate = math.acosh(
                max(ritz_values[0] / half_width - 1, 1 + _TOLERANCE)
            )
            degree = min(
                2 * degree,
                _MAX_DEGREE,
                max(1, int(math.acosh(_MAX_GAIN) / growth_rate)),
            )
            prev_basis, basis = basis, products / half_width - basis
            for _ in range(degree - 1):
                prev_basis, basis = (
                    basis,
                    2 * (apply_scatter(basis) / half_width - basis) - prev_basis,
                )
        raise ConvergenceError(
            f"eigenvectors are not within {_TOLERANCE} after {_MAX_ROUNDS} rounds"
        )
