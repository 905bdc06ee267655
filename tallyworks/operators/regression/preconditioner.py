"""A preconditioner for least squares on monomials that preserves the minimum-norm solution."""

from __future__ import annotations

import numpy as np

from tallyworks.operators.regression.bases import Basis
from tallyworks.operators.regression.blocks import Blocks

_PANEL_SIZE = 512


class RowPreconditioner:
    """Applies the inverse of ``S.T @ S + shift * I``, where ``S`` holds the centred terms of the largest-norm rows.

    These rows account for the large eigenvalues. Since they come from the design matrix, conjugate gradient iterates
    stay in its row space, where the only solution is the minimum-norm one. ``max_rows`` affects the number of solver
    passes, but not the solution.
    """

    def __init__(self, blocks: Blocks, basis: Basis, degree: int, max_rows: int):
        def select_top_rows(*feature_blocks: np.ndarray) -> np.ndarray:
            features = np.hstack(feature_blocks)
            return features[:, np.argsort(-_squared_norms(features, degree))[:max_rows]]

        self._basis = basis
        self._features = blocks.reduce(
            lambda block: select_top_rows(block[:-1]),
            select_top_rows,
            max_rows * blocks.width,
        )
        norms = _squared_norms(self._features, degree)
        # The diagonal shift approximates the omitted rows and is always large enough to dominate rounding error.
        self._shift = 1e-12 * (norms.sum() + 1) + (
            0.01 * norms[-1] if len(norms) == max_rows else 0
        )
        self._factorise(degree)
        self._for_ones = self._solve(np.ones(len(norms)))

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        """Precondition the gradient using the Woodbury identity. Zero-sum multipliers implicitly centre the rows."""
        multipliers = self._solve(self._basis.combine(self._features, gradient))
        multipliers -= multipliers.sum() / self._for_ones.sum() * self._for_ones
        return (
            gradient - self._basis.correlate(self._features, multipliers)
        ) / self._shift

    def _factorise(self, degree: int) -> None:
        """Compute the Cholesky factor of the shifted Gram matrix in row panels, storing diagonal blocks inverted."""
        powers = np.cumprod([self._features] * degree, axis=0)
        self._panels: list[tuple[slice, np.ndarray, np.ndarray]] = []
        for start in range(0, powers.shape[2], _PANEL_SIZE):
            rows = slice(start, start + _PANEL_SIZE)
            panel_powers = powers[:, :, rows].transpose(0, 2, 1)
            off_diag = np.empty((panel_powers.shape[1], start))
            for columns, prev_off_diag, diag_inverse in self._panels:
                gram_block = _monomial_sums(panel_powers @ powers[:, :, columns])
                off_diag[:, columns] = (
                    gram_block - off_diag[:, : columns.start] @ prev_off_diag.T
                ) @ diag_inverse.T
            schur_complement = (
                _monomial_sums(panel_powers @ powers[:, :, rows])
                - off_diag @ off_diag.T
                + self._shift * np.eye(len(off_diag))
            )
            self._panels.append(
                (rows, off_diag, np.linalg.inv(np.linalg.cholesky(schur_complement)))
            )

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factorised system in place by forward and back substitution."""
        for rows, off_diag, diag_inverse in self._panels:
            rhs[rows] = diag_inverse @ (rhs[rows] - off_diag @ rhs[: rows.start])
        for rows, off_diag, diag_inverse in reversed(self._panels):
            rhs[rows] = rhs[rows] @ diag_inverse
            rhs[: rows.start] -= rhs[rows] @ off_diag
        return rhs


def _squared_norms(features: np.ndarray, degree: int) -> np.ndarray:
    return _monomial_sums(np.cumprod([features**2] * degree, axis=0).sum(axis=1))


def _monomial_sums(power_sums: np.ndarray) -> np.ndarray:
    """Compute the sum of all monomials up to a degree from power sums, using Newton's identities.

    For the element-wise product of two rows' features, this equals the inner product of their polynomial terms.
    """
    sums_by_degree = [1.0]
    for degree in range(1, len(power_sums) + 1):
        sums_by_degree.append(
            sum(
                power_sum * lower_sum
                for power_sum, lower_sum in zip(power_sums, sums_by_degree[::-1])
            )
            / degree
        )
    return sum(sums_by_degree[1:])
