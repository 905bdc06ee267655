"""Convert orthonormal basis weights to slopes on the raw monomials, whose norm the fit minimises.

Slopes are not unique, because adding a polynomial that vanishes on all rows leaves the fitted values unchanged. They
are determined by the weights plus one *free parameter* for each term that contains a vanishing polynomial.
The map is applied factor by factor, with time and memory linear in the number of terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyworks.operators.regression.bases import (
    GroupedBasis,
    Polynomial,
    ProductBasis,
    ProductPlan,
    index_factors,
)


class SlopeMap:
    """Linear map from a parameter vector (basis weights followed by ``n_free`` free parameters) to the slopes."""

    def __init__(self, basis: GroupedBasis, groups: list[list[Polynomial]]):
        plan = ProductPlan.of(index_factors(groups), basis.rest.degree)

        def expand_products(values: np.ndarray) -> np.ndarray:
            terms = np.ones((plan.by_degree[-1].stop, 1), np.uint64)
            plan.fill(terms, values.astype(np.uint64)[:, None])
            return terms[:, 0]

        # Hash each term as the product, modulo 2**64, of random odd codes assigned to its polynomials.
        vanishes = np.array(
            [polynomial.vanishes for group in groups for polynomial in group], bool
        )
        hash_codes = (
            np.random.default_rng(0).integers(
                2**63, size=len(vanishes), dtype=np.uint64
            )
            * 2
            + 1
        )
        term_keys = expand_products(hash_codes)
        order = np.argsort(term_keys)
        self._weighted = order[
            np.searchsorted(term_keys[order], basis.terms(hash_codes[~vanishes]))
        ]
        self._free = np.setdiff1d(np.arange(len(term_keys)), self._weighted)
        self.n_free = len(self._free)

        self._grids = []
        group_ids = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
        for group_id, group in enumerate(groups):
            in_group = group_ids == group_id
            column_indices = (
                expand_products(1 + in_group * in_group.cumsum()).astype(np.int64) - 1
            )
            self._grids.append(
                _TermGrid.of(
                    expand_products(np.where(in_group, 1, hash_codes)),
                    column_indices,
                    len(group) + 1,
                )
            )
        matrix_pairs = [
            _change_of_basis_matrices(basis.rest, group) for group in groups
        ]
        self._kept, self._vanishing = (
            [pair[i] for pair in matrix_pairs] for i in (0, 1)
        )

    def slopes(self, params: np.ndarray) -> np.ndarray:
        """Return the slopes in internal order. The first entry is the intercept, zeroed to exclude it from the norm."""
        coeffs = np.zeros(len(params))
        coeffs[self._weighted] = params[: len(self._weighted)]
        self._change(coeffs, self._kept)[self._free] = params[len(self._weighted) :]
        self._change(coeffs, self._vanishing)[0] = 0
        return coeffs

    def norm_gradient(self, params: np.ndarray) -> np.ndarray:
        """Return the gradient of half the slopes' squared norm with respect to ``params``."""
        gradient = self._change(
            self.slopes(params), (matrix.T for matrix in self._vanishing)
        )
        free_gradient = gradient[self._free]
        return np.concatenate(
            [
                self._change(gradient, (matrix.T for matrix in self._kept))[
                    self._weighted
                ],
                free_gradient,
            ]
        )

    def weights_with_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Return the weights at which :meth:`norm_gradient` is ``gradient`` for weights and 0 for free parameters."""
        inverses = [
            np.linalg.inv(retained @ vanishing)
            for retained, vanishing in zip(self._kept, self._vanishing)
        ]
        coeffs = np.zeros(len(self._weighted) + self.n_free)
        coeffs[self._weighted[1:]] = gradient[1:]
        self._change(
            self._change(coeffs, (inverse.T for inverse in inverses)), inverses
        )[0] = 0
        return coeffs[self._weighted]

    def _change(self, coeffs: np.ndarray, matrices: Iterable[np.ndarray]) -> np.ndarray:
        """Apply one change-of-basis matrix per factor to the coefficients, in place."""
        for grid, matrix in zip(self._grids, matrices):
            cells = np.zeros(grid.shape)
            cells.ravel()[grid.cells] = coeffs[grid.terms]
            coeffs[grid.terms] = (cells @ matrix).ravel()[grid.cells]
        return coeffs


@dataclass(frozen=True)
class _TermGrid:
    """Matrix layout of the terms for one factor.

    There is one column per polynomial of that factor, plus column 0 for terms without it, and one row per
    combination of the other factors.
    """

    terms: np.ndarray
    cells: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, row_keys: np.ndarray, column_indices: np.ndarray, width: int
    ) -> _TermGrid:
        """Build the grid, excluding terms whose other factors already reach the maximum degree."""
        term_indices = np.flatnonzero(np.isin(row_keys, row_keys[column_indices > 0]))
        distinct_keys, row_indices = np.unique(
            row_keys[term_indices], return_inverse=True
        )
        return cls(
            term_indices,
            row_indices * width + column_indices[term_indices],
            (len(distinct_keys), width),
        )


def _change_of_basis_matrices(
    basis: ProductBasis, group: list[Polynomial]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose rows express a factor's polynomials in terms of a constant and the raw powers.

    The first covers the polynomials retained in the basis. The second covers the vanishing ones, orthonormalised
    so that the free parameters converge quickly. In both, the remaining rows are identity rows.
    """
    index_by_power = {
        (polynomial.feature, polynomial.degree): i
        for i, polynomial in enumerate(group, 1)
    }
    power_indices = [
        (degree - 1) * len(basis.centre) + feature for feature, degree in index_by_power
    ]
    centred = np.zeros((len(group), len(group) + 1))
    centred[:, 0] = -basis.power_means[power_indices]
    for row, (feature, degree) in zip(centred, index_by_power):
        for k in range(degree + 1):
            row[index_by_power.get((feature, k), 0)] += math.comb(degree, k) * (
                -basis.centre[feature]
            ) ** (degree - k)
    raw_coeffs = (
        np.array([polynomial.recipe[power_indices] for polynomial in group]) @ centred
    )
    vanishes = np.array([polynomial.vanishes for polynomial in group])
    retained = np.eye(len(group) + 1)
    vanishing = np.eye(len(group) + 1)
    retained[1:][~vanishes], vanishing[1:][vanishes] = (
        raw_coeffs[~vanishes],
        np.linalg.qr(raw_coeffs[vanishes].T).Q.T,
    )
    return retained, vanishing
