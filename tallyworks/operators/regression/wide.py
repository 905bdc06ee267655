"""Polynomial least squares with more terms than a matrix of moments can hold.

Preconditioned conjugate gradients need only one product with that matrix per pass, which tasks compute from their
rows. There is no limit on the passes: a fit is returned once its gradient, taken anew from all rows, has shrunk to
``tolerance`` times that of the empty model. Where the rows don't fix the fit, it has the smallest slopes on the
monomials, whichever basis it was found in.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.operators.regression.bases import (
    Basis,
    GroupedBasis,
    Polynomial,
    ProductBasis,
    centred_powers,
    build_orthonormal_polynomials,
)
from tallyworks.operators.regression.blocks import Blocks
from tallyworks.operators.regression.moments import Moments, compute_grouped_moments
from tallyworks.operators.regression.preconditioner import RowPreconditioner
from tallyworks.operators.regression.slopes import SlopeMap
from tallyworks.session import broadcast_with_code

LinearMap = Callable[[np.ndarray], np.ndarray]

GRADIENT_TOLERANCE = 1e-6
# The preconditioner's triangular factor for this many rows takes 256 MB.
PRECONDITIONER_ROWS = 8_192

# The calls that each pattern takes cost about as much as this many terms.
_PATTERN_OVERHEAD = 24_000
# A random probe has about 1 in every direction. Less than this is left of it only if the rows fix all of them.
_PROBE_SCALE = 1e-3
# A direction is idle once it moves the gradient by less than this fraction of what a usual one does.
_NULL_SPACE_TOLERANCE = 1e-11
_MIN_SLOPE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class WidePolynomialModel:
    """A weighted sum of basis terms, the passes that it took, and the relative ``gradient`` that is left."""

    features: Sequence[str]
    degree: int
    basis: Basis
    intercept: float
    weights: np.ndarray
    passes: int
    gradient: float
    damping: float

    def predict_block(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + self.basis.combine(features, self.weights)


class WideDesign:
    """Training rows that are checkpointed once, for fits of any degree up to ``max_degree``.

    ``linear`` holds the moments of the features and the label.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        linear: Moments,
        max_degree: int,
        preconditioner_rows: int = PRECONDITIONER_ROWS,
    ):
        self._features = list(features)
        self._linear = linear
        self._max_degree = max_degree
        self._preconditioner_rows = preconditioner_rows
        self._rows = Blocks.of(df, [*features, label])
        self._checkpoint: Blocks | None = None

    def is_nearly_square(self, degree: int) -> bool:
        """Whether the rows are within a factor of two of the independent terms, and too many to factorise."""
        rows = self._linear.n
        terms = self._orthonormal(degree)[0].size
        return rows > self._preconditioner_rows and terms / 2 < rows < 2 * terms

    def fit(
        self, degree: int, tolerance: float = GRADIENT_TOLERANCE
    ) -> WidePolynomialModel:
        """Least squares on all terms up to the degree. The number of rows chooses the way, and not the result.

        Few rows are their own best preconditioner. With many it is an orthonormal basis: the more rows, the fewer
        passes. A random probe shares those passes, and shows whether some direction is *idle*, which is to say
        without effect on any row, as the product of two levels that never meet is. Only then is there more to do.
        """
        basis, groups = self._orthonormal(degree)
        if self._linear.n < max(
            basis.size, min(2 * basis.size, self._preconditioner_rows + 1)
        ):
            return self.smallest_norm_fit(
                ProductBasis.monomials(len(self._features), degree), degree, tolerance
            )
        equations = _NormalEquations(
            self._stored_rows(basis.pattern), basis, self._linear
        )
        weights = np.zeros(basis.size)
        if first := _l2_norm(equations.target):
            probe = np.append(0.0, np.random.default_rng(0).normal(size=basis.size - 1))
            echo = equations.times(probe)
            scale = first / _l2_norm(echo)
            targets = np.array([equations.target, scale * echo])
            weights, recovered = _conjugate_gradients(
                equations.times, targets, tolerance * first
            )
            if equations.has_idle_part(probe - recovered / scale):
                weights = _minimise_slope_norm(
                    weights, equations, SlopeMap(basis, groups), tolerance
                )
        solution = _solve_with_restarts(
            equations.times, equations.gradient, equations.target, weights, tolerance
        )
        return self._model(degree, equations, *solution)

    def smallest_norm_fit(
        self, monomials: Basis, degree: int, tolerance: float
    ) -> WidePolynomialModel:
        """Least squares on monomials, of which only those that are zero in every row may be left out."""
        precondition = RowPreconditioner(
            self._stored_rows(), monomials, degree, self._preconditioner_rows
        )
        equations = _NormalEquations(self._stored_rows(), monomials, self._linear)
        start = np.zeros(monomials.size)
        solution = _solve_with_restarts(
            equations.times,
            equations.gradient,
            equations.target,
            start,
            tolerance,
            precondition,
        )
        return self._model(degree, equations, *solution)

    def damped_fit(
        self, degree: int, damping: float, tolerance: float = GRADIENT_TOLERANCE
    ) -> WidePolynomialModel:
        """Minimise the mean squared error plus ``damping`` times the squared weights of the orthonormal terms.

        Those add up to the variance that the predictions would have if the features were independent. A direction in
        which the rows vary as much as that shrinks by the fraction ``damping``. One in which they hardly vary, and
        which plain least squares would blow up, fades out.
        """
        basis = self._orthonormal(degree)[0]
        penalty = damping * self._linear.n
        equations = _NormalEquations(
            self._stored_rows(basis.pattern), basis, self._linear
        )
        solution = _solve_with_restarts(
            lambda direction: equations.times(direction) + penalty * direction,
            lambda weights: equations.gradient(weights) - penalty * weights,
            equations.target,
            np.zeros(basis.size),
            tolerance,
        )
        return self._model(degree, equations, *solution, damping)

    @cached_property
    def _powers(self) -> Moments:
        centre = self._linear.mean[:-1]
        highest = self._max_degree
        return compute_grouped_moments(
            self._rows,
            lambda b: centred_powers(b[:-1], centre, highest),
            len(centre) * highest,
        )[0]

    @cached_property
    def _polynomials(self) -> tuple[list[list[Polynomial]], list[list[Polynomial]]]:
        """Those of the features by whose patterns the rows are grouped, and those of the others."""
        groups = build_orthonormal_polynomials(
            self._linear, self._powers, self._max_degree
        )
        groups.sort(
            key=lambda group: math.log(_count_distinct_values(group)) / len(group)
        )
        n_shared = _count_shared(groups, self._linear.n, self._max_degree)
        return groups[:n_shared], groups[n_shared:]

    def _orthonormal(self, degree: int) -> tuple[GroupedBasis, list[list[Polynomial]]]:
        shared, rest = (
            [[p for p in group if p.degree <= degree] for group in part]
            for part in self._polynomials
        )
        pattern = [
            polynomial.feature
            for group in shared
            for polynomial in group
            if polynomial.degree == 1
        ]
        parts = (
            ProductBasis.orthonormal(part, self._linear, self._powers, degree)
            for part in (shared, rest)
        )
        return GroupedBasis(pattern, *parts), shared + rest

    def _stored_rows(self, pattern: Sequence[int] = ()) -> Blocks:
        self._checkpoint = (
            self._checkpoint
            or self._rows.clustered(pattern, self._linear.n).materialized()
        )
        return self._checkpoint

    def _model(
        self,
        degree: int,
        equations: _NormalEquations,
        weights: np.ndarray,
        left: float,
        damping: float = 0.0,
    ) -> WidePolynomialModel:
        fit = equations.basis, equations.intercept(weights), weights
        return WidePolynomialModel(
            self._features, degree, *fit, equations.passes, left, damping
        )


class _NormalEquations:
    """``X.T @ X @ weights = target`` for the centred terms and label, which leaves the intercept out.

    The basis, whose size follows the terms and never the rows, reaches the workers once. A pass sends only a vector.
    """

    def __init__(self, blocks: Blocks, basis: Basis, linear: Moments):
        self.basis, self.passes = basis, 0
        self._blocks = blocks
        self._rows = linear.n
        self._mean_label = linear.mean[-1]
        self._shared = broadcast_with_code(blocks.vectors.sparkSession, basis)
        shared = self._shared
        mean_label = self._mean_label

        def sums_and_gradient(block: np.ndarray) -> np.ndarray:
            by = np.array([np.ones(block.shape[1]), block[-1] - mean_label])
            return shared.value.correlate_each(
                block[:-1], by, np.zeros((2, shared.value.size))
            )

        sums, gradient = self._total(sums_and_gradient)
        self._means = sums / linear.n
        self.target = gradient * (linear.varies[-1] and linear.varies[:-1].any())

    def intercept(self, weights: np.ndarray) -> float:
        return float(self._mean_label - _dot(self._means, weights))

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The matrix times one direction, or times each of several, in one pass."""
        shared = self._shared
        each = np.atleast_2d(directions)
        offsets = np.array([[-_dot(self._means, direction)] for direction in each])

        def products(block: np.ndarray) -> np.ndarray:
            return shared.value.correlate_each(
                block[:-1], offsets.repeat(block.shape[1], axis=1), each
            )

        return self._total(products).reshape(directions.shape)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """What is left of the target, from the rows' own residuals."""
        shared = self._shared
        intercept = self.intercept(weights)
        return self._total(
            lambda block: shared.value.correlate(
                block[:-1], block[-1] - intercept, -weights
            )
        )

    def idle_part(
        self, direction: np.ndarray, accuracy: float = _NULL_SPACE_TOLERANCE
    ) -> np.ndarray:
        """The projection onto the directions that change no row's prediction."""
        goal = accuracy * self._rows * _l2_norm(direction)
        return direction - _conjugate_gradients(self.times, self.times(direction), goal)

    def has_idle_part(self, probe: np.ndarray) -> bool:
        for accuracy in (_PROBE_SCALE, _NULL_SPACE_TOLERANCE):
            probe = (
                self.idle_part(probe, accuracy)
                if _l2_norm(probe) > _PROBE_SCALE
                else probe
            )
        return _l2_norm(probe) > _PROBE_SCALE

    def _total(self, per_block: LinearMap) -> np.ndarray:
        self.passes += 1
        return self._blocks.reduce(per_block, np.add, 2 * self.basis.size)


def _minimise_slope_norm(
    weights: np.ndarray, equations: _NormalEquations, slopes: SlopeMap, tolerance: float
) -> np.ndarray:
    """Move along the idle directions, by projected conjugate gradients (Gould, Hribar and Nocedal 2001)."""
    size = len(weights)

    def norm_gradient(own: np.ndarray) -> np.ndarray:
        """With the free numbers at their best for these weights."""
        pull = slopes.norm_gradient(np.pad(own, (0, slopes.n_free)))
        free = _conjugate_gradients(
            lambda free: slopes.norm_gradient(np.pad(free, (size, 0)))[size:],
            -pull[size:],
            1e-13 * _l2_norm(pull),
        )
        return slopes.norm_gradient(np.append(own, free))[:size]

    uphill = norm_gradient(weights)
    return weights - _conjugate_gradients(
        lambda direction: equations.idle_part(norm_gradient(direction)),
        equations.idle_part(uphill),
        max(tolerance, _MIN_SLOPE_TOLERANCE) * math.sqrt(_dot(weights, uphill)),
        lambda gradient: equations.idle_part(slopes.weights_with_gradient(gradient)),
    )


def _solve_with_restarts(
    times: LinearMap,
    gradient_at: LinearMap,
    target: np.ndarray,
    start: np.ndarray,
    tolerance: float,
    precondition: LinearMap = np.asarray,
) -> tuple[np.ndarray, float]:
    """The solution and its relative gradient. Conjugate gradients drift, so they go on until the rows confirm it."""

    def steepness(gradient: np.ndarray) -> float:
        return math.sqrt(abs(_dot(gradient, precondition(gradient))))

    solution, gradient = start, gradient_at(start) if start.any() else target
    first, earlier = steepness(target), math.inf
    while (left := steepness(gradient)) > tolerance * first:
        if not left < earlier:
            raise ArithmeticError(
                f"Rounding keeps the fit from the tolerance {tolerance}"
            )
        solution = solution + _conjugate_gradients(
            times, gradient, tolerance * first, precondition
        )
        gradient, earlier = gradient_at(solution), left
    return solution, left / first if first else 0.0


def _conjugate_gradients(
    times: LinearMap,
    target: np.ndarray,
    goal: float,
    precondition: LinearMap = np.asarray,
) -> np.ndarray:
    """Solve ``times(x) = target`` until what is left of it, in the preconditioner's norm, is at most ``goal``."""
    solution = np.zeros_like(target)
    gradient = target
    direction = precondition(target)
    steepness = _dot(gradient, direction)
    while steepness > goal**2:
        response = times(direction)
        step = steepness / _dot(direction, response)
        solution = solution + step * direction
        gradient = gradient - step * response
        downhill = precondition(gradient)
        earlier = steepness
        steepness = _dot(gradient, downhill)
        direction = downhill + steepness / earlier * direction
    return solution


def _count_shared(groups: list[list[Polynomial]], rows: int, degree: int) -> int:
    """By how many of the first groups to bring the rows together, so that a pass takes the least work.

    A pattern takes every term. A row takes only those of the other groups, each at about half the cost.
    """
    patterns = [
        math.prod(map(_count_distinct_values, groups[:n]), start=1.0)
        for n in range(len(groups) + 1)
    ]
    terms = [_count_products(groups[n:], degree) for n in range(len(groups) + 1)]
    return min(
        range(len(terms)),
        key=lambda n: patterns[n] * (terms[0] + _PATTERN_OVERHEAD)
        + rows * terms[n] / 2,
    )


def _count_products(groups: list[list[Polynomial]], degree: int) -> float:
    """How many terms up to the degree these groups' polynomials make."""
    by_degree = np.ones(1)
    for group in groups:
        own = np.bincount(
            [0, *(polynomial.degree for polynomial in group if not polynomial.vanishes)]
        )
        by_degree = np.convolve(by_degree, own)[: degree + 1]
    return float(by_degree.sum())


def _count_distinct_values(group: list[Polynomial]) -> float:
    """How many values a feature or group of indicators takes, if they are so few that its highest power vanishes."""
    return (
        1 + sum(not polynomial.vanishes for polynomial in group)
        if group[-1].vanishes
        else math.inf
    )


def _l2_norm(vector: np.ndarray) -> float:
    return math.sqrt(_dot(vector, vector))


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Not ``@``, which wakes BLAS threads that then spin through the next pass, on cores that tasks may need."""
    return np.einsum("i,i", a.ravel(), b.ravel())
