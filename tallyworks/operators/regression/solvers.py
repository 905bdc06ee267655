"""Solve for slopes from moments. Cost depends only on the number of features. The intercept is never penalised."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.operators.regression.moments import Moments

# Singular values below this fraction of the largest are treated as zero (exact collinearity). The first
# tolerance applies to the scatter matrix, the second to its R factor.
_RANK_TOLERANCE = 3e-7
_ROOT_RANK_TOLERANCE = 1e-12
# Below this singular value ratio, slopes computed from cross-products have fewer than eight accurate digits.
_ILL_CONDITIONED_THRESHOLD = 1e-4
# The lasso has converged once the KKT optimality conditions hold to this relative tolerance.
_LASSO_TOLERANCE = 1e-12
_SWEEPS_PER_NEWTON_STEP = 25


class LeastSquaresSolution(NamedTuple):
    """The minimum-norm slopes and an orthonormal basis for the null space of the centred features."""

    slopes: np.ndarray
    idle_directions: np.ndarray

    @property
    def rank(self) -> int:
        return len(self.slopes) - self.idle_directions.shape[1]


def least_squares(moments: Moments) -> LeastSquaresSolution:
    """Return the minimum-norm least-squares solution.

    Rank is determined on standardised features, so that a feature's scale cannot make it look redundant.
    The norm is then minimised on the original scale.
    """
    norms, singular_values, directions, label_projections = _compute_scaled_svd(moments)
    row_space, null_space = np.hsplit(
        directions / norms[:, None], [len(singular_values)]
    )
    slopes = row_space @ (label_projections / singular_values)
    null_space = np.linalg.qr(null_space).Q
    return LeastSquaresSolution(
        (slopes - null_space @ (null_space.T @ slopes)) * moments.varies[:-1],
        null_space,
    )


def is_ill_conditioned(moments: Moments) -> bool:
    """Check for nearly but not exactly collinear features, such as powers of a feature with an extreme outlier."""
    _, singular_values, _, _ = _compute_scaled_svd(moments)
    return bool(
        len(singular_values)
        and singular_values[-1] < _ILL_CONDITIONED_THRESHOLD * singular_values[0]
    )


def unexplained_variance_ratios(moments: Moments) -> np.ndarray:
    """Return the fraction of each feature's variance not explained by the others, using a single decomposition.

    The ratio is 0 for a feature with a null space component. Otherwise it is the reciprocal of the feature's
    diagonal entry in the pseudo-inverse of the correlation matrix.
    """
    _, singular_values, directions, _ = _compute_scaled_svd(moments)
    row_space_squares, null_space_squares = np.hsplit(
        directions**2, [len(singular_values)]
    )
    is_collinear = null_space_squares.sum(axis=1) > _RANK_TOLERANCE**2
    return ~is_collinear / np.where(
        is_collinear, 1.0, row_space_squares @ singular_values**-2
    ).clip(1)


def ridge_inverse(moments: Moments, alpha: float) -> np.ndarray:
    """Return the inverse of ``scatter + alpha * I``, restricted to the row space of the centred features.

    In the null space, a small alpha would only amplify floating-point noise.
    """
    null_space = least_squares(moments).idle_directions
    scatter = moments.scatter[:-1, :-1]
    identity = np.eye(len(scatter))
    null_projector = null_space @ null_space.T
    return np.linalg.solve(
        scatter + alpha * identity + moments.n * null_projector,
        identity - null_projector,
    )


def ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Minimise ``SSE + alpha * sum(w**2)``."""
    return ridge_inverse(moments, alpha) @ moments.scatter[:-1, -1]


def lasso_path(moments: Moments, alphas: Sequence[float]) -> np.ndarray:
    """Minimise ``SSE / 2n + alpha * sum(|w|)``, returning one row of slopes per alpha.

    Runs coordinate descent with covariance updates (Friedman, Hastie and Tibshirani 2010) on all alphas at once until
    the KKT conditions hold. Periodic Newton steps speed up convergence on nearly collinear features.
    """
    nonconstant = np.flatnonzero(moments.varies[:-1])
    penalties = np.asarray(alphas)
    covariance = moments.select(nonconstant).scatter / moments.n
    if not np.isfinite(covariance).all():
        raise ValueError("The lasso needs finite features and labels")
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    std = np.sqrt(np.diag(covariance))
    slopes = np.zeros((len(nonconstant), len(penalties)))
    for sweep in itertools.count(1):
        for j in range(len(nonconstant)):
            slopes[j] = 0
            partial_residual_cov = cov_xy[j] - cov_xx[j] @ slopes
            slopes[j] = (
                partial_residual_cov - partial_residual_cov.clip(-penalties, penalties)
            ) / cov_xx[j, j]
        residual_cov = cov_xy[:, None] - cov_xx @ slopes
        kkt_violation = np.where(
            slopes == 0,
            np.abs(residual_cov) - penalties,
            np.abs(residual_cov - penalties * np.sign(slopes)),
        )
        tolerance = _LASSO_TOLERANCE * np.outer(
            std[:-1], std[-1] + std[:-1] @ np.abs(slopes)
        )
        unconverged = np.flatnonzero((kkt_violation > tolerance).any(axis=0))
        if not len(unconverged):
            break
        if sweep % _SWEEPS_PER_NEWTON_STEP == 0:
            for i in unconverged:
                _minimise_active_set(cov_xx, cov_xy, penalties[i], slopes[:, i])
    path = np.zeros((len(penalties), len(moments.mean) - 1))
    path[:, nonconstant] = slopes.T
    return path


def _minimise_active_set(
    cov_xx: np.ndarray, cov_xy: np.ndarray, alpha: float, slopes: np.ndarray
) -> None:
    """Jointly optimise the nonzero slopes in place. Any slope that would change sign is fixed at zero."""
    while len(active := np.flatnonzero(slopes)):
        active_slopes = slopes[active]
        hessian = cov_xx[np.ix_(active, active)]
        neg_gradient = (
            cov_xy[active] - hessian @ active_slopes - alpha * np.sign(active_slopes)
        )
        step = np.linalg.solve(
            hessian + 1e-13 * np.diag(np.diag(hessian)), neg_gradient
        )
        shrink_ratios = -step / active_slopes
        first_crossing = shrink_ratios.argmax()
        slopes[active] += step / max(shrink_ratios[first_crossing], 1)
        if shrink_ratios[first_crossing] < 1:
            return
        slopes[active[first_crossing]] = 0


def _compute_scaled_svd(
    moments: Moments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the singular value decomposition of the centred features, each scaled to unit norm.

    Returns the feature norms (1 for constant features), the nonzero singular values in descending order, all right
    singular vectors in that order, and the label's projection onto each left singular vector up to the rank.
    """
    is_nonconstant = moments.varies[:-1]
    norms = np.where(is_nonconstant, np.sqrt(np.diag(moments.scatter)[:-1]), 1.0)
    scale = is_nonconstant / norms
    if moments.is_root:
        u, singular_values, vt = np.linalg.svd(moments.matrix[:, :-1] * scale)
        rank = np.count_nonzero(
            singular_values > _ROOT_RANK_TOLERANCE * singular_values.max(initial=0)
        )
        return (
            norms,
            singular_values[:rank],
            vt.T,
            u[:, :rank].T @ moments.matrix[:, -1],
        )
    eigenvalues, directions = np.linalg.eigh(
        moments.scatter[:-1, :-1] * np.outer(scale, scale)
    )
    singular_values = np.sqrt(eigenvalues.clip(0))[::-1]
    directions = directions[:, ::-1]
    singular_values = singular_values[
        singular_values > _RANK_TOLERANCE * singular_values.max(initial=0)
    ]
    return (
        norms,
        singular_values,
        directions,
        directions[:, : len(singular_values)].T
        @ (scale * moments.scatter[:-1, -1])
        / singular_values,
    )
