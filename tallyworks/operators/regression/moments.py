"""Sufficient statistics for least squares: row count, means and centred cross-products.

Cross-products are fast to compute but square the condition number. When that would lose too much precision,
tasks return the R factor of a QR decomposition of their rows instead, which is several times slower.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tallyworks.operators.regression.blocks import Blocks

# A standard deviation below this fraction of the mean is rounding error, so the variable is treated as constant.
_CONSTANT_TOLERANCE = 1e-13

_PartialMoments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Moments of a set of variables. For a regression, the last variable is the label.

    ``matrix`` holds the scatter matrix (centred cross-products) or, if ``is_root``, a factor ``R`` such that
    the scatter matrix is ``R.T @ R``.
    """

    n: int
    mean: np.ndarray
    matrix: np.ndarray
    is_root: bool

    def select(self, feature_indices: Sequence[int], label: int = -1) -> Moments:
        """Return the moments for regressing the variable at index ``label`` on those at ``feature_indices``."""
        indices = [*feature_indices, label]
        columns = self.matrix[:, indices]
        return replace(
            self,
            mean=self.mean[indices],
            matrix=columns if self.is_root else columns[indices],
        )

    @cached_property
    def scatter(self) -> np.ndarray:
        return self.matrix.T @ self.matrix if self.is_root else self.matrix

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.scatter) > self.n * (_CONSTANT_TOLERANCE * self.mean) ** 2

    def intercept(self, slopes: np.ndarray) -> float:
        """Return the intercept that makes the residuals sum to zero for the given slopes."""
        return float(self.mean[-1] - self.mean[:-1] @ slopes)

    def mse(self, intercept: float, slopes: Sequence[float]) -> float:
        """Compute a linear model's mean squared error from the moments, without rescanning the data."""
        residual_coeffs = np.append(np.negative(slopes), 1.0)
        transformed = self.matrix @ residual_coeffs
        variance = max(
            transformed @ (transformed if self.is_root else residual_coeffs) / self.n,
            0.0,
        )
        return float(variance + (residual_coeffs @ self.mean - intercept) ** 2)

    def r2(self, intercept: float, slopes: Sequence[float]) -> float | None:
        """Return R-squared relative to this sample's mean label, or None if the label is constant."""
        return (
            float(1 - self.n * self.mse(intercept, slopes) / self.scatter[-1, -1])
            if self.varies[-1]
            else None
        )


def pool_moments(group_moments: Iterable[Moments]) -> Moments:
    """Merge per-group moments into the moments of the combined data."""
    first, *others = group_moments
    total = (first.n, first.mean, first.matrix)
    for other in others:
        total = _merge_partial_moments(
            total, (other.n, other.mean, other.matrix), first.is_root
        )
    return Moments(*total, first.is_root)


def compute_grouped_moments(
    blocks: Blocks,
    transform: Callable[[np.ndarray], np.ndarray],
    n_variables: int,
    n_groups: int = 1,
    as_root: bool = False,
) -> dict[int, Moments]:
    """Compute moments per non-empty group for the variables that ``transform`` derives from each block.

    If ``n_groups > 1``, the last value of each record is its group ID and is not passed to ``transform``.
    """

    def aggregate_block(block: np.ndarray) -> dict[int, _PartialMoments]:
        if n_groups == 1:
            return {0: _compute_partial_moments(transform(block), as_root)}
        return {
            int(g): _compute_partial_moments(
                transform(block[:-1, block[-1] == g]), as_root
            )
            for g in np.unique(block[-1])
        }

    def merge(
        a: dict[int, _PartialMoments], b: dict[int, _PartialMoments]
    ) -> dict[int, _PartialMoments]:
        return (
            a
            | b
            | {
                group: _merge_partial_moments(a[group], b[group], as_root)
                for group in a.keys() & b.keys()
            }
        )

    partials = blocks.reduce(aggregate_block, merge, n_groups * n_variables**2) or {}
    return {group: Moments(*partials[group], as_root) for group in sorted(partials)}


def _compute_partial_moments(block: np.ndarray, as_root: bool) -> _PartialMoments:
    mean = block.mean(axis=1)
    centred = block - mean[:, None]
    return (
        block.shape[1],
        mean,
        np.linalg.qr(centred.T, mode="r") if as_root else centred @ centred.T,
    )


def _merge_partial_moments(
    a: _PartialMoments, b: _PartialMoments, as_root: bool
) -> _PartialMoments:
    """Merge with the pairwise update of Chan, Golub and LeVeque (1979), which is stable for large means."""
    (n_a, mean_a, matrix_a), (n_b, mean_b, matrix_b) = a, b
    n, delta = n_a + n_b, mean_b - mean_a
    correction = delta * math.sqrt(n_a * n_b / n)
    if as_root:
        matrix = np.linalg.qr(np.vstack([matrix_a, matrix_b, correction]), mode="r")
    else:
        matrix = matrix_a + matrix_b + np.outer(correction, correction)
    return n, mean_a + delta * (n_b / n), matrix
