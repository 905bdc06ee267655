"""Matrix-free products of a design matrix ``X`` with vectors, computed directly from a block of features.

For high degrees, the features are split into two halves. Every term is a product from one half times a product from
the other, so a record expands to thousands of values instead of hundreds of thousands of terms, and the remaining
work is matrix multiplication. Low-cardinality features are expanded only once per pattern, that is, per distinct
combination of their values.
"""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np

from tallyworks.operators.regression.moments import Moments
from tallyworks.operators.regression.terms import Terms, chunk_records

# A power is linearly dependent if less than this fraction of its variance remains after orthogonalisation.
_DEPENDENCE_TOLERANCE = 1e-9
# Batch sizes for patterns and records, chosen so that their products roughly fit in the CPU cache.
_PATTERNS_AT_A_TIME = 120
_RECORDS_AT_A_TIME = 1_000

# The polynomials of one feature or indicator group, as (degree, row in ProductBasis.recipes) pairs.
# A term uses at most one polynomial from each factor.
Factor = list[tuple[int, int]]
# Two blocks of products over the same records. The terms are the pairwise products of their rows.
Tile = list[np.ndarray]
# A (pattern index, record slice) pair for each pattern in a chunk of records.
Runs = list[tuple[int, slice]]


class Basis(Protocol):
    """The terms of a design matrix ``X``, which has one row per record and one column for each of ``size`` terms."""

    size: int

    def combine(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``."""

    def correlate(
        self,
        features: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute ``X.T @ (values + X @ weights)``."""

    def correlate_each(
        self, features: np.ndarray, values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`correlate` to each row of ``values`` and the corresponding row of ``weights``."""


class TiledBasis(ABC):
    size: int

    @abstractmethod
    def tiles(self, features: np.ndarray) -> Iterator[tuple[slice, list[Tile]]]:
        """Yield the slice of each chunk of records and the tiles that cover all of its terms."""

    def combine(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.empty(features.shape[1])
        for rows, tiles in self.tiles(features):
            values[rows] = _combine_tiles(tiles, weights)
        return values

    def correlate(
        self,
        features: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        total = np.zeros(self.size)
        for rows, tiles in self.tiles(features):
            chunk_values = (
                values[rows]
                if weights is None
                else values[rows] + _combine_tiles(tiles, weights)
            )
            total += np.concatenate(
                [((narrow * chunk_values) @ broad.T).ravel() for narrow, broad in tiles]
            )
        return total

    def correlate_each(
        self, features: np.ndarray, values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [self.correlate(features, *pair) for pair in zip(values, weights)]
        )


@dataclass(frozen=True)
class SparseMonomialBasis(TiledBasis):
    """A basis of only the listed monomials, suited to many sparse features that are rarely nonzero together."""

    terms: Terms

    @property
    def size(self) -> int:
        return len(self.terms)

    def tiles(self, features: np.ndarray) -> Iterator[tuple[slice, list[Tile]]]:
        for rows in chunk_records(features.shape[1], self.size):
            values = self.terms.of(features[:, rows])
            yield rows, [[np.ones((1, values.shape[1])), values]]


@dataclass(frozen=True)
class Polynomial:
    """A power of one feature, orthogonalised against the preceding powers.

    ``recipe`` holds its coefficients on the centred powers. It has unit variance, unless it is linearly dependent
    and ``vanishes`` on all rows, as ``x * x - x`` does for an indicator.
    """

    feature: int
    degree: int
    recipe: np.ndarray
    vanishes: bool


def build_orthonormal_polynomials(
    linear: Moments, power_moments: Moments, degree: int
) -> list[list[Polynomial]]:
    """Build polynomials per feature or indicator group by Gram-Schmidt on the moments of :func:`centred_powers`."""
    width = len(linear.mean) - 1
    covariance = power_moments.scatter / power_moments.n
    varies = power_moments.varies
    groups = []
    for group in _find_exclusive_groups(linear):
        polynomials: list[Polynomial] = []
        for k, feature in itertools.product(range(degree), group):
            power_idx = k * width + feature
            coefs = np.eye(1, len(covariance), power_idx)[0]
            for prev_coefs in (
                polynomial.recipe
                for polynomial in polynomials
                if not polynomial.vanishes
            ):
                coefs -= (prev_coefs @ covariance @ coefs) * prev_coefs
            variance = coefs @ covariance @ coefs
            is_independent = (
                varies[power_idx]
                and variance > _DEPENDENCE_TOLERANCE * covariance[power_idx, power_idx]
            )
            polynomials.append(
                Polynomial(
                    feature,
                    k + 1,
                    coefs / np.sqrt(variance) if is_independent else coefs,
                    not is_independent,
                )
            )
        groups.append(polynomials)
    return groups


@dataclass(frozen=True)
class Band:
    """The ``narrow`` products of one ``half`` times the ``broad`` products of the other.

    ``terms`` holds the indices of the resulting terms.
    """

    half: int
    narrow: slice
    broad: slice
    terms: np.ndarray


@dataclass(frozen=True)
class ProductBasis(TiledBasis):
    """A basis of all products of the factors' polynomials, in ascending order of total degree.

    ``recipes`` holds each polynomial's coefficients on the centred powers.
    """

    degree: int
    centre: np.ndarray
    power_means: np.ndarray
    recipes: np.ndarray
    halves: list[ProductPlan]

    @classmethod
    def monomials(cls, width: int, degree: int) -> ProductBasis:
        factors = [
            [(k + 1, k * width + feature) for k in range(degree)]
            for feature in range(width)
        ]
        return cls(
            degree,
            np.zeros(width),
            np.zeros(width * degree),
            np.eye(width * degree),
            _split_factors(factors, degree),
        )

    @classmethod
    def orthonormal(
        cls,
        groups: list[list[Polynomial]],
        linear: Moments,
        power_moments: Moments,
        degree: int,
    ) -> ProductBasis:
        """Build a basis from the non-vanishing results of :func:`build_orthonormal_polynomials`, indexed in order.

        Their products span the same functions as the monomials, omit redundant terms, and are nearly uncorrelated.
        """
        nonzero_groups = [
            [polynomial for polynomial in group if not polynomial.vanishes]
            for group in groups
        ]
        coefs = np.reshape(
            [polynomial.recipe for group in nonzero_groups for polynomial in group],
            (-1, len(power_moments.mean)),
        )
        return cls(
            degree,
            linear.mean[:-1],
            power_moments.mean,
            coefs,
            _split_factors(index_factors(nonzero_groups), degree),
        )

    @cached_property
    def sizes_up_to(self) -> list[int]:
        """The cumulative term count for each degree, starting at degree 0."""
        left, right = (
            [rows.stop - rows.start for rows in half.by_degree] for half in self.halves
        )
        return np.convolve(left, right)[: self.degree + 1].cumsum().tolist()

    @property
    def size(self) -> int:
        return self.sizes_up_to[-1]

    def polynomials(self, features: np.ndarray) -> np.ndarray:
        used_indices, coefs, means = self._ingredients
        powers = centred_powers(
            features[used_indices],
            self.centre[used_indices],
            len(self.power_means) // len(self.centre),
        )
        powers -= means[:, None]
        return coefs @ powers

    def terms(
        self, polynomials: np.ndarray, buffer: np.ndarray | None = None
    ) -> np.ndarray:
        """Evaluate all terms from the polynomial values of a few records, writing to the flat ``buffer`` if given."""
        n, dtype = polynomials.shape[1], polynomials.dtype
        block = (
            np.empty(self.size * n, dtype)
            if buffer is None
            else buffer[: self.size * n]
        ).reshape(self.size, n)
        half_buffers = [
            np.empty((half.by_degree[-1].stop, n), dtype) for half in self.halves
        ]
        offset = 0
        for narrow, broad in self._tiles_in(half_buffers, polynomials):
            tile = block[offset : offset + len(narrow) * len(broad)]
            np.multiply(
                narrow[:, None], broad, out=tile.reshape(len(narrow), len(broad), n)
            )
            offset += len(tile)
        return block

    def tiles(self, features: np.ndarray) -> Iterator[tuple[slice, list[Tile]]]:
        return self._multiplied_out(self.polynomials(features))

    @cached_property
    def bands(self) -> list[Band]:
        """The fewest tiles that cover all terms.

        Each pairs one half's products of a low degree with all compatible products of the other half.
        """
        term_indices, offset = {}, 0
        for i, j in self._tile_degrees():
            a, b = (
                half.by_degree[d].stop - half.by_degree[d].start
                for half, d in zip(self.halves, (i, j))
            )
            grid = np.arange(offset, offset + a * b).reshape(
                (a, b), order="C" if a <= b else "F"
            )
            term_indices[0, i, j], term_indices[1, j, i], offset = (
                grid,
                grid.T,
                offset + grid.size,
            )
        bands = []
        for half, low_degree in itertools.product((0, 1), range(self.degree + 1)):
            rows = self.halves[half].by_degree
            other_rows = self.halves[1 - half].by_degree
            if high_degrees := range(low_degree + half, self.degree - low_degree + 1):
                terms = np.hstack(
                    [term_indices[half, low_degree, d] for d in high_degrees]
                )
                bands.append(
                    Band(
                        half,
                        rows[low_degree],
                        slice(
                            other_rows[high_degrees[0]].start,
                            other_rows[high_degrees[-1]].stop,
                        ),
                        terms,
                    )
                )
        return [band for band in bands if band.terms.size]

    def _multiplied_out(
        self, polynomials: np.ndarray
    ) -> Iterator[tuple[slice, list[Tile]]]:
        """Yield the slice and tiles of each chunk. Buffers are reused, so each chunk overwrites the previous one."""
        heights = [half.by_degree[-1].stop for half in self.halves]
        chunks = chunk_records(polynomials.shape[1], sum(heights))
        buffers = [
            np.empty((height, chunks[0].stop if chunks else 0), polynomials.dtype)
            for height in heights
        ]
        for rows in chunks:
            yield rows, self._tiles_in(buffers, polynomials[:, rows])

    def _tiles_in(
        self, buffers: list[np.ndarray], polynomials: np.ndarray
    ) -> list[Tile]:
        left, right = (
            half.fill(buffer, polynomials) for half, buffer in zip(self.halves, buffers)
        )
        return [sorted((left[i], right[j]), key=len) for i, j in self._tile_degrees()]

    def _tile_degrees(self) -> Iterator[tuple[int, int]]:
        return (
            (i, total - i) for total in range(self.degree + 1) for i in range(total + 1)
        )

    @cached_property
    def _ingredients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The indices of the features that the polynomials use, with the coefficients and means of their powers."""
        by_power = self.recipes.any(axis=0).reshape(-1, len(self.centre))
        feature_mask = by_power.any(axis=0)
        power_mask = np.tile(feature_mask, len(by_power))
        return (
            np.flatnonzero(feature_mask),
            self.recipes[:, power_mask],
            self.power_means[power_mask],
        )


@dataclass(frozen=True)
class GroupedBasis:
    """The tensor product of the ``shared`` and ``rest`` bases, truncated to their maximum total degree.

    ``shared`` depends only on the low-cardinality ``pattern`` features. For records with the same pattern, the
    weights collapse into weights on ``rest``, which has far fewer terms.
    """

    pattern: list[int]
    shared: ProductBasis
    rest: ProductBasis

    @cached_property
    def size(self) -> int:
        return sum(count * width for count, width in self._shapes())

    def terms(self, polynomials: np.ndarray) -> np.ndarray:
        """Evaluate all terms from one record's polynomial values, which must list those of ``shared`` first."""
        shared, rest = np.split(polynomials[:, None], [len(self.shared.recipes)])
        return self._spread(self.shared.terms(shared), self.rest.terms(rest).T[None])[0]

    def combine(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.empty(features.shape[1])
        by_degree = self._by_degree(weights[None])
        for record_indices, bounds, shared_terms in self._patterns(features):
            collapsed = self._collapse(shared_terms, by_degree)
            for rows, runs, tiles in self._chunks(
                features.take(record_indices, axis=1), bounds
            ):
                values[record_indices[rows]] = _combine_tiles_by_run(
                    tiles, runs, collapsed
                )[0]
        return values

    def correlate(
        self,
        features: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        weights = np.zeros(self.size) if weights is None else weights
        return self.correlate_each(features, values[None], weights[None])[0]

    def correlate_each(
        self, features: np.ndarray, values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        total = np.zeros(weights.shape)
        by_degree = self._by_degree(weights)
        for record_indices, bounds, shared_terms in self._patterns(features):
            collapsed = self._collapse(shared_terms, by_degree)
            sums = [np.zeros(band.shape) for band in collapsed]
            for rows, runs, tiles in self._chunks(
                features.take(record_indices, axis=1), bounds
            ):
                chunk_values = values.take(
                    record_indices[rows], axis=1
                ) + _combine_tiles_by_run(tiles, runs, collapsed)
                for (narrow, broad), band in zip(tiles, sums):
                    scaled = (chunk_values[:, None] * narrow).reshape(
                        -1, chunk_values.shape[1]
                    )
                    for pattern, run in runs:
                        band[pattern] += scaled[:, run] @ broad[:, run].T
            by_band = np.concatenate(
                [band.reshape(len(band), len(weights), -1) for band in sums], axis=2
            )
            total += self._spread(
                shared_terms, by_band.take(self._places_in_bands, axis=2)
            )
        return total

    @cached_property
    def _places_in_bands(self) -> np.ndarray:
        return np.argsort(
            np.concatenate([band.terms.ravel() for band in self.rest.bands])
        )

    def _patterns(
        self, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[int], np.ndarray]]:
        """Yield batches of patterns as (record indices, pattern boundaries within those indices, shared terms).

        The buffer is reused, so each batch overwrites the shared terms of the previous one.
        """
        order = (
            np.lexsort(features[self.pattern[::-1]])
            if self.pattern
            else np.arange(features.shape[1])
        )
        changes = (
            np.flatnonzero(
                np.diff(features[self.pattern].take(order, axis=1)).any(axis=0)
            )
            + 1
        )
        bounds = np.unique(np.concatenate([[0], changes, [len(order)]]))
        batch_size = chunk_records(
            _PATTERNS_AT_A_TIME, self.rest.size + self.shared.size
        )[0].stop
        buffer = np.empty(self.shared.size * batch_size)
        for start in range(0, len(bounds) - 1, batch_size):
            batch_bounds = bounds[start : start + batch_size + 1]
            shared_terms = self.shared.terms(
                self.shared.polynomials(features[:, order[batch_bounds[:-1]]]), buffer
            )
            yield order[batch_bounds[0] : batch_bounds[-1]], (
                batch_bounds - batch_bounds[0]
            ).tolist(), shared_terms

    def _chunks(
        self, features: np.ndarray, bounds: list[int]
    ) -> Iterator[tuple[slice, Runs, list[Tile]]]:
        """Yield each chunk's record slice, its pattern runs, and one tile per band of ``rest``.

        A chunk can span many patterns, which keeps patterns with few records cheap. Buffers are reused, so each
        chunk overwrites the previous one.
        """
        halves = self.rest.halves
        buffers = [
            np.empty((half.by_degree[-1].stop, min(_RECORDS_AT_A_TIME, bounds[-1])))
            for half in halves
        ]
        for start in range(0, bounds[-1], _RECORDS_AT_A_TIME):
            stop = min(start + _RECORDS_AT_A_TIME, bounds[-1])
            polynomials = self.rest.polynomials(features[:, start:stop])
            blocks = [buffer[:, : stop - start] for buffer in buffers]
            for half, block in zip(halves, blocks):
                half.fill(block, polynomials)
            patterns = range(bisect_right(bounds, start) - 1, bisect_left(bounds, stop))
            runs = [
                (p, slice(max(bounds[p] - start, 0), bounds[p + 1] - start))
                for p in patterns
            ]
            tiles = [
                [blocks[band.half][band.narrow], blocks[1 - band.half][band.broad]]
                for band in self.rest.bands
            ]
            yield slice(start, stop), runs, tiles

    def _shapes(self) -> Iterator[tuple[int, int]]:
        """Return, for each degree, the number of shared terms and the number of ``rest`` terms they pair with."""
        return zip(
            np.diff(self.shared.sizes_up_to, prepend=0).tolist(),
            self.rest.sizes_up_to[::-1],
        )

    def _by_degree(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the weights by shared-term degree into arrays with axes (shared term, weights row, ``rest`` term)."""
        parts = np.split(
            weights,
            np.cumsum([count * width for count, width in self._shapes()]),
            axis=1,
        )
        return [
            part.reshape(len(weights), *shape).swapaxes(0, 1).copy()
            for part, shape in zip(parts, self._shapes())
        ]

    def _collapse(
        self, shared_terms: np.ndarray, by_degree: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Collapse the weights over the shared terms into vertically stacked matrices per ``rest`` band and pattern."""
        collapsed = np.zeros((shared_terms.shape[1], *by_degree[0].shape[1:]))
        for degree_terms, weights in zip(
            np.split(shared_terms, self.shared.sizes_up_to), by_degree
        ):
            collapsed[:, :, : weights.shape[2]] += np.tensordot(
                degree_terms.T, weights, 1
            )
        bands = (collapsed.take(band.terms, axis=2) for band in self.rest.bands)
        return [band.reshape(len(band), -1, band.shape[-1]) for band in bands]

    def _spread(self, shared_terms: np.ndarray, sums: np.ndarray) -> np.ndarray:
        by_degree = zip(np.split(shared_terms, self.shared.sizes_up_to), self._shapes())
        parts = (
            np.tensordot(degree_terms, sums[:, :, :width], 1)
            for degree_terms, (_, width) in by_degree
        )
        return np.hstack(
            [part.swapaxes(0, 1).reshape(sums.shape[1], -1) for part in parts]
        )


def centred_powers(features: np.ndarray, centre: np.ndarray, degree: int) -> np.ndarray:
    return np.concatenate(
        list(itertools.accumulate([features - centre[:, None]] * degree, np.multiply))
    )


@dataclass(frozen=True)
class ProductPlan:
    """A plan for expanding factors into a block of products whose row 0 is all ones.

    Each step multiplies earlier rows by one polynomial. ``by_degree[d]`` selects the products of degree ``d``.
    """

    steps: list[tuple[slice, int, slice]]
    by_degree: list[slice]

    @classmethod
    def of(cls, factors: list[Factor], degree: int) -> ProductPlan:
        # Products are ordered by their first factor, so those of degree d that use only factors after f are
        # contiguous, starting at row suffix_starts[d][f].
        steps = []
        by_degree = [slice(0, 1)]
        suffix_starts = [[0] * len(factors)]
        offset = 1
        for d in range(1, degree + 1):
            suffix_starts.append([])
            for f, factor in enumerate(factors):
                for poly_degree, poly_idx in (
                    entry for entry in factor if entry[0] <= d
                ):
                    source = slice(
                        suffix_starts[d - poly_degree][f],
                        by_degree[d - poly_degree].stop,
                    )
                    steps.append(
                        (
                            source,
                            poly_idx,
                            slice(offset, offset + source.stop - source.start),
                        )
                    )
                    offset += source.stop - source.start
                suffix_starts[d].append(offset)
            by_degree.append(slice(by_degree[-1].stop, offset))
        return cls(steps, by_degree)

    def fill(self, buffer: np.ndarray, polynomials: np.ndarray) -> list[np.ndarray]:
        """Write the records' products to ``buffer`` and return one view per degree."""
        block = buffer[:, : polynomials.shape[1]]
        block[0] = 1
        for source, poly_idx, target in self.steps:
            np.multiply(block[source], polynomials[poly_idx], out=block[target])
        return [block[rows] for rows in self.by_degree]


def index_factors(groups: list[list[Polynomial]]) -> list[Factor]:
    """Convert each non-empty group to a factor, assigning sequential indices to the polynomials."""
    counter = itertools.count()
    return [
        [(polynomial.degree, next(counter)) for polynomial in group]
        for group in groups
        if group
    ]


def _split_factors(factors: list[Factor], degree: int) -> list[ProductPlan]:
    return [ProductPlan.of(factors[half::2], degree) for half in (0, 1)]


def _find_exclusive_groups(linear: Moments) -> list[list[int]]:
    """Group adjacent, mutually exclusive 0/1 features.

    All-zero features are dropped, and every other feature gets its own group.
    """
    mean = linear.mean
    raw_moments = linear.scatter / linear.n + np.outer(mean, mean)
    tolerance = min(0.25 / linear.n, 1e-9)
    is_indicator = (mean > 0) & (np.abs(np.diag(raw_moments) - mean) < tolerance)
    groups: list[list[int]] = []
    for i in np.flatnonzero(linear.varies[:-1] | (mean[:-1] != 0)):
        if (
            groups
            and is_indicator[[i, *groups[-1]]].all()
            and (np.abs(raw_moments[i, groups[-1]]) < tolerance).all()
        ):
            groups[-1].append(i)
        else:
            groups.append([i])
    return groups


def _combine_tiles_by_run(
    tiles: list[Tile], runs: Runs, collapsed: list[np.ndarray]
) -> np.ndarray:
    values = 0
    for (narrow, broad), weights in zip(tiles, collapsed):
        partial = np.empty((weights.shape[1], narrow.shape[1]))
        for pattern, run in runs:
            np.matmul(weights[pattern], broad[:, run], out=partial[:, run])
        values = values + np.einsum(
            "kij,ij->kj", partial.reshape(-1, *narrow.shape), narrow
        )
    return values


def _combine_tiles(tiles: list[Tile], weights: np.ndarray) -> np.ndarray:
    values, offset = 0, 0
    for narrow, broad in tiles:
        tile_weights = weights[offset : offset + len(narrow) * len(broad)].reshape(
            len(narrow), len(broad)
        )
        values = values + np.einsum("ij,ij->j", narrow, tile_weights @ broad)
        offset = offset + tile_weights.size
    return values
