"""Rank and least-squares fits for designs whose Gram matrix is too large for a single machine.

The terms are split into panels, and their correlation matrix is factorised panel by panel, as in a left-looking block
Cholesky decomposition. Tasks compute one column of tiles from the rows, subtract the contributions of previous panels,
and checkpoint the result. Only the diagonal tile is collected to the driver. Its eigenvalues give the number of
independent directions the panel adds, and these counts sum to the rank.
"""

from __future__ import annotations

import functools
import itertools
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.regression.bases import SparseMonomialBasis
from tallyworks.operators.regression.blocks import Blocks, complete_blocks
from tallyworks.operators.regression.terms import Terms, chunk_records
from tallyworks.session import session_settings, get_shuffle_partitions
from tallyworks.workspace import materialize

PANEL_TERMS = 1_024
# Each task accumulates one column of tiles over its rows. Panels are narrowed to keep it within this many values.
_VALUES_PER_TILE_COLUMN = 2**24
# A direction adds to the rank if its variance exceeds both this fraction of a term's variance and the rounding error.
_NEW_DIRECTION, _ROUNDING = 1e-11, 1e-15
_TILE_SCHEMA = "row int, tile binary"
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20)
}


@dataclass(frozen=True)
class TiledFit:
    """Least-squares coefficients, with the mean, variance and explained variance of the label."""

    intercept: float
    slopes: np.ndarray
    mean: float
    variance: float
    explained: float


class TiledDesign:
    """Factorised design matrix for ``blocks``, where the first ``width`` values of each record are the features.

    ``n`` is the number of complete records, and ``rank`` is the rank of the centred design matrix.
    """

    def __init__(self, blocks: Blocks, width: int, terms: Terms):
        self._blocks = blocks.spread().materialized()
        self._width = width
        self._terms = terms
        self.n, self._means, self._scales = self._standardisation()
        panel_size = max(min(PANEL_TERMS, _VALUES_PER_TILE_COLUMN // len(terms)), 1)
        self._panels = [
            slice(start, start + panel_size)
            for start in range(0, len(terms) if self.n else 0, panel_size)
        ]
        # Per panel: the whitening matrix for its independent directions, and the factor's tiles below the diagonal.
        self._directions: list[np.ndarray] = []
        self._columns: list[DataFrame] = []
        self.rank, self._weakest = 0, 1.0
        with session_settings(blocks.vectors.sparkSession, _SMALL_ARROW_BATCH_CONF):
            for number in range(len(self._panels)):
                self._add_panel(number)

    def fit(self, label: Callable[[np.ndarray], np.ndarray]) -> TiledFit:
        """Fit the values ``label`` computes from each block. If the solution is not unique, return an arbitrary one."""
        basis = SparseMonomialBasis(self._terms)
        width = self._width
        mean = self._blocks.reduce(lambda block: label(block).sum(), np.add, 1) / self.n

        def compute_cross_products(block: np.ndarray) -> np.ndarray:
            centred = label(block) - mean
            return np.append(basis.correlate(block[:width], centred), centred @ centred)

        totals = self._blocks.reduce(compute_cross_products, np.add, len(self._terms))
        with session_settings(
            self._blocks.vectors.sparkSession, _SMALL_ARROW_BATCH_CONF
        ):
            projections = self._substitute_forward(totals[:-1] * self._scales)
            slopes = self._substitute_back(projections) * self._scales
        explained = sum(proj @ proj for proj in projections)
        return TiledFit(
            mean - self._means @ slopes,
            slopes,
            mean,
            totals[-1] / self.n,
            explained / self.n,
        )

    def _standardisation(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the record count, the term means, and the unit-norm scale factors (0 for constant terms)."""
        terms, width = self._terms, self._width

        def compute_power_sums(centre: np.ndarray, power: int) -> np.ndarray:
            def sum_block(block: np.ndarray) -> np.ndarray:
                chunks = (
                    terms.of(block[:width, rows])
                    for rows in chunk_records(block.shape[1], len(terms))
                )
                return np.append(
                    sum(((chunk.T - centre) ** power).sum(axis=0) for chunk in chunks),
                    block.shape[1],
                )

            sums = self._blocks.reduce(sum_block, np.add, len(terms))
            return np.zeros(len(terms) + 1) if sums is None else sums

        sums = compute_power_sums(np.zeros(len(terms)), 1)
        n = int(sums[-1])
        means = sums[:-1] / max(sums[-1], 1)
        norms = np.sqrt(compute_power_sums(means, 2)[:-1])
        varies = norms > 100 * _ROUNDING * np.sqrt(n) * np.abs(means)
        return n, means, varies / np.where(varies, norms, 1)

    def _add_panel(self, number: int) -> None:
        column = self._correlations(number)
        if self._columns:
            column = column.union(self._explained_by_earlier(number))
        column = materialize(
            _repartition_and_sort(column, "row").mapInArrow(_sum_by_row, _TILE_SCHEMA)
        )
        eigenvalues, directions = np.linalg.eigh(
            pickle.loads(column.filter(F.col("row") == number).collect()[0].tile)
        )
        # Retaining a small eigenvalue amplifies the rounding error in all subsequent panels.
        is_new = eigenvalues > max(_NEW_DIRECTION, _ROUNDING / self._weakest)
        is_new[: max(len(eigenvalues) - (self.n - 1 - self.rank), 0)] = False
        self.rank, self._weakest = self.rank + int(is_new.sum()), eigenvalues[
            is_new
        ].min(initial=self._weakest)
        directions = directions[:, is_new] / np.sqrt(eigenvalues[is_new])

        def project_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_tile(row, tile @ directions)
                for row, tile in _deserialize_tiles(batches)
            )

        self._directions.append(directions)
        self._columns.append(
            materialize(
                column.filter(F.col("row") > number).mapInArrow(
                    project_tiles, _TILE_SCHEMA
                )
            )
        )

    def _correlations(self, number: int) -> DataFrame:
        """Compute per-partition partial sums of the panel's correlation tiles on and below the diagonal."""
        width = self._width
        record_width = self._blocks.width
        panel = self._panels[number]
        trailing = slice(panel.start, None)
        panel_size = panel.stop - panel.start
        terms = self._terms.where(trailing)
        means = self._means[trailing, None]
        scales = self._scales[trailing, None]

        def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(terms), min(panel_size, len(terms))))
            for block in complete_blocks(batches, record_width):
                for rows in chunk_records(block.shape[1], len(terms)):
                    standardised = (terms.of(block[:width, rows]) - means) * scales
                    total += standardised @ standardised[:panel_size].T
            for row, start in enumerate(range(0, len(terms), panel_size), number):
                yield _serialize_tile(row, total[start : start + panel_size])

        return self._blocks.vectors.mapInArrow(correlate, _TILE_SCHEMA)

    def _explained_by_earlier(self, number: int) -> DataFrame:
        """Compute the updates ``-L[row, k] @ L[number, k].T`` for each previous column ``k`` and ``row >= number``."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, tile in _deserialize_tiles(batches):
                if row == number:
                    multiplier = -tile.T
                yield _serialize_tile(row, tile @ multiplier)

        columns = (
            column.withColumn("column", F.lit(i))
            for i, column in enumerate(self._columns)
        )
        trailing_tiles = functools.reduce(lambda a, b: a.union(b), columns).filter(
            F.col("row") >= number
        )
        return _repartition_and_sort(trailing_tiles, "column", "row").mapInArrow(
            multiply, _TILE_SCHEMA
        )

    def _substitute_forward(self, cross_products: np.ndarray) -> list[np.ndarray]:
        """Project the label onto each panel's independent directions by forward substitution."""
        projections = []
        for panel, directions, column in zip(
            self._panels, self._directions, self._columns
        ):
            projections.append(proj := cross_products[panel] @ directions)
            for row, update in _map_and_collect_tiles(
                column, lambda _, tile, proj=proj: tile @ proj
            ):
                cross_products[self._panels[row]] -= update
        return projections

    def _substitute_back(self, projections: list[np.ndarray]) -> np.ndarray:
        slopes = np.zeros(len(self._terms))
        panels = self._panels
        for panel, directions, column, proj in reversed(
            list(zip(panels, self._directions, self._columns, projections))
        ):
            correction = sum(
                update
                for _, update in _map_and_collect_tiles(
                    column, lambda row, tile: slopes[panels[row]] @ tile
                )
            )
            slopes[panel] = directions @ (proj - correction)
        return slopes


def _repartition_and_sort(tiles: DataFrame, group: str, *order: str) -> DataFrame:
    return tiles.repartitionById(
        get_shuffle_partitions(tiles.sparkSession), group
    ).sortWithinPartitions(group, *order)


def _map_and_collect_tiles(
    column: DataFrame, to_vector: Callable[[int, np.ndarray], np.ndarray]
) -> list[tuple[int, np.ndarray]]:
    def map_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_tile(row, to_vector(row, tile))
            for row, tile in _deserialize_tiles(batches)
        )

    return [
        (row, pickle.loads(vector))
        for row, vector in column.mapInArrow(map_tiles, _TILE_SCHEMA).collect()
    ]


def _sum_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, tiles in itertools.groupby(
        _deserialize_tiles(batches), key=lambda entry: entry[0]
    ):
        yield _serialize_tile(row, sum(tile for _, tile in tiles))


def _deserialize_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row, tile in zip(batch["row"].to_pylist(), batch["tile"]):
            yield row, pickle.loads(tile.as_buffer())


def _serialize_tile(row: int, tile: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": pa.array([row], pa.int32()), "tile": [pickle.dumps(tile)]}
    )
