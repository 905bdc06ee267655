"""Exact quantiles from value counts.

Spark's ``percentile`` collects all distinct values of a column in a single task. Computing value counts first
pre-aggregates frequent values before the shuffle, and the counts can be searched in parallel.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import accumulate, groupby
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_as_null
from tallyworks.operators.ordering import add_running_total
from tallyworks.operators.sizing import collect_if_small, freeze, create_local_df

QUARTILES = (0.25, 0.5, 0.75)

# The rank error of an approximate quantile is at most the row count divided by this value.
APPROX_ACCURACY = 10_000

PositionsFn = Callable[[int], Iterable[int]]
OrderStatistics = dict[str, tuple[int, dict[int, Any]]]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keep_nulls: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return value counts as ``(column_name, value, n)``, optionally grouped by the ``by`` columns.

    All ``columns`` are counted in a single pass and must have compatible types.
    """
    long_df = df.select(
        *by,
        F.posexplode(F.array(*(nan_as_null(df, c) for c in columns))).alias(
            "position", "value"
        ),
    )
    counts_df = long_df.groupBy(*by, "position", "value").agg(F.count("*").alias("n"))
    if not keep_nulls:
        counts_df = counts_df.filter("value IS NOT NULL")
    return counts_df.select(
        *by, F.get(F.lit(list(columns)), "position").alias("column_name"), "value", "n"
    )


def compute_order_statistics(
    counts_df: DataFrame, positions_fn: PositionsFn
) -> OrderStatistics:
    """Return each column's total count ``n`` and its values at ``positions_fn(n)``, given :func:`value_counts` output.

    Positions are zero-based in ascending order of value. Columns with no values are omitted.
    """
    counts_df = freeze(counts_df)
    rows = collect_if_small(counts_df)
    return (
        _find_positions_distributed(counts_df, positions_fn)
        if rows is None
        else _find_positions_on_driver(rows, positions_fn)
    )


def quantiles_from_counts(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles per column, interpolating linearly at the sorted position ``p * (n - 1)``."""

    def get_quantile_positions(n: int) -> list[Fraction]:
        return [Fraction(p) * (n - 1) for p in probabilities]

    def get_adjacent_positions(n: int) -> set[int]:
        return {
            round_fn(position)
            for position in get_quantile_positions(n)
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(values: dict[int, Any], position: Fraction) -> float:
        lower = values[math.floor(position)]
        upper = values[math.ceil(position)]
        return (
            float(lower)
            if lower == upper
            else float(lower) + float(upper - lower) * float(position % 1)
        )

    return {
        column: [
            interpolate(values, position) for position in get_quantile_positions(n)
        ]
        for column, (n, values) in compute_order_statistics(
            counts_df, get_adjacent_positions
        ).items()
    }


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    approx: bool = False,
) -> dict[str, list]:
    """Compute quantiles of each column's non-null values.

    Approximate quantiles avoid shuffling the data and are observed values rather than interpolated ones.
    """
    if not columns:
        return {}
    if not approx:
        return quantiles_from_counts(value_counts(df, columns), probabilities)
    sketches = [
        F.percentile_approx(nan_as_null(df, c), list(probabilities), APPROX_ACCURACY)
        for c in columns
    ]
    return {
        column: values
        for column, values in zip(columns, df.agg(*sketches).first())
        if values
    }


def _find_positions_on_driver(
    count_rows: list[Row], positions_fn: PositionsFn
) -> OrderStatistics:
    stats = {}
    for column, rows in groupby(sorted(count_rows), key=lambda row: row[0]):
        _, values, counts = zip(*rows)
        cum_counts = list(accumulate(counts))
        stats[column] = (
            cum_counts[-1],
            {
                i: values[bisect_right(cum_counts, i)]
                for i in positions_fn(cum_counts[-1])
            },
        )
    return stats


def _find_positions_distributed(
    counts_df: DataFrame, positions_fn: PositionsFn
) -> OrderStatistics:
    total_counts = dict(counts_df.groupBy("column_name").agg(F.sum("n")).collect())
    positions_df = create_local_df(
        counts_df.sparkSession,
        [
            (column, position)
            for column, n in total_counts.items()
            for position in positions_fn(n)
        ],
        "column_name string, at bigint",
    )
    cum_counts_df = add_running_total(counts_df, "n", ["value"], ["column_name"], "end")
    matched_df = cum_counts_df.join(F.broadcast(positions_df), "column_name").filter(
        "at >= end - n AND at < end"
    )
    stats = {column: (n, {}) for column, n in total_counts.items()}
    for row in matched_df.collect():
        stats[row.column_name][1][row.at] = row.value
    return stats
