"""Histogram binning and kernel density estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.quantiles import value_counts
from tallyworks.operators.sizing import freeze

# Use as many bins as there are distinct values if there are fewer than 15; otherwise use 20.
_DEFAULT_BINS_EXPR = "int(IF(count(*) < 15, count(*), 20))"

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def aggregate_equal_width_bins(
    df: DataFrame, value_col: str, by: str, bins: Column, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by group and equal-width bin of ``value_col``. Empty bins have null aggregates.

    Each group's range is split into ``bins`` intervals; ``bins`` may be an aggregate over the group. Bins include
    their lower edge, and the last also includes its upper edge. If all values are equal, the range is that value
    +/- 0.5. ``df`` is read twice, so it should be a stored table or the result of :func:`freeze`.
    """
    df = df.filter(F.col(value_col).isNotNull())
    ranges = freeze(
        df.groupBy(by).agg(
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
            bins.alias("_bins"),
        )
    )
    if isinstance(df.schema[value_col].dataType, IntegralType):
        bin_index = f"(CAST(`{value_col}` AS DECIMAL(20)) - _min) * _bins div (CAST(_max AS DECIMAL(20)) - _min)"
    else:
        bin_index = f"floor((`{value_col}` - _min) * _bins / (_max - _min))"
    non_empty_bins = (
        lookup_join(df, ranges, by, [value_col], "inner")
        .groupBy(
            by,
            F.expr(
                f"int(1 + IF(_min = _max, _bins div 2, least({bin_index}, _bins - 1))) AS bin_no"
            ),
        )
        .agg(*aggregates)
    )
    all_bins = ranges.selectExpr(
        f"`{by}`",
        "explode(sequence(1, _bins)) AS bin_no",
        "double(_min) - IF(_min = _max, 0.5D, 0) AS low",
        "IF(_min = _max, 1, double(_max) - double(_min)) / _bins AS width",
    ).selectExpr(
        f"`{by}`",
        "bin_no",
        "low + (bin_no - 1) * width AS bin_low",
        "low + bin_no * width AS bin_high",
    )
    return all_bins.join(non_empty_bins, [by, "bin_no"], "left")


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Count each numeric column's values in equal-width bins. Integers are binned with exact arithmetic."""
    counts = freeze(value_counts(df, columns))
    bin_count = F.lit(bins) if bins else F.expr(_DEFAULT_BINS_EXPR)
    binned = aggregate_equal_width_bins(
        counts, "value", "column_name", bin_count, [F.sum("n").alias("n_values")]
    )
    return binned.fillna({"n_values": 0})


def kde(df: DataFrame, columns: Sequence[str], grid_size: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at ``grid_size`` points across each column's range.

    ``scaled_count`` is the density scaled to match the column's :func:`histogram`. Constant columns are omitted.
    Each distinct value is exploded only to the grid points within the kernel cutoff. The bandwidth shrinks as the
    row count grows, so on large tables each value contributes to only a few points.
    """
    counts = freeze(value_counts(df, columns)).withColumn(
        "value", F.col("value").cast("double")
    )
    means = counts.groupBy("column_name").agg(F.expr("sum(n * value) / sum(n) AS mean"))
    kde_params = freeze(
        counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS size"),
            F.expr("min(value) AS low"),
            F.expr(f"(max(value) - min(value)) / {grid_size - 1} AS step"),
            F.expr(f"(max(value) - min(value)) / {_DEFAULT_BINS_EXPR} AS bin_width"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) * pow(sum(n), -0.2D) AS h"
            ),
        )
        .filter("step > 0")
    )
    first_point = f"greatest(floor((value - low - {_KERNEL_CUTOFF} * h) / step), 0)"
    last_point = (
        f"least(ceil((value - low + {_KERNEL_CUTOFF} * h) / step), {grid_size - 1})"
    )
    weights = (
        counts.join(F.broadcast(kde_params), "column_name")
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        .groupBy("column_name", "point")
        .agg(
            F.expr(
                "sum(n * exp(-pow((low + point * step - value) / h, 2) / 2)) AS weight"
            )
        )
    )
    return (
        kde_params.selectExpr("*", f"explode(sequence(0, {grid_size - 1})) AS point")
        .join(F.broadcast(weights), ["column_name", "point"], "left")
        .withColumn(
            "density", F.expr("coalesce(weight, 0) / (size * h * sqrt(2 * pi()))")
        )
        .selectExpr(
            "column_name",
            "point + 1 AS point_no",
            "low + point * step AS x",
            "density",
            "density * size * bin_width AS scaled_count",
        )
    )
