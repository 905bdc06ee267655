"""Numeric helpers for ratios, monetary amounts, robust aggregates and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_money(amount: Column | str) -> Column:
    """Cast an amount to the exact decimal type used in reports, so that sums do not depend on row order."""
    return as_column(amount).cast("decimal(38,2)")


def null_as_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return safe_divide(numerator, denominator) * 100


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even to two decimal places."""
    scaled = count * 10_000
    basis_points = integer_divide(scaled, total)
    twice_remainder = scaled % total * 2
    should_round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (basis_points % 2 == 1)
    )
    return (
        (basis_points + should_round_up.cast("long")).cast("decimal(5,0)") / 100
    ).cast("decimal(5,2)")


def variance(value: Column | str) -> Column:
    """Return the population variance, exactly 0 for a constant column.

    Spark's ``var_pop`` alone picks up floating-point error when merging partial aggregates.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values. Its 2**14 registers give a standard error of 0.8%.

    Values are hashed first to support every data type and to count empty strings, which the sketch would skip.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)


def nan_as_null(df: DataFrame, column: str) -> Column:
    """Return the column with NaN replaced by null, since dataframe libraries write NaN for missing values."""
    is_floating = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return F.expr(
        f"IF(isnan(`{column}`), NULL, `{column}`)" if is_floating else f"`{column}`"
    )
