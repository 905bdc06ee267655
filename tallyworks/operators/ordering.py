"""Row numbers, running totals and lagged values that scale to groups of any size.

A standard window processes a whole group in one task. Here the rows are range-partitioned into partitions of
roughly equal size, regardless of group size. Each partition is processed independently, and one summary row per
partition and group carries state over from the preceding partitions.

``order_by`` must uniquely identify each row within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_as_zero
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.sizing import broadcast_if_fits, freeze
from tallyworks.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``n_rows``."""
    partitioned = _slice(df, by, order_by)
    summary = partitioned.groupBy("_slice", *by).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    offsets = summary.select(
        "_slice",
        *by,
        (
            null_as_zero(F.sum("_rows").over(_preceding_partitions_window(by)))
            - F.col("_first")
            + 1
        ).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*by)).alias("n_rows"),
    )
    joined = join_null_safe(
        partitioned, broadcast_if_fits(freeze(offsets)), ["_slice", *by]
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(name), "n_rows"
    )


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    return add_running_totals(df, {name: value_col}, order_by, by)


def add_running_totals(
    df: DataFrame,
    value_cols: Mapping[str, str],
    order_by: Sequence[Column | str],
    by: Sequence[str],
) -> DataFrame:
    """Add several running totals with a single sort. ``value_cols`` maps each output name to the column to sum."""
    sums = F.struct(
        *(F.sum(value_col).alias(name) for name, value_col in value_cols.items())
    )
    preceding = _preceding_partitions_window(by)
    carry = F.struct(
        *(
            F.sum(F.col("_summary")[name]).over(preceding).alias(name)
            for name in value_cols
        )
    )
    joined = _join_partition_carry(
        _slice(df, by, order_by),
        by,
        sums,
        F.when(F.count("*").over(preceding) > 0, carry),
    )
    running_window = _within_partition_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        (
            null_as_zero(F.col("_carry")[name])
            + null_as_zero(F.sum(value_col).over(running_window))
        ).alias(name)
        for name, value_col in value_cols.items()
    )
    return joined.select(*df.columns, *totals)


def fill_forward(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` with the group's previous non-null value, if any."""
    with_previous = add_previous_non_null(df, value_col, order_by, by, "_earlier")
    return with_previous.withColumn(value_col, F.coalesce(value_col, "_earlier")).drop(
        "_earlier"
    )


def add_previous_non_null(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the group's preceding rows."""
    last_in_partition = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("_place"))
    )
    carry = F.last("_summary", ignorenulls=True).over(_preceding_partitions_window(by))
    joined = _join_partition_carry(
        _slice(df, by, order_by), by, last_in_partition, carry
    )
    window = _within_partition_window(by).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        F.coalesce(F.last(value_col, ignorenulls=True).over(window), "_carry").alias(
            name
        ),
    )


def add_previous_value(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the previous row's ``value_col``, or null for the first row of a group."""
    partitioned = _slice(df, by, order_by)
    carry = F.lag("_summary").over(Window.partitionBy(*by).orderBy("_slice"))
    joined = _join_partition_carry(
        partitioned, by, F.max_by(value_col, "_place"), carry
    )
    window = _within_partition_window(by)
    previous = F.when(F.row_number().over(window) == 1, F.col("_carry")).otherwise(
        F.lag(value_col).over(window)
    )
    return joined.select(*df.columns, previous.alias(name))


def _slice(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID (``_slice``) and a row ID consecutive within it (``_place``).

    Spark resamples range boundaries on each execution, so checkpoint to give every consumer the same partitioning.
    """
    sort_keys = [*by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _join_partition_carry(
    partitioned: DataFrame, by: Sequence[str], summary: Column, carry: Column
) -> DataFrame:
    summaries = partitioned.groupBy("_slice", *by).agg(summary.alias("_summary"))
    carry_df = summaries.select("_slice", *by, carry.alias("_carry")).filter(
        "_carry IS NOT NULL"
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one carry row per partition.
    return join_null_safe(partitioned, F.broadcast(carry_df), ["_slice", *by], "left")


def _within_partition_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "_slice").orderBy("_place")


def _preceding_partitions_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
