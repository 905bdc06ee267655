"""Data quality checks for the business tables: column profiling and order outlier detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money
from tallyworks.operators.outliers import approx_fences_by_group, find_outlier_rows
from tallyworks.operators.profiling import column_info, describe
from tallyworks.plans.cafe.inputs import read_order_totals
from tallyworks.sources.catalog import read_table
from tallyworks.workspace import materialize

LARGEST_TABLES = ("cafe_orders", "cafe_order_details", "app_events")


def approx_column_profile(
    spark: SparkSession, source: str, tables: Sequence[str] = LARGEST_TABLES
) -> DataFrame:
    """Return exact row and null counts and approximate distinct counts per column, without shuffling input rows."""
    profiles = (
        column_info(read_table(spark, source, table), approx_distinct=True).select(
            F.lit(table).alias("table_name"),
            "column_name",
            "n_rows",
            "n_null",
            "approx_distinct",
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, profiles)


def approx_order_value_fences(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate order value quartiles and counts of high and low outliers for each channel."""
    orders = read_order_totals(spark, source).withColumn("sales", as_money("sales"))
    return approx_fences_by_group(
        orders, "channel", "sales", "order_id"
    ).withColumnRenamed("n_rows", "n_orders")


def order_size_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of order quantity and value."""
    return describe(read_order_totals(spark, source), ["quantity", "sales"])


def unusual_orders(spark: SparkSession, source: str, k: float = 3.0) -> DataFrame:
    """Return orders valued more than ``k`` * IQR below Q1 or above Q3, to check for point-of-sale errors."""
    columns = (
        "order_id",
        "store_id",
        "ordered_at",
        "channel",
        "quantity",
        as_money("sales").alias("sales"),
    )
    return find_outlier_rows(
        materialize(read_order_totals(spark, source).select(*columns)), "sales", k
    )
