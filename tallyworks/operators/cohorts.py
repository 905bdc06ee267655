"""Customer retention analysis by monthly cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money, null_as_zero, percent
from tallyworks.operators.measures import SALES
from tallyworks.operators.sizing import freeze


def cohort_retention(
    orders_df: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Return monthly active customers, orders and sales per cohort, from its first month to the latest in the data.

    Expects one row per order. A customer's cohort is the month of their first order. Guest orders are excluded, and
    inactive months are filled with zeros. Both windows run over monthly aggregates, so even the most active customer
    contributes at most one row per month.
    """
    customer_months_df = (
        orders_df.filter(F.col(customer_col).isNotNull())
        .groupBy(customer_col, F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("n_orders"), SALES.column)
    )
    activity_df = freeze(
        customer_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(customer_col))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("n_active"),
            F.sum("n_orders").alias("n_orders"),
            SALES.column,
        )
    )
    calendar_df = (
        activity_df.filter("month = cohort_month")
        .select(
            "cohort_month", activity_df.agg(F.max("month")).scalar().alias("last_month")
        )
        .selectExpr(
            "cohort_month",
            "explode(sequence(cohort_month, last_month, INTERVAL 1 MONTH)) AS month",
        )
    )
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return (
        activity_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("cohort_month", "month")
        .agg(
            *(
                null_as_zero(F.max(metric)).alias(metric)
                for metric in ("n_active", "n_orders", "sales")
            )
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "n_active",
            "n_orders",
            as_money("sales").alias("sales"),
            percent("n_active", "cohort_size").alias("retention_pct"),
        )
    )
