"""Customer segmentation and campaign targeting reports."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import rfm
from tallyworks.operators.cohorts import cohort_retention
from tallyworks.operators.measures import QUANTITY, SALES, Between, percent_of_group
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.operators.sales import order_parts
from tallyworks.operators.sizing import compute_task_count
from tallyworks.plans.cafe.inputs import (
    read_conformed,
    read_order_totals,
    read_sales_fact,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import publish
from tallyworks.workspace import materialize


def rfm_segmentation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value, and write the segments.

    Includes orders from ``since`` (inclusive) to ``as_of`` (exclusive), with recency measured at ``as_of``. By
    default, all orders are included and recency is measured on the day after the latest order.
    """
    segments = _build_customer_segments(spark, source, since, as_of)
    with publish(spark, output) as release:
        return release.write("customer_segments", segments)


def rfm_period_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: int = 6,
    ends: Sequence[str] | None = None,
) -> DataFrame:
    """Write each customer's RFM scores and segment for periods of ``months`` months, and return the history.

    ``ends`` lists the end dates of the periods to compute. Only those periods are overwritten. By default, the
    full history is rebuilt, with one period for each month that has an order, including guest orders.
    """
    end_dates = [datetime.date.fromisoformat(str(end)) for end in ends or ()]
    date_filter = (
        {
            "order_date": Between(
                low=rfm.period_start(F.lit(min(end_dates)), months), high=max(end_dates)
            )
        }
        if end_dates
        else None
    )
    orders = read_order_totals(spark, source, date_filter).select(
        "customer_id", "order_date", "sales"
    )
    n_tasks = None
    if ends is None:
        orders = materialize(orders)
        monthly_buyers = dict(
            orders.groupBy(F.last_day("order_date"))
            .agg(F.approx_count_distinct("customer_id"))
            .collect()
        )
        # Each month's buyers appear in up to ``months`` periods.
        end_dates = list(monthly_buyers)
        n_tasks = compute_task_count(spark, sum(monthly_buyers.values()) * months)
    history = rfm.segment_history(orders, end_dates, months, n_tasks)
    with publish(spark, output) as release:
        return release.write_parts(
            "segment_history",
            history,
            "period_end",
            None if ends is None else end_dates,
        )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by month of first purchase."""
    return cohort_retention(read_order_totals(spark, source))


def approx_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute RFM segments with approximate quantiles. Only scores near a boundary may differ from the exact ones."""
    return rfm.segment_customers(read_order_totals(spark, source), approx=True)


def rfm_segment_summary(
    spark: SparkSession, source: str, since: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Summarize customer count and revenue per segment. The date range is defined as in ``rfm_segmentation``."""
    return rfm.rfm_summary(_build_customer_segments(spark, source, since, as_of))


def rfm_segment_migration(
    spark: SparkSession, source: str, since: str = "2025-08-01"
) -> DataFrame:
    """Summarize customer transitions from segments based on orders before ``since`` to current segments."""
    orders = materialize(
        read_order_totals(spark, source).select(
            "order_id", "customer_id", "order_date", "sales"
        )
    )
    periods = (orders.filter(F.col("order_date") < F.lit(since).cast("date")), orders)
    previous, current = run_concurrently(
        spark, *(partial(rfm.segment_customers, period) for period in periods)
    )
    return rfm.segment_migration(previous, current)


def rfm_segment_category_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute customer count, quantity, sales and share of segment sales for each segment and category.

    Order lines are aggregated once, by customer and category. The same aggregate is reused to derive the segments.
    """
    fact = read_sales_fact(spark, source)
    order_categories = order_parts(
        fact, "category", ["customer_id", "order_date"], ["quantity", "sales"]
    )
    purchases = materialize(
        order_categories.groupBy("customer_id", "category").agg(
            F.max("order_date").alias("last_order_date"),
            F.count_if("is_first").alias("frequency"),
            QUANTITY.column,
            SALES.column,
        )
    )
    history = (
        purchases.withColumnRenamed("sales", "monetary")
        .groupBy("customer_id")
        .agg(*rfm.history_merge_aggregates())
    )
    segments = rfm.assign_rfm_segments(rfm.add_rfm_scores(rfm.rfm_metrics(history)))
    return (
        purchases.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "category")
        .agg(F.count("*").alias("n_customers"), QUANTITY.column, SALES.column)
        .withColumn("segment_pct", percent_of_group("sales", within=["segment"]))
    )


def tier_upsell_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Rank Silver customers with in-app payments in the ``vip`` or ``potential`` segments by descending spend."""
    silver_customers = read_conformed(spark, source, "customers").filter(
        "tier = 'Silver' AND app_joined_on IS NOT NULL"
    )
    payers = (
        read_table(spark, source, "app_events")
        .filter("event_name = 'Payment'")
        .groupBy("customer_id")
        .agg(F.max("event_ts").alias("last_payment_at"))
    )
    candidates = (
        rfm.segment_customers(read_order_totals(spark, source))
        .filter("segment IN ('vip', 'potential')")
        .join(silver_customers, "customer_id")
        .join(payers, "customer_id")
        .select(
            "customer_id", "customer_name", "segment", "monetary", "last_payment_at"
        )
    )
    return add_row_numbers(
        candidates, [F.desc("monetary"), "customer_id"], name="priority_no"
    ).drop("n_rows")


def _build_customer_segments(
    spark: SparkSession, source: str, since: str | None, as_of: str | None
) -> DataFrame:
    as_of_date = datetime.date.fromisoformat(as_of) if as_of else None
    end_date = (
        as_of_date - datetime.timedelta(days=1) if as_of_date else datetime.date.max
    )
    date_filter = {
        "order_date": Between(low=since or str(datetime.date.min), high=str(end_date))
    }
    return rfm.segment_customers(
        read_order_totals(spark, source, date_filter if since or as_of else None),
        as_of=as_of_date,
    )
