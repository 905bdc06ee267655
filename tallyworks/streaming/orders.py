"""Sales and customer metrics from the point-of-sale order stream. Order lines come from a static table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money
from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.measures import ORDERS, QUANTITY, SALES, aggregate_measures
from tallyworks.operators.rfm import (
    history_merge_aggregates,
    aggregate_purchase_history,
)
from tallyworks.operators.sales import conform_labels, aggregate_order_totals
from tallyworks.operators.sizing import create_local_df
from tallyworks.sources.catalog import (
    validate_batch_schema,
    read_stream,
    read_table,
    with_file_uris,
)
from tallyworks.sources.store import Release
from tallyworks.streaming.runner import advance_max_timestamp, run_stream
from tallyworks.streaming.windows import ClosingWindows

_BOOKED_SALES_SCHEMA = """
    order_date date, store_id bigint, booked_on date, status string, n_orders bigint, quantity bigint,
    sales decimal(38,2)"""


def stream_hourly_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order count, quantity and sales per hour and channel, including all late-arriving orders."""

    def update_hourly_sales(orders: DataFrame, release: Release) -> None:
        _add_to_windows(release, "hourly_sales", orders, "1 hour", "channel")

    return _run_deduplicated_order_stream(
        spark, source, output, files_per_batch, update_hourly_sales
    ).read("hourly_sales")


def stream_rfm_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each customer's last order date, order count and spend for RFM scoring."""

    def update_customer_metrics(orders: DataFrame, release: Release) -> None:
        history = aggregate_purchase_history(orders.filter("customer_id IS NOT NULL"))
        release.accumulate(
            "customer_metrics", history, ["customer_id"], history_merge_aggregates()
        )

    return _run_deduplicated_order_stream(
        spark, source, output, files_per_batch, update_customer_metrics
    ).read("customer_metrics")


def stream_store_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each store's daily order count, quantity and sales. A late order counts toward its order date."""

    def update_daily_sales(orders: DataFrame, release: Release) -> None:
        _add_to_windows(release, "store_sales", orders, "1 day", "store_id")

    return _run_deduplicated_order_stream(
        spark, source, output, files_per_batch, update_daily_sales
    ).read("store_sales")


def stream_sales_day_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delay: str = "2 hours",
    follow: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Finalize each store's daily sales ``delay`` after midnight, and record late orders as amendments.

    By default the job exits after processing the backlog. With a ``follow`` interval such as ``1 minute``, it polls
    for new files until stopped. ``arrivals`` overrides the source of the orders; their lines still come from
    ``source``. Only open days are held as running state. A row's ``status`` is ``open``, ``closed`` or
    ``amendment``, and no order is ever dropped.
    """
    daily_windows = ClosingWindows(
        "1 day", delay, by=["store_id"], amounts=["n_orders", "quantity", "sales"]
    )

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        if release.state.setdefault("delay", delay) != delay:
            raise ValueError(
                f"The days at {release.location} close after {release.state['delay']}"
            )
        batch_df = validate_batch_schema(batch_df, "cafe_orders").select(
            "order_id", "store_id", "ordered_at", "loaded_at"
        )
        orders = _aggregate_new_orders(batch_df, release, source)
        orders = orders.withColumns({"n_orders": F.lit(1), "sales": as_money("sales")})
        daily_windows.add(
            release,
            orders,
            "ordered_at",
            "loaded_at",
            advance_max_timestamp(release, batch_df, "loaded_at"),
        )

    stream_df = read_stream(spark, arrivals or source, "cafe_orders", files_per_batch)
    release = run_stream(with_file_uris(stream_df), output, apply_batch, follow)
    if not release.tables:
        return create_local_df(spark, [], _BOOKED_SALES_SCHEMA)
    key_exprs = (
        "date(window_start) AS order_date",
        "store_id",
        "date(booked) AS booked_on",
    )
    return daily_windows.read(release).selectExpr(
        *key_exprs, "status", *daily_windows.amounts
    )


def _add_to_windows(
    release: Release,
    table: str,
    orders: DataFrame,
    window_duration: str,
    group_col: str,
) -> None:
    key = ["window_start", group_col]
    windowed_df = orders.withColumn(
        "window_start", F.window("ordered_at", window_duration).start
    )
    aggregates = [F.sum("n_orders").alias("n_orders"), QUANTITY.column, SALES.column]
    release.accumulate(
        table,
        aggregate_measures(windowed_df, key, [ORDERS, QUANTITY, SALES]),
        key,
        aggregates,
    )


def _run_deduplicated_order_stream(
    spark: SparkSession,
    source: str,
    output: str | None,
    files_per_batch: int | None,
    process_orders: Callable[[DataFrame, Release], None],
) -> Release:
    """Run the order stream, calling ``process_orders`` with the totals of each batch's new orders."""

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        orders = batch_df.select(
            "order_id", "customer_id", "store_id", "ordered_at", "channel"
        )
        process_orders(_aggregate_new_orders(orders, release, source), release)

    return run_stream(
        read_stream(spark, source, "cafe_orders", files_per_batch), output, apply_batch
    )


def _aggregate_new_orders(
    batch_df: DataFrame, release: Release, source: str
) -> DataFrame:
    """Deduplicate orders within and across batches, and return the totals of the new ones.

    A duplicate can arrive at any time, so seen orders can never expire. To avoid unbounded streaming state, they
    are stored in a table, from which each batch reads only its own range of ids.
    """
    order_ids = BatchKeys(batch_df.select("order_id"))
    orders = conform_labels(batch_df.distinct())
    if "counted_orders" in release.tables:
        orders = orders.join(
            order_ids.near(release.read("counted_orders")), "order_id", "left_anti"
        )
    details = order_ids.near(read_table(release.spark, source, "cafe_order_details"))
    return aggregate_order_totals(release.append("counted_orders", orders), details)
