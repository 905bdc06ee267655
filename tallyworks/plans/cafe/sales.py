"""The sales dashboard and its drill-down reports.

All reports accept the dashboard's ``filters``, which map sales fact columns to allowed values or a range. If ``fact``
is set to the output location of ``sales_fact_build``, they read that table instead of joining the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_as_zero, percent
from tallyworks.operators import measures
from tallyworks.operators.joins import lookup_join, repartition_unless_skewed
from tallyworks.operators.measures import (
    CUSTOMERS,
    ORDERS,
    PROFIT,
    QUANTITY,
    SALES,
    STORES,
    Between,
    Filters,
)
from tallyworks.operators.panels import kpi_panels
from tallyworks.operators.sales import order_parts
from tallyworks.operators.sizing import compute_task_count
from tallyworks.plans.cafe.inputs import (
    read_conformed,
    read_order_totals,
    read_sales_fact,
)
from tallyworks.plans.cafe.loading import sales_fact_build
from tallyworks.sources.store import publish
from tallyworks.workspace import resolve_output_location

TREE_LEVELS = ("store_name", "gender", "payment_method", "category", "product_name")
DASHBOARD_PANELS = {
    "month": ("month_start",),
    "channel": ("channel",),
    "product": ("product_id",),
    **{f"tree{depth}": TREE_LEVELS[:depth] for depth in range(1, len(TREE_LEVELS) + 1)},
    "crosstab": ("channel", "category"),
}
YEAR_TO_NOVEMBER = Between(low="2025-01-01", high="2025-11-30")
COUNTER_CHANNELS = ("In-store", "Take-away")
CHANNEL_HEADINGS = {
    "Delivery": "delivery",
    "In-store": "in_store",
    "Take-away": "take_away",
}
DELIVERED_TEA = "category = 'Tea' AND channel = 'Delivery'"
AUTUMN_TOP_TIER_FILTERS = {
    "order_date": Between(low="2025-08-01", high="2025-10-31"),
    "channel": ("Delivery", "Take-away"),
    "tier": ("Gold", "Platinum"),
}


def sales_dashboard_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Write the overview panels: sales KPIs in total and by month, channel and product.

    The previous panels remain readable until the new ones are fully written.
    """
    lines = read_sales_fact(spark, source, "products", filters=filters, fact=fact)
    with publish(spark, output) as release:
        return release.write("sales_panels", _build_overview_panels(lines))


def filtered_sales_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Between | None = YEAR_TO_NOVEMBER,
    stores: Sequence[str] | None = measures.ALL_VALUES,
    channels: Sequence[str] | None = COUNTER_CHANNELS,
    fact: str | None = None,
) -> DataFrame:
    """Write both dashboard pages using the same filters: totals, trend, channels, products, crosstab and tree.

    ``stores`` and ``channels`` take a list of names, or ``"*"`` for any non-null name. None disables a filter. The
    filters are saved with the panels. If ``fact`` is omitted, the sales fact is first built at the output location.
    """
    if fact is None:
        fact = output = resolve_output_location(spark, output)
        sales_fact_build(spark, source, fact)
    date_range = period and {bound: str(day) for bound, day in period.items()}
    requested_filters = {
        "order_date": date_range,
        "store_name": stores,
        "channel": channels,
    }
    active_filters = {
        column: allowed
        for column, allowed in requested_filters.items()
        if allowed is not None
    }
    lines = read_sales_fact(spark, source, filters=active_filters, fact=fact)
    lines = repartition_unless_skewed(
        lines, "order_id", compute_task_count(spark, lines.count())
    )
    panels = kpi_panels(
        lines.withColumn("month_start", F.trunc("order_date", "month")),
        DASHBOARD_PANELS,
    )
    with publish(spark, output) as release:
        release.state["selection"] = active_filters
        return release.write("dashboard_panels", panels)


def city_sales_kpis(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return store count, order count, quantity, sales and profit per city, to compare the chain's markets."""
    lines = read_sales_fact(
        spark, source, "stores", "products", filters=filters, fact=fact
    )
    return measures.sales_kpis(lines, by=["city"])


def product_performance(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return each product's name, quantity, sales, profit and margin, to compare volume with profitability."""
    lines = read_sales_fact(spark, source, "products", filters=filters, fact=fact)
    return measures.product_performance(lines)


def payment_method_shares(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return sales and share of total sales for each payment method."""
    return measures.share_of_total(
        read_order_totals(spark, source, filters, fact), ["payment_method"], SALES
    )


def monthly_sales_change(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return monthly sales and month-over-month change, per store and chain-wide (``is_total``).

    Months with no sales are filled with zero.
    """
    orders = read_order_totals(spark, source, filters, fact)
    by_store = measures.monthly_trend(orders, "order_date", by=["store_id"])
    series = by_store.groupingSets(
        [["store_id", "month_start"], ["month_start"]], "store_id", "month_start"
    ).agg(
        (F.grouping("store_id") == 1).alias("is_total"), QUANTITY.column, SALES.column
    )
    return measures.add_period_change(
        series, "month_start", "sales", by=["is_total", "store_id"]
    )


def sales_decomposition_tree(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Break down sales hierarchically by store, gender, payment method, category and product."""
    lines = read_sales_fact(
        spark, source, "customers", "stores", "products", filters=filters, fact=fact
    )
    return measures.decomposition_tree(lines, TREE_LEVELS, SALES)


def channel_category_crosstab(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Pivot sales by category and channel, with row and column totals."""
    lines = read_sales_fact(spark, source, filters=filters, fact=fact)
    return measures.crosstab(
        lines,
        "category",
        "channel",
        SALES,
        CHANNEL_HEADINGS,
        "other_channel",
        "all_channels",
    )


def sales_kpi_gauges(
    spark: SparkSession,
    source: str,
    selection: str = DELIVERED_TEA,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return the share of orders, quantity, sales and profit from lines matching the SQL predicate ``selection``."""
    gauges = [replace(ORDERS, name="orders"), QUANTITY, SALES, PROFIT]
    lines = read_sales_fact(spark, source, "products", filters=filters, fact=fact)
    return measures.kpi_gauges(lines, F.expr(selection), gauges)


def sales_slice(
    spark: SparkSession,
    source: str,
    filters: Filters = AUTUMN_TOP_TIER_FILTERS,
    fact: str | None = None,
) -> DataFrame:
    """Apply the dashboard filters and aggregate the sales measures by store and payment method."""
    lines = read_sales_fact(spark, source, "products", filters=filters, fact=fact)
    group_cols = ["store_id", "payment_method"]
    return measures.slice_measures(
        lines, filters, group_cols, [ORDERS, CUSTOMERS, QUANTITY, SALES, PROFIT]
    )


def top_categories(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return the top category by sales and the top category by profit margin."""
    lines = read_sales_fact(spark, source, "products", filters=filters, fact=fact)
    return measures.get_top_groups(lines, "category", [SALES, measures.MARGIN])


def store_channel_shares(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return each channel's share of sales per store, alongside its chain-wide share."""
    orders = read_order_totals(spark, source, filters, fact)
    totals = measures.aggregate_measures(
        orders, ["store_id", "channel"], [ORDERS, SALES]
    )
    channel_sales, chain_sales = (
        F.sum("sales").over(Window.partitionBy(*cols)) for cols in (["channel"], [])
    )
    return lookup_join(
        totals, read_conformed(spark, source, "stores"), "store_id", ["channel"]
    ).select(
        "store_id",
        "channel",
        "store_name",
        "n_orders",
        "sales",
        measures.percent_of_group("sales", within=["store_id"]).alias("store_pct"),
        percent(channel_sales, chain_sales).alias("chain_pct"),
    )


def _build_overview_panels(fact: DataFrame) -> DataFrame:
    """Build all four overview panels in a single pass over the order lines.

    Distinct counts for every panel would expand each line into 12 rows. Since an order has one store, month and
    channel, order counts are additive across those dimensions, so the panels roll up from a small per-store aggregate.
    """
    measure_cols = ("quantity", "sales", "profit")
    sum_exprs = [F.sum(column).alias(column) for column in measure_cols]
    order_dims = ["store_id", "month", "channel"]
    is_product = F.grouping("product_id") == 0
    n_orders = F.when(is_product, F.count("*")).otherwise(F.count_if("is_first"))
    per_store = (
        order_parts(
            fact.withColumn("month", F.trunc("order_date", "month")),
            "product_id",
            order_dims,
            measure_cols,
        )
        .groupingSets(
            [order_dims, ["store_id", "product_id"]], *order_dims, "product_id"
        )
        .agg(is_product.alias("is_product"), n_orders.alias("n_orders"), *sum_exprs)
    )
    panel_member_expr = """
        explode(IF(
            is_product,
            map('product', string(product_id)),
            map('total', 'all', 'month', date_format(month, 'yyyy-MM'), 'channel', channel)
        )) AS (panel, member)"""
    default_total_row = fact.sparkSession.sql(
        "SELECT 'total' AS panel, 'all' AS member"
    )
    return (
        per_store.selectExpr("*", panel_member_expr)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("panel", "member")
        .agg(
            STORES.column, null_as_zero(F.sum("n_orders")).alias("n_orders"), *sum_exprs
        )
        .withColumn("sales_pct", measures.percent_of_group("sales", within=["panel"]))
    )
