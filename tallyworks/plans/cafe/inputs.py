"""Readers for the cafe chain's tables, with conformed labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.measures import (
    QUANTITY,
    SALES,
    Filters,
    apply_filters,
    aggregate_measures,
)
from tallyworks.operators.sales import (
    conform_labels,
    aggregate_order_totals,
    sales_fact,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import latest_release

_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "store_id",
    "channel",
    "payment_method",
)
_DIMENSION_BY_COLUMN = {
    "tier": "customers",
    "gender": "customers",
    "store_name": "stores",
    "city": "stores",
    "product_name": "products",
}


def read_conformed(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``orders``, ``order_details``, ``customers``, ``products`` or ``stores`` and conform its labels."""
    return conform_labels(read_table(spark, source, f"cafe_{table}"))


def read_tables(spark: SparkSession, source: str, *tables: str) -> dict[str, DataFrame]:
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                *(partial(read_conformed, spark, source, name) for name in tables),
            ),
        )
    )


def read_order_totals(
    spark: SparkSession,
    source: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return one row per order with lines matching ``filters``, for reports that need no line-level detail."""
    if fact or set(filters or ()) - set(_ORDER_COLUMNS):
        return aggregate_measures(
            read_sales_fact(spark, source, filters=filters, fact=fact),
            _ORDER_COLUMNS,
            [QUANTITY, SALES],
        )
    orders, details = read_tables(spark, source, "orders", "order_details").values()
    return aggregate_order_totals(_push_down_filters(orders, filters), details)


def read_sales_fact(
    spark: SparkSession,
    source: str,
    *dimensions: str,
    filters: Filters | None = None,
    fact: str | None = None,
) -> DataFrame:
    """Return the order lines matching ``filters``, joined to at least the requested ``dimensions``.

    Valid dimensions are ``customers``, ``products`` and ``stores``. ``fact`` is the output location of
    ``sales_fact_build``; if given, the prebuilt table is read and no joins are performed.
    """
    filters = filters or {}
    if fact:
        lines = latest_release(spark, fact).read("sales_fact")
        period = filters.get("order_date")
        if isinstance(period, Mapping):
            lines = lines.filter(
                F.col("order_month").between(
                    F.trunc(F.lit(period["low"]), "month"), period["high"]
                )
            )
        return apply_filters(lines, filters)
    required_dims = {
        *dimensions,
        *(
            _DIMENSION_BY_COLUMN[name]
            for name in filters
            if name in _DIMENSION_BY_COLUMN
        ),
    }
    tables = read_tables(spark, source, "orders", "order_details", *required_dims)
    orders, details = (
        _push_down_filters(tables.pop(name), filters)
        for name in ("orders", "order_details")
    )
    return apply_filters(sales_fact(orders, details, **tables), filters)


def _push_down_filters(table: DataFrame, filters: Filters | None) -> DataFrame:
    """Apply the filters on this table's columns before deduplication.

    Spark cannot push them down itself. Doing so is safe because exact duplicates match the same predicates.
    """
    if filters and "ordered_at" in table.columns:
        table = table.withColumn("order_date", F.to_date("ordered_at"))
    return apply_filters(
        table, {name: filters[name] for name in filters or () if name in table.columns}
    )
