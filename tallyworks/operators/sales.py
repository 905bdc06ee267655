"""Build sales fact tables from point-of-sale orders and order lines.

Both raw tables may contain exact duplicate rows, which are deduplicated. A line is included if it has a quantity,
a price and a matching order. Refunds are lines with a negative quantity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.labels import clean_label
from tallyworks.operators.joins import (
    find_hot_keys,
    repartition_unless_skewed,
    salted_join,
    star_join,
)
from tallyworks.operators.sizing import fits_broadcast, compute_task_count


def conform_labels(df: DataFrame) -> DataFrame:
    """Trim every string column and convert blank strings to null."""
    return df.withColumns(
        {name: clean_label(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"]).withColumn(
        "order_date", F.to_date("ordered_at")
    )


def prepare_order_lines(details: DataFrame) -> DataFrame:
    valid_lines = details.filter("quantity IS NOT NULL AND unit_price IS NOT NULL")
    # Duplicates match on every column. Including order_id lets Spark reuse any existing partitioning on it.
    return valid_lines.dropDuplicates(["detail_id", "order_id"])


def aggregate_order_totals(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per order that has lines, with the order's columns, ``order_date``, ``quantity`` and ``sales``.

    Lines are aggregated before the join, so it is one-to-one regardless of how many lines an order has.
    """
    sums = (
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(quantity * unit_price) AS sales"),
    )
    return deduplicate_orders(orders).join(
        prepare_order_lines(details).groupBy("order_id").agg(*sums), "order_id"
    )


def sales_fact(
    orders: DataFrame,
    details: DataFrame,
    customers: DataFrame | None = None,
    stores: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Build a fact table with one row per order line, joined to its order and the given dimensions.

    Passing ``products`` adds ``cost`` and ``profit``, which are null where the unit cost is unknown. To keep shuffles
    small, large dimensions are joined at order grain, while broadcast dimensions and the amounts are added last.
    """
    order_dims = {"customer_id": customers, "store_id": stores}
    large_dims = {
        key: table
        for key, table in order_dims.items()
        if table is not None and not fits_broadcast(table)
    }
    deferred_dims = {
        key: table for key, table in order_dims.items() if key not in large_dims
    } | {"product_id": products}
    fact = star_join(
        _join_lines_to_orders(details, orders.drop("note"), large_dims),
        deferred_dims,
        ["detail_id"],
        key_source=details,
    )
    fact = fact.withColumn("sales", F.expr("quantity * unit_price"))
    if products is None:
        return fact
    return fact.selectExpr(
        "*",
        "quantity * unit_cost AS cost",
        "quantity * (unit_price - unit_cost) AS profit",
    )


def order_parts(
    fact: DataFrame, part: str, order_columns: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum ``amounts`` by order and the line-level column ``part``, flagging one row per order with ``is_first``.

    Orders can then be counted both per part and overall without a distinct count. No shuffle is needed if the
    lines are already partitioned by order.
    """
    parts = fact.groupBy("order_id", *order_columns, part).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )
    return parts.withColumn(
        "is_first",
        F.row_number().over(Window.partitionBy("order_id").orderBy(part)) == 1,
    )


def _join_lines_to_orders(
    details: DataFrame, orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    if not dimensions and fits_broadcast(headers := deduplicate_orders(orders)):
        return prepare_order_lines(details).join(F.broadcast(headers), "order_id")
    n_partitions = compute_task_count(
        details.sparkSession, max(details.count(), orders.count())
    )
    headers = deduplicate_orders(
        repartition_unless_skewed(orders, "order_id", n_partitions)
    )
    headers = star_join(
        headers, dimensions, ["order_id"], key_source=orders, tasks=n_partitions
    )
    hot_keys = find_hot_keys(details, "order_id")
    if hot_keys is None:
        # Without skew on order_id, duplicates aren't skewed either, so deduplication and the join can share a shuffle.
        lines = prepare_order_lines(details.repartition(n_partitions, "order_id"))
        return lines.join(headers.repartition(n_partitions, "order_id"), "order_id")
    return salted_join(
        prepare_order_lines(details),
        headers,
        "order_id",
        ["detail_id"],
        hot_keys,
        "inner",
        n_partitions,
    )
