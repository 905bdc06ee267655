"""Stock levels from a ledger of signed movements. Stock starts at zero and may go negative."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money, null_as_zero
from tallyworks.operators.ordering import add_running_total


def stock_totals(movements: DataFrame) -> DataFrame:
    """Sum each item's inbound, outbound and on-hand quantity and its priced sales. Supports batch and streaming."""
    return movements.groupBy("item_id").agg(
        F.expr("sum(greatest(qty, 0)) AS qty_in"),
        F.expr("-sum(least(qty, 0)) AS qty_out"),
        F.expr("sum(qty) AS on_hand"),
        as_money(
            null_as_zero(F.expr("-sum(IF(kind = 'sale', qty * unit_price, NULL))"))
        ).alias("sales_value"),
        F.expr("count(*) AS n_movements"),
        F.expr("max(moved_at) AS last_moved_at"),
    )


def inventory_balance(
    movements: DataFrame, item_col: str, date_col: str, qty_col: str
) -> DataFrame:
    """Compute each item's ``net_qty`` and closing ``balance`` for every date on which it has movements.

    The window runs over daily totals, so it sees at most one row per day even for the busiest item.
    """
    daily_totals = movements.groupBy(item_col, date_col).agg(
        F.sum(qty_col).alias("net_qty")
    )
    window = (
        Window.partitionBy(item_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_totals.withColumn("balance", F.sum("net_qty").over(window))


def find_oversold_sales(movements: DataFrame) -> DataFrame:
    """Return the sales that left an item's stock negative, with the prior stock level and the shortfall."""
    ledger = movements.selectExpr(
        "movement_id",
        "item_id",
        "moved_at",
        "qty",
        "kind = 'sale' AND qty < 0 AS is_sale",
    )
    return (
        add_running_total(
            ledger, "qty", ["moved_at", "movement_id"], ["item_id"], "stock_after"
        )
        .filter("is_sale AND stock_after < 0")
        .selectExpr(
            "movement_id",
            "item_id",
            "moved_at",
            "qty",
            "stock_after - qty AS stock_before",
            "-greatest(stock_after, qty) AS short_qty",
        )
    )


def stock_valuation(catalogue: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile the catalogue with the ledger, returning status, stock weight and list value for items in either."""
    stock = movements.groupBy("item_id").agg(F.sum("qty").alias("booked"))
    status_expr = """
        CASE WHEN is_listed IS NULL THEN 'not_in_catalogue'
             WHEN booked IS NULL THEN 'never_moved'
             WHEN booked < 0 THEN 'negative'
             ELSE 'ok' END"""
    return (
        catalogue.withColumn("is_listed", F.lit(True))
        .join(stock, "item_id", "full")
        .withColumn("on_hand", null_as_zero("booked"))
        .selectExpr(
            "item_id",
            f"{status_expr} AS status",
            "item_name",
            "karat",
            "on_hand",
            "CAST(on_hand * weight_g AS DECIMAL(38,3)) AS stock_weight_g",
            "CAST(on_hand * list_price AS DECIMAL(38,2)) AS stock_value",
        )
    )
