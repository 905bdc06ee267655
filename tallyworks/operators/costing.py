"""Cost of goods sold using first-in, first-out (FIFO) costing.

Matching sales to overlapping receipts would require a range join per item. Instead, each item's inbound and outbound
units are numbered cumulatively. A sale of units ``(a, b]`` costs the cumulative cost at ``b`` minus the cumulative
cost at ``a``, and each of these is derived from the single receipt containing that unit. This takes only two sorts,
both of which distribute a skewed item across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money
from tallyworks.operators.ordering import fill_forward, add_running_totals


def fifo_profit(movements_df: DataFrame) -> DataFrame:
    """Compute ``pieces``, ``sales_value``, ``cost``, ``uncosted_pieces`` and ``profit`` for each sale.

    All movement types are included, ordered by timestamp and then ID. An item's k-th outbound unit is matched to its
    k-th inbound unit, even if that is received later. A unit is uncosted if it is never received or is received
    without a price. Profit is null if the sale has an uncosted unit or no sale price.
    """
    ledger_df = _with_cumulative_quantities(movements_df)
    receipts_df = ledger_df.filter("priced_qty > 0").selectExpr(
        "item_id",
        "movement_id",
        "pieces_in - qty AS piece",
        "0 AS sign",
        "struct(pieces_in AS last_piece, unit_price, priced_in, value_in) AS receipt",
    )
    sale_boundaries_df = ledger_df.filter("is_sale").selectExpr(
        "item_id",
        "movement_id",
        "stack(2, pieces_out - qty_out, -1, pieces_out, 1) AS (piece, sign)",
        "moved_at",
        "qty_out AS pieces",
        "unit_price",
    )
    boundaries_df = receipts_df.unionByName(
        sale_boundaries_df, allowMissingColumns=True
    )
    return (
        fill_forward(boundaries_df, "receipt", ["piece", "movement_id"], ["item_id"])
        .filter("sign <> 0")
        .withColumn("unused", F.expr("greatest(receipt.last_piece - piece, 0)"))
        .groupBy("movement_id", "item_id", "moved_at", "pieces", "unit_price")
        .agg(
            F.expr(
                "coalesce(sum(sign * (receipt.value_in - unused * receipt.unit_price)), 0) AS cost"
            ),
            F.expr(
                "pieces - coalesce(sum(sign * (receipt.priced_in - unused)), 0) AS uncosted_pieces"
            ),
        )
        .select(
            "movement_id",
            "item_id",
            "moved_at",
            "pieces",
            as_money(F.expr("pieces * unit_price")).alias("sales_value"),
            as_money("cost").alias("cost"),
            "uncosted_pieces",
            as_money(
                F.expr("IF(uncosted_pieces = 0, pieces * unit_price - cost, NULL)")
            ).alias("profit"),
        )
    )


def _with_cumulative_quantities(movements_df: DataFrame) -> DataFrame:
    """Add per-item running totals of inbound, outbound and priced inbound quantity, and of inbound value."""
    ledger_df = movements_df.filter("qty <> 0").selectExpr(
        "movement_id",
        "item_id",
        "moved_at",
        "qty",
        "unit_price",
        "kind = 'sale' AND qty < 0 AS is_sale",
        "greatest(qty, 0) AS qty_in",
        "-least(bigint(qty), 0) AS qty_out",
        "IF(unit_price IS NULL, 0, greatest(qty, 0)) AS priced_qty",
        "greatest(qty, 0) * unit_price AS value",
    )
    total_cols = {
        "pieces_in": "qty_in",
        "pieces_out": "qty_out",
        "priced_in": "priced_qty",
        "value_in": "value",
    }
    return add_running_totals(
        ledger_df, total_cols, ["moved_at", "movement_id"], ["item_id"]
    )
