"""Reports and audits of the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import backups, inventory
from tallyworks.operators.costing import fifo_profit
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import publish


def gold_daily_stock_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's closing stock balance for every day on which it had movements.

    Late-arriving entries are attributed to their movement date.
    """
    movements = read_table(spark, source, "gold_movements").withColumn(
        "moved_on", F.to_date("moved_at")
    )
    return inventory.inventory_balance(movements, "item_id", "moved_on", "qty")


def gold_oversold_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales that exceed the stock on hand, which indicate missing or incorrect ledger entries."""
    return inventory.find_oversold_sales(read_table(spark, source, "gold_movements"))


def gold_sales_profit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every sale with its FIFO cost and gross profit.

    Each run is a full refresh, since a late-arriving entry changes the cost of all later sales of that item.
    """
    with publish(spark, output) as release:
        return release.write(
            "costed_sales", fifo_profit(read_table(spark, source, "gold_movements"))
        )


def gold_stock_valuation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the ledger with the restored catalogue, and value the stock by weight and list price."""
    catalogue = backups.restore(read_table(spark, source, "gold_backups"), "item_id")
    return inventory.stock_valuation(
        catalogue, read_table(spark, source, "gold_movements")
    )
