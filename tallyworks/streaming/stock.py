"""Stock levels and sales from the gold shop's stream of ledger movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.inventory import stock_totals
from tallyworks.sources.catalog import read_stream
from tallyworks.sources.store import Release
from tallyworks.streaming.runner import run_stream
from tallyworks.streaming.windows import stream_sales


def gold_stock_posting(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each item's inbound, outbound and on-hand quantities. Every movement is posted once, however late.

    The state is one row per item, and a batch writes only the items that had movements.
    """
    totals = stock_totals(read_stream(spark, source, "gold_movements", files_per_batch))
    return run_stream(
        totals, output, lambda df, release: release.upsert("stock", df, ["item_id"])
    ).read("stock")


def stream_gold_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the shop's daily sales count, quantity and value. A late-arriving sale counts toward its sale date.

    The state is only one row per day, so no watermark is needed.
    """
    ledger = read_stream(spark, source, "gold_movements", files_per_batch).filter(
        "kind = 'sale'"
    )
    sales = ledger.selectExpr(
        "moved_at", "-bigint(qty) AS quantity", "-(qty * unit_price) AS sales"
    )

    def upsert_daily_sales(updates_df: DataFrame, release: Release) -> None:
        release.upsert("daily_sales", updates_df, ["window_start"])

    return run_stream(
        stream_sales(sales, "moved_at", "1 day"), output, upsert_daily_sales
    ).read("daily_sales")
