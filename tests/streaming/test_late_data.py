import datetime
import os
from decimal import Decimal

import pytest

from tallyworks.sources.catalog import read_stream
from tallyworks.sources.store import publish
from tallyworks.streaming.app import stream_abandoned_carts
from tallyworks.streaming.orders import stream_store_sales
from tallyworks.streaming.runner import run_stream
from tallyworks.streaming.stock import gold_stock_posting, stream_gold_sales
from tallyworks.streaming.windows import stream_sales
from tests.support.compare import assert_rows
from tests.support.tables import add_file

MIDNIGHT = datetime.datetime(2025, 10, 1)


def after(**offset):
    return MIDNIGHT + datetime.timedelta(**offset)


def test_abandoned_cart_is_emitted_after_timeout_and_retracted_by_late_checkout(
    spark, tmp_path
):
    def process_event(customer_id, event_name, event_time):
        add_file(
            tmp_path,
            "app_events",
            [(1, customer_id, event_name, event_time, "web", event_time)],
        )
        return stream_abandoned_carts(spark, str(tmp_path), tmp_path / "carts")

    assert process_event(7, "AddToCart", after(minutes=10)).isEmpty()
    assert_rows(
        process_event(None, None, after(minutes=41)),
        [(7, after(minutes=10), after(minutes=40))],
    )
    assert process_event(7, "Checkout", after(minutes=40)).isEmpty()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for file_no in range(2):
        add_file(
            tmp_path,
            "gold_movements",
            [(file_no, 1, "purchase", 5, None, MIDNIGHT, MIDNIGHT, None)],
        )
        mtime = after(days=-100 * file_no).timestamp()
        os.utime(
            tmp_path / "gold_movements.parquet" / f"{file_no:03d}.parquet",
            (mtime, mtime),
        )
        stock_df = gold_stock_posting(spark, str(tmp_path), tmp_path / "stock")
    assert stock_df.first().on_hand == 10


def test_resume_fails_when_checkpoint_is_missing(spark, awkward_source, tmp_path):
    with publish(spark, tmp_path) as release:
        release.state["batch"] = 3
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        stream_abandoned_carts(spark, awkward_source, tmp_path)


def test_far_future_order_does_not_cause_other_orders_to_be_dropped(spark, tmp_path):
    def process_orders(*orders):
        rows = [
            (order_id, None, 1, after(days=day), None, None, MIDNIGHT, None)
            for order_id, day in orders
        ]
        add_file(tmp_path, "cafe_orders", rows)
        return stream_store_sales(spark, str(tmp_path), tmp_path / "sales")

    add_file(
        tmp_path,
        "cafe_order_details",
        [(i, i, 1, "Tea", 1, Decimal(5)) for i in range(4)],
    )
    process_orders((0, 0), (1, 9_900))
    daily_orders_df = process_orders((2, 0), (3, 9), (1, 9_900)).select(
        "window_start", "n_orders"
    )
    assert_rows(
        daily_orders_df,
        [(after(days=0), 2), (after(days=9), 1), (after(days=9_900), 1)],
    )


def append_sales(source, *days):
    add_file(
        source,
        "gold_movements",
        [(0, 1, "sale", -2, None, after(days=day), MIDNIGHT, None) for day in days],
    )


def test_far_future_sale_does_not_cause_other_sales_to_be_dropped(spark, tmp_path):
    for days in ((0, 8, 9_900), (0, 8), (9,)):
        append_sales(tmp_path, *days)
        sales_df = stream_gold_sales(spark, str(tmp_path), tmp_path / "sales")
    expected = [
        (after(days=day), quantity)
        for day, quantity in ((0, 4), (8, 4), (9, 2), (9_900, 2))
    ]
    assert_rows(sales_df.select("window_start", "quantity"), expected)


def test_explicit_watermark_delay_drops_rows_for_closed_windows(spark, tmp_path):
    for days in ((0, 8, 10), (0, 8)):
        append_sales(tmp_path, *days)
        ledger_df = read_stream(spark, str(tmp_path), "gold_movements").selectExpr(
            "*", "-qty AS quantity", "0 AS sales"
        )
        windowed_df = stream_sales(ledger_df, "moved_at", "1 day", delay="3 days")
        published = run_stream(
            windowed_df,
            tmp_path / "sales",
            lambda df, release: release.upsert("days", df, ["window_start"]),
        )
    expected = [(after(days=0), 2), (after(days=8), 4), (after(days=10), 2)]
    assert_rows(published.read("days").select("window_start", "quantity"), expected)
