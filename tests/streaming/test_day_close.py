import datetime
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.sources.store import latest_release
from tallyworks.streaming.orders import stream_sales_day_close
from tallyworks.streaming.orders_sql import CLOSED_DAYS_AND_AMENDMENTS
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import add_file, read_rows

MIDNIGHT = datetime.datetime(2025, 11, 1)


def date_at_offset(days):
    return MIDNIGHT.date() + datetime.timedelta(days=days)


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes a file of (id, order time, load time) orders, timed in hours from ``MIDNIGHT``."""
    add_file(
        tmp_path,
        "cafe_order_details",
        [(i, i, 1, "Tea", 1, Decimal(5)) for i in range(100)],
    )
    (tmp_path / "cafe_orders.parquet").mkdir()

    def add_orders(*orders):
        times = [
            (i, *(MIDNIGHT + datetime.timedelta(hours=h) for h in hours))
            for i, *hours in orders
        ]
        add_file(
            tmp_path / "drafts",
            "cafe_orders",
            [
                (i, None, 1, ordered_at, None, None, loaded_at, None)
                for i, ordered_at, loaded_at in times
            ],
        )
        staged_file = max((tmp_path / "drafts" / "cafe_orders.parquet").iterdir())
        (tmp_path / "cafe_orders.parquet" / staged_file.name).hardlink_to(staged_file)

    return add_orders


def test_micro_batches_in_load_order_match_batch_totals(spark, source, tmp_path):
    orders = [
        tuple(row.values())
        for row in sorted(
            read_rows(source, "cafe_orders"), key=lambda row: row["loaded_at"]
        )
    ]
    for batch in (orders[: len(orders) // 2 + 1], orders[len(orders) // 2 :]):
        add_file(tmp_path, "cafe_orders", batch)
        daily_sales_df = stream_sales_day_close(
            spark, source, tmp_path / "days", arrivals=str(tmp_path)
        )
    assert_matches_sql(daily_sales_df, source, CLOSED_DAYS_AND_AMENDMENTS)


def test_state_is_bounded_and_closed_days_are_immutable(spark, land, tmp_path):
    for day in range(3):
        day_start = 24 * day
        on_time_order = (day, day_start + 8, day_start + 9)
        order_at_cutoff = (10 + day, day_start - 1, day_start + 2)
        late_arriving_orders = [(20, 12, 12)] if day == 2 else []
        land(on_time_order, order_at_cutoff, *late_arriving_orders)
        daily_sales_df = stream_sales_day_close(spark, str(tmp_path), tmp_path / "days")
        assert (
            latest_release(spark, tmp_path / "days").read("open_windows").count() == 1
        )

    expected = [
        (0, 0, "closed"),
        (1, 1, "closed"),
        (2, 2, "open"),
        (-1, 0, "amendment"),
        (1, 2, "amendment"),
    ]
    expected = [
        (date_at_offset(order_day), date_at_offset(booked_day), status, 1)
        for order_day, booked_day, status in expected
    ]
    expected.append((date_at_offset(0), date_at_offset(1), "amendment", 2))
    assert_rows(
        daily_sales_df.select("order_date", "booked_on", "status", "n_orders"), expected
    )


def test_follow_mode_processes_new_files_and_fails_on_schema_drift(
    spark, land, tmp_path
):
    def wait_for_release(release_no):
        deadline = time.monotonic() + 120
        while latest_release(spark, tmp_path / "days").number < release_no:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    land((1, 8, 9))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_sales_day_close,
            spark,
            str(tmp_path),
            tmp_path / "days",
            follow="1 second",
        )
        try:
            wait_for_release(1)
            land((2, 30, 31))
            wait_for_release(2)
            pq.write_table(pa.table({"order_id": [3]}), tmp_path / "drifted")
            (tmp_path / "cafe_orders.parquet" / "drifted").hardlink_to(
                tmp_path / "drifted"
            )
            with pytest.raises(
                StreamingQueryException,
                match="store_id should be bigint but is missing in .*drifted",
            ):
                future.result(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert latest_release(spark, tmp_path / "days").read("closed_windows").count() == 1
