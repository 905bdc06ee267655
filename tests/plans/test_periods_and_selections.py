"""Tests for jobs that store results for a given period or filter selection."""

import datetime
from decimal import Decimal

from tallyworks.operators.rfm import segment_history
from tallyworks.plans.cafe import customers, loading, sales
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_rows
from tests.support.tables import write_source

JANUARY = datetime.date(2025, 1, 31)
FEBRUARY = datetime.date(2025, 2, 28)
MARCH = datetime.date(2025, 3, 31)


def write_purchases_source(directory, purchases):
    """Write one single-line order per ``(customer_id, day, price)``, reusing the customer ID as the store ID."""
    orders, lines = [], []
    for order_id, (customer_id, day, price) in enumerate(purchases):
        ordered_at = datetime.datetime.combine(day, datetime.time(23, 59))
        orders.append(
            (
                order_id,
                customer_id,
                customer_id,
                ordered_at,
                "Delivery",
                None,
                ordered_at,
                None,
            )
        )
        lines.append((order_id, order_id, 1, "Tea", 1, Decimal(price)))
    stores = [(1, "Lake", None)]
    return write_source(
        directory,
        {"cafe_orders": orders, "cafe_order_details": lines, "cafe_stores": stores},
    )


def test_rerun_overwrites_only_selected_periods(spark, tmp_path):
    initial_source = write_purchases_source(
        tmp_path / "first", [(1, JANUARY, 10), (1, FEBRUARY, 20), (1, MARCH, 30)]
    )
    corrected_source = write_purchases_source(
        tmp_path / "corrected", [(1, JANUARY, 11), (2, FEBRUARY, 21)]
    )
    customers.rfm_period_history(spark, initial_source, tmp_path / "out", months=1)
    january_dir = latest_release(spark, tmp_path / "out").tables["segment_history"][
        "folders"
    ][0]

    customers.rfm_period_history(
        spark,
        corrected_source,
        tmp_path / "out",
        months=1,
        ends=[str(FEBRUARY), str(MARCH)],
    )

    release = latest_release(spark, tmp_path / "out")
    history_df = release.read("segment_history").select(
        "period_end", "customer_id", "monetary"
    )
    assert_rows(history_df, [(JANUARY, 1, 10), (FEBRUARY, 2, 21)])
    assert january_dir in release.tables["segment_history"]["folders"]


def test_period_can_end_mid_month(spark, tmp_path):
    days = [datetime.date(2025, month, day) for month in (1, 3) for day in (15, 16)]
    source = write_purchases_source(
        tmp_path, [(1, day, 10**i) for i, day in enumerate(days)]
    )
    history_df = customers.rfm_period_history(
        spark, source, months=2, ends=["2025-03-15"]
    )
    assert_rows(
        history_df.select("period_start", "recency_days", "frequency", "monetary"),
        [(days[1], 1, 2, 110)],
    )


def test_history_ignores_guests_undated_orders_and_duplicate_period_ends(frame):
    rows = [
        (1, JANUARY, 1),
        (1, JANUARY, 1),
        (1, FEBRUARY, -5),
        (1, None, 70),
        (None, FEBRUARY, 80),
        (2, MARCH, 90),
    ]
    orders_df = frame(
        "customer_id long, order_date date, sales long", [*rows, (3, FEBRUARY, None)]
    )
    history_df = segment_history(orders_df, [FEBRUARY, JANUARY, FEBRUARY], months=2)
    expected = [(JANUARY, 1, 2, 2), (FEBRUARY, 1, 3, -3), (FEBRUARY, 3, 1, None)]
    assert_rows(
        history_df.select("period_end", "customer_id", "frequency", "monetary"),
        expected,
    )


def test_history_and_cohorts_are_empty_without_orders(spark, tmp_path):
    source = write_purchases_source(tmp_path, [])
    assert customers.rfm_period_history(spark, source).isEmpty()
    assert customers.customer_cohort_retention(spark, source).isEmpty()


def test_dashboard_applies_filters_to_stored_fact_table(spark, tmp_path):
    source = write_purchases_source(
        tmp_path / "source", [(1, JANUARY, 1), (2, JANUARY, 10), (None, MARCH, 100)]
    )
    loading.sales_fact_build(spark, source, tmp_path / "fact")

    def get_sales_by_panel(**filters):
        options = {
            "period": None,
            "stores": None,
            "channels": None,
            "fact": tmp_path / "fact",
        } | filters
        panels_df = sales.filtered_sales_dashboard(
            spark, "no-such-source", tmp_path / "out", **options
        )
        return dict(panels_df.groupBy("panel").sum("sales").collect())

    all_panels = ["total", *sales.DASHBOARD_PANELS]
    assert get_sales_by_panel() == dict.fromkeys(all_panels, 111)
    assert get_sales_by_panel(channels=["In-store"]) == {"total": None}
    assert get_sales_by_panel(
        period={"low": JANUARY, "high": FEBRUARY}, stores=["Lake"]
    ) == dict.fromkeys(all_panels, 1)
    expected_selection = {
        "order_date": {"low": "2025-01-31", "high": "2025-02-28"},
        "store_name": ["Lake"],
    }
    assert (
        latest_release(spark, tmp_path / "out").state["selection"] == expected_selection
    )
