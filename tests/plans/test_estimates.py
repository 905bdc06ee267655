"""Compare approximate reports with exact results, within each report's error tolerance."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyworks.plans.cafe import app, customers, profile
from tallyworks.plans.cafe.customers_sql import CUSTOMER_SEGMENTS
from tallyworks.plans.cafe.inputs_sql import WITH_LINES
from tests.support.tables import read_rows, run_sql


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, source):
    expected = {}
    for table in profile.LARGEST_TABLES:
        rows = read_rows(source, table)
        for column in rows[0]:
            values = [row[column] for row in rows]
            expected[table, column] = (
                len(values),
                values.count(None),
                about(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in profile.approx_column_profile(spark, source).collect()
    } == expected


def test_active_users(spark, source):
    visits = run_sql(
        source,
        """SELECT event_ts::DATE AS date, customer_id, bool_or(event_name = 'Payment') AS paid
           FROM app_events WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = app.approx_active_users(spark, source).collect()

    assert sorted(row.event_date for row in estimates) == sorted(
        {visit["date"] for visit in visits}
    )
    for row in estimates:
        recent = [
            visit for visit in visits if 0 <= (row.event_date - visit["date"]).days < 30
        ]
        assert row.active_1d == about(
            sum(visit["date"] == row.event_date for visit in recent)
        )
        assert row.active_30d == about(len({visit["customer_id"] for visit in recent}))
        assert row.buyers_30d == about(
            len({visit["customer_id"] for visit in recent if visit["paid"]})
        )
        assert row.conversion_30d_pct == pytest.approx(
            100 * row.buyers_30d / row.active_30d
        )


def test_order_value_fences(spark, source):
    by_channel = run_sql(
        source,
        f"""{WITH_LINES}
            SELECT channel, list(value ORDER BY value) AS values
            FROM (SELECT order_id, channel, sum(sales) AS value FROM lines GROUP BY ALL) GROUP BY channel""",
    )
    estimates = {
        row.channel: row
        for row in profile.approx_order_value_fences(spark, source).collect()
    }

    assert len(estimates) == len(by_channel)
    for channel in by_channel:
        row, values = estimates[channel["channel"]], channel["values"]
        n, iqr_margin = len(values), Decimal("1.5") * (row.q3 - row.q1)
        for p, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = range(
                bisect_left(values, quartile) + 1, bisect_right(values, quartile) + 1
            )
            assert any(abs(rank - p * n) <= 0.005 * n + 1 for rank in ranks)
        assert (row.n_orders, row.lower_fence, row.upper_fence) == (
            n,
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.n_outliers == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )


def test_rfm_scores(spark, source):
    exact = run_sql(source, CUSTOMER_SEGMENTS)
    estimates = customers.approx_rfm_scores(spark, source).collect()

    assert sorted(row[:4] for row in estimates) == sorted(
        tuple(row.values())[:4] for row in exact
    )
    for score_col, metric_col in (
        ("r_score", "recency_days"),
        ("f_score", "frequency"),
        ("m_score", "monetary"),
    ):
        sign = -1 if metric_col == "recency_days" else 1
        ranked = sorted((sign * row[metric_col], row[score_col]) for row in estimates)
        values = [value for value, _ in ranked]
        scores = [score for _, score in ranked]
        assert scores == sorted(scores)
        assert len(set(ranked)) == len(set(values))
        for value, score in set(ranked):
            fraction_below = bisect_left(values, value) / len(values)
            assert (
                math.floor(5 * (fraction_below - 0.01))
                <= score - 1
                <= math.floor(5 * (fraction_below + 0.01))
            )
