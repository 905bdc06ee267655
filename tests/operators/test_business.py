import datetime
from collections import Counter
from decimal import Decimal
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from tallyworks.operators import funnel, measures, rfm
from tallyworks.operators.snapshots import apply_snapshot_changes, diff_snapshots
from tests.support.compare import assert_rows

EVENTS_SCHEMA = "user int, device string, event_name string, event_ts int"


def test_funnel_computes_conversion_dropoff_and_kpis(frame):
    users_per_step = dict(zip(funnel.PURCHASE_STEPS, (50, 40, 25, 15, 10)))
    events = frame(
        EVENTS_SCHEMA,
        [
            (user, "web", step, 0)
            for step, n_users in users_per_step.items()
            for user in range(n_users)
        ],
    )
    steps = funnel.rank_funnel_dropoff(funnel.funnel(events, "user"))
    expected = [
        (1, "Login", 50, 100.0, None, None),
        (2, "ViewProduct", 40, 80.0, 20.0, 4),
        (3, "AddToCart", 25, 50.0, 37.5, 2),
        (4, "Checkout", 15, 30.0, 40.0, 1),
        (5, "Payment", 10, 20.0, 100 / 3, 3),
    ]
    assert_rows(steps, expected)
    assert_rows(
        funnel.app_kpis(frame("user int", range(60)), events, "user"),
        [(60, 50, 10, 20.0)],
    )


def test_ordered_funnel_requires_strictly_increasing_timestamps_within_group(frame):
    in_order = [
        (1, None, "b", 1),
        (1, None, "a", 2),
        (1, None, "b", 3),
        (1, None, "c", 4),
    ]
    same_timestamp = [(2, None, "a", 1), (2, None, "b", 1), (2, None, "c", 2)]
    across_devices = [(3, "web", "a", 1), (3, None, "b", 2), (3, "tv", "other", 3)]
    events = frame(EVENTS_SCHEMA, in_order + same_timestamp + across_devices)
    steps = funnel.funnel(events, "user", "abc", by=["device"], ordered=True).select(
        "device", "step_no", "n_users"
    )
    expected_counts = {None: (2, 1, 1), "web": (1, 0, 0), "tv": (0, 0, 0)}
    assert_rows(
        steps,
        [
            (device, i, n)
            for device, counts in expected_counts.items()
            for i, n in enumerate(counts, 1)
        ],
    )


def test_rfm_segment_counts_over_all_score_combinations(frame):
    scores = frame(
        "r_score int, f_score int, m_score int", product(range(1, 6), repeat=3)
    )
    segment_counts = Counter(
        row.segment for row in rfm.assign_rfm_segments(scores).collect()
    )
    assert segment_counts == {
        "vip": 12,
        "potential": 18,
        "hibernating": 30,
        "at_risk": 8,
        "other": 57,
    }


@given(st.lists(st.integers(-2, 6), min_size=1, max_size=30))
def test_rfm_scores_are_rank_based_quintiles(frame, values):
    metrics = frame(
        "recency_days int, frequency bigint, monetary decimal(38,2)",
        [(v, v, Decimal(v)) for v in values],
    )
    for row in rfm.add_rfm_scores(metrics).collect():
        assert row.r_score == 1 + 5 * sum(v > row.recency_days for v in values) // len(
            values
        )
        assert (
            row.f_score
            == row.m_score
            == 1 + 5 * sum(v < row.frequency for v in values) // len(values)
        )


def test_recency_is_relative_to_as_of_date(frame):
    order_date = datetime.date(2025, 5, 1)
    fact = frame(
        "customer_id int, order_id int, order_date date, sales int",
        [(1, 1, order_date, 5), (1, 1, order_date, 2)],
    )
    metrics = rfm.rfm_metrics(
        rfm.aggregate_purchase_history(fact), as_of=datetime.date(2025, 5, 31)
    )
    assert_rows(metrics, [(1, 30, 1, Decimal(7))])


def test_period_change_fills_missing_months_with_zero(frame):
    january, february, march = (datetime.date(2025, month, 1) for month in (1, 2, 3))
    changes = measures.add_period_change(
        frame("month date, sales int", [(january, 8), (march, 2)]), "month", "sales"
    )
    assert_rows(
        changes,
        [(january, 8, None, None), (february, 0, -8, -100.0), (march, 2, 2, None)],
    )


def test_top_groups_break_margin_ties_by_name_ascending(frame):
    rows = [
        ("b", "0.30", "0.10"),
        ("a", "3", "1"),
        ("c", "9", None),
        (None, "99", "99"),
    ]
    fact = frame("category string, sales string, profit string", rows)
    fact = fact.selectExpr(
        "category",
        "CAST(sales AS DECIMAL(9,2)) AS sales",
        "CAST(profit AS DECIMAL(9,2)) AS profit",
    )
    top_groups = measures.get_top_groups(
        fact, "category", [measures.SALES, measures.MARGIN]
    )
    assert_rows(
        top_groups.select("ranked_by", "category"), [("sales", "c"), ("margin", "a")]
    )


snapshots = st.dictionaries(st.integers(0, 5), st.sampled_from([None, "a", "A", "a "]))


@given(snapshots, snapshots, snapshots)
def test_applying_diffs_in_version_order_reproduces_latest_snapshot(
    frame, first, second, third
):
    a, b, c = (
        frame("id int, value string", snapshot.items())
        for snapshot in (first, second, third)
    )
    changes = diff_snapshots(b, c, ["id"]).selectExpr("*", "2 AS night")
    changes = changes.union(diff_snapshots(a, b, ["id"]).selectExpr("*", "1 AS night"))
    assert_rows(
        apply_snapshot_changes(a, changes, ["id"], version="night"), third.items()
    )
