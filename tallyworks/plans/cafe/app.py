"""Usage and funnel drop-off analytics for the ordering app."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import funnel
from tallyworks.operators.rfm import segment_customers
from tallyworks.operators.visits import sessionize_events
from tallyworks.plans.cafe.inputs import read_conformed, read_order_totals
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import publish

HAS_APP = "app_joined_on IS NOT NULL"


def app_behavior_dashboard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the app user funnel with ranked drop-offs. User, buyer and conversion KPIs repeat on every row."""
    users = read_table(spark, source, "cafe_customers").filter(HAS_APP)
    activity = funnel.user_activity(
        users, read_table(spark, source, "app_events"), "customer_id"
    )
    steps = funnel.rank_funnel_dropoff(
        funnel.funnel_counts(activity, measures=funnel.APP_KPIS)
    )
    kpis = [kpi.name for kpi in funnel.APP_KPIS]
    with publish(spark, output) as release:
        return release.write(
            "app_dashboard", steps.select(*steps.drop(*kpis).columns, *kpis)
        )


def app_visit_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pause_minutes: float = 30,
) -> DataFrame:
    """Write one row per app session, with its start and end times, funnel progress and exit event.

    A gap longer than ``pause_minutes`` ends a session. Each run overwrites the table, because a late-arriving
    event can merge two sessions.
    """
    timeout = datetime.timedelta(minutes=pause_minutes)
    with publish(spark, output) as release:
        return release.write(
            "app_visits",
            sessionize_events(
                read_table(spark, source, "app_events"), "customer_id", timeout
            ),
        )


def buyers_by_tier(spark: SparkSession, source: str) -> DataFrame:
    """Count app users and buyers per loyalty tier."""
    users = read_conformed(spark, source, "customers").filter(HAS_APP)
    return funnel.buyers_by_tier(
        users, read_table(spark, source, "app_events"), "customer_id"
    )


def ordered_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute a funnel that requires users to complete the steps in chronological order."""
    return funnel.funnel(
        read_table(spark, source, "app_events"), "customer_id", ordered=True
    )


def daily_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute a funnel per day, using only that day's events."""
    events = read_table(spark, source, "app_events").withColumn(
        "event_date", F.to_date("event_ts")
    )
    return funnel.funnel(events, "customer_id", by=["event_date"])


def platform_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute a funnel per platform with ranked drop-offs, to show which screens need work on each platform."""
    steps = funnel.funnel(
        read_table(spark, source, "app_events"), "customer_id", by=["platform"]
    )
    return funnel.rank_funnel_dropoff(steps, by=["platform"])


def funnel_by_tier_and_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute an app user funnel per tier and marketing segment. Users with no purchases fall under ``no_orders``."""
    segments = segment_customers(read_order_totals(spark, source)).select(
        "customer_id", "segment"
    )
    users = read_conformed(spark, source, "customers").filter(HAS_APP)
    users = users.join(segments, "customer_id", "left").fillna({"segment": "no_orders"})
    activity = funnel.user_activity(
        users, read_table(spark, source, "app_events"), "customer_id"
    )
    return funnel.funnel_counts(activity, by=["tier", "segment"])


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and rolling 30-day active users, buyers and conversion."""
    return funnel.rolling_active_users(
        read_table(spark, source, "app_events"), "customer_id"
    )
