"""Sessionize an event log into visits.

A window over raw events would be skewed by the most active user. Events are therefore pre-aggregated into time buckets
as long as the session timeout, so no session boundary falls inside one. The window sees at most one row per bucket.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.funnel import PURCHASE_STEPS


def sessionize_events(
    events: DataFrame,
    user_col: str,
    timeout: datetime.timedelta,
    steps: Sequence[str] = PURCHASE_STEPS,
) -> DataFrame:
    """Return one row per user session, numbered chronologically from 1. A gap over ``timeout`` starts a new session.

    Anonymous events are ignored and resent events are deduplicated. Timestamp ties are broken by ``event_id``,
    then by event name. ``steps_done`` is the length of the longest prefix of ``steps`` that all occur, in any
    order. ``has_payment`` indicates whether the final step occurs, regardless of the others.
    """
    if timeout <= datetime.timedelta(0):
        raise ValueError(f"The pause between visits must be positive, not {timeout}")
    step_bits = (
        F.when(F.col("event_name") == step, 1 << i) for i, step in enumerate(steps)
    )
    distinct_events = (
        events.filter(F.col(user_col).isNotNull())
        .select(user_col, "event_id", "event_name", "event_ts")
        .distinct()
        .select(
            user_col,
            F.window(
                "event_ts", f"{timeout // datetime.timedelta.resolution} microseconds"
            ).start.alias("_slot"),
            F.col("event_ts").alias("started_at"),
            F.struct("event_ts", "event_id", "event_name").alias("_last"),
            F.lit(1).alias("n_events"),
            F.coalesce(*step_bits, F.lit(0)).alias("_steps"),
        )
    )
    time_buckets = distinct_events.groupBy(user_col, "_slot").agg(
        *_session_merge_aggregates()
    )
    window = Window.partitionBy(user_col).orderBy("_slot")
    exceeds_timeout = F.col("started_at") - F.lag("_last.event_ts").over(
        window
    ) > F.lit(timeout)
    visit_no = 1 + F.count_if("_follows_pause").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        time_buckets.withColumn("_follows_pause", exceeds_timeout)
        .withColumn("visit_no", visit_no)
        .groupBy(user_col, "visit_no")
        .agg(*_session_merge_aggregates())
        .select(
            user_col,
            "visit_no",
            "started_at",
            F.col("_last.event_ts").alias("ended_at"),
            "n_events",
            F.col("_last.event_name").alias("exit_event"),
            F.expr("bit_count(_steps & ~(_steps + 1)) AS steps_done"),
            (F.getbit("_steps", F.lit(len(steps) - 1)) == 1).alias("has_payment"),
        )
    )


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("_last").alias("_last"),
        F.sum("n_events").alias("n_events"),
        F.bit_or("_steps").alias("_steps"),
    ]
