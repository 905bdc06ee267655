"""Track funnel progress and abandoned carts from the app's event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.carts import (
    GRACE_PERIOD,
    SLOT_KEY,
    carts,
    checkout_slots,
    checkout_slot_aggregates,
    classify_carts,
)
from tallyworks.operators.funnel import compute_step_progress
from tallyworks.sources.catalog import read_stream
from tallyworks.sources.store import Release
from tallyworks.streaming.runner import advance_max_timestamp, run_stream
from tallyworks.workspace import materialize


def stream_funnel_progress(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's number of completed funnel steps, buyer flag, and first and last seen timestamps.

    The state is one row per user, and a batch writes only the users who had events.
    """
    events = read_stream(spark, source, "app_events", files_per_batch).filter(
        "customer_id IS NOT NULL"
    )

    def upsert_users(updates_df: DataFrame, release: Release) -> None:
        release.upsert("funnel_progress", updates_df, ["customer_id"])

    return run_stream(
        compute_step_progress(events, ["customer_id"]), output, upsert_users
    ).read("funnel_progress")


def stream_abandoned_carts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a cart status table and return the carts with no checkout within thirty minutes.

    The current time is the maximum event time seen so far. A checkout clears its carts however late it arrives.
    A watermark would drop such late events, so the relevant checkouts are also stored in a table.
    """
    events = read_stream(spark, source, "app_events", files_per_batch).select(
        "customer_id", "event_name", "event_ts"
    )
    stored_carts = run_stream(events, output, _update_carts).read("carts")
    return stored_carts.filter("status = 'abandoned'").select(
        "customer_id", "added_at", "deadline"
    )


def _update_carts(events: DataFrame, release: Release) -> None:
    prev_max_ts, max_ts = advance_max_timestamp(release, events, "event_ts")

    new_checkouts = checkout_slots(events)
    release.accumulate(
        "checkout_slots", new_checkouts, SLOT_KEY, checkout_slot_aggregates()
    )

    candidate_carts, slot_keys = carts(events), None
    if "carts" in release.tables:
        recent_carts = release.read("carts").filter(
            F.col("added_at") >= prev_max_ts - F.expr(f"INTERVAL {GRACE_PERIOD}")
        )
        matched_carts = release.read("carts", matching=new_checkouts.select(*SLOT_KEY))
        uncleared_carts = (
            recent_carts.unionByName(matched_carts)
            .filter("status <> 'cleared'")
            .select(*candidate_carts.columns)
        )
        candidate_carts = materialize(
            candidate_carts.unionByName(uncleared_carts).distinct()
        )
        slot_keys = candidate_carts.select(*SLOT_KEY)
    slots = release.read("checkout_slots", matching=slot_keys)
    release.upsert(
        "carts",
        classify_carts(candidate_carts, slots, max_ts),
        ["customer_id", "added_at"],
    )
