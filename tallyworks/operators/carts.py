"""Detect abandoned carts: those with no checkout within the grace period.

Joining each cart to all of its customer's checkouts would be quadratic for a busy account. Instead, events are
bucketed into tumbling windows (slots) as long as the grace period. A cart is cleared if and only if the last
checkout in its slot is at or after ``added_at``, or the first checkout in the next slot is at or before its
deadline. This takes one lookup per cart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join

GRACE_PERIOD = "30 minutes"
SLOT_KEY = ("customer_id", "slot")


def carts(events: DataFrame) -> DataFrame:
    """Return distinct ``(customer_id, slot, added_at)`` rows for add-to-cart events with a non-null customer."""
    return (
        _assign_time_slots(events, "AddToCart")
        .withColumnRenamed("event_ts", "added_at")
        .distinct()
    )


def checkout_slots(events: DataFrame) -> DataFrame:
    """Return the checkout times used to classify carts, ``last_in_slot`` and ``first_in_next``, per customer and slot."""
    stack_expr = f"""
        stack(2, slot, event_ts, NULL, slot - INTERVAL {GRACE_PERIOD}, NULL, event_ts)
        AS (slot, last_in_slot, first_in_next)"""
    checkouts = _assign_time_slots(events, "Checkout").selectExpr(
        "customer_id", stack_expr
    )
    return checkouts.groupBy(*SLOT_KEY).agg(*checkout_slot_aggregates())


def checkout_slot_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rows of :func:`checkout_slots`."""
    return [
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next").alias("first_in_next"),
    ]


def classify_carts(open_carts: DataFrame, slots: DataFrame, now: Column) -> DataFrame:
    """Add ``deadline`` and ``status``: ``cleared``, ``abandoned``, or ``undecided`` until the deadline has passed."""
    status = F.when(
        F.expr("last_in_slot >= added_at OR first_in_next <= deadline"), "cleared"
    )
    status = status.when(F.col("deadline") < now, "abandoned").otherwise("undecided")
    join_key = {"_key": F.struct(*SLOT_KEY)}
    return (
        lookup_join(
            open_carts.withColumns(join_key),
            slots.withColumns(join_key).drop(*SLOT_KEY),
            "_key",
            ["added_at"],
        )
        .withColumn("deadline", F.expr(f"added_at + INTERVAL {GRACE_PERIOD}"))
        .select(*open_carts.columns, "deadline", status.alias("status"))
    )


def _assign_time_slots(events: DataFrame, event_name: str) -> DataFrame:
    matching_events = events.filter(F.col("event_name") == event_name).filter(
        "customer_id IS NOT NULL"
    )
    return matching_events.select(
        "customer_id",
        F.window("event_ts", GRACE_PERIOD).start.alias("slot"),
        "event_ts",
    )
