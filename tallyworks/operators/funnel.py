"""Conversion funnels over an event log with the columns ``event_name`` and ``event_ts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import distinct_sketch, percent
from tallyworks.operators.joins import find_hot_keys, with_salt_buckets
from tallyworks.operators.measures import Measure, aggregate_measures, percent_of_group
from tallyworks.operators.sizing import freeze

# The app's funnel steps, from login to payment.
PURCHASE_STEPS = ("Login", "ViewProduct", "AddToCart", "Checkout", "Payment")

# Measures over the output of :func:`user_activity`.
APP_USERS = Measure("app_users", "count(*)")
ACTIVE_USERS = Measure("active_users", "count(steps_done)")
BUYERS = Measure("buyers", "count_if(is_buyer)")
CONVERSION = Measure(
    "conversion_pct", "100 * try_divide(count_if(is_buyer), count(steps_done))"
)
APP_KPIS = (APP_USERS, ACTIVE_USERS, BUYERS, CONVERSION)


def compute_step_progress(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Aggregate batch or streaming events into one row of funnel progress per key.

    ``steps_done`` counts the steps before the first missing one, regardless of event order. ``is_buyer`` is true
    if the last step occurs at all. ``first_seen_at`` and ``last_seen_at`` also cover events outside the funnel.
    """
    step_flags = [F.bool_or(F.col("event_name").eqNullSafe(step)) for step in steps]
    first_missing = F.array_position(F.array(*step_flags, F.lit(False)), False)
    return events.groupBy(*keys).agg(
        (first_missing - 1).cast("int").alias("steps_done"),
        step_flags[-1].alias("is_buyer"),
        F.min("event_ts").alias("first_seen_at"),
        F.max("event_ts").alias("last_seen_at"),
    )


def compute_ordered_progress(
    events: DataFrame, user_col: str, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Compute ``steps_done`` per user, counting a step only if it occurs strictly after the previous one.

    Events of regular users are shuffled once. Events of the few hot users, who would overload a task, are not
    shuffled at all.
    """
    events = events.select(user_col, "event_name", "event_ts")
    hot_keys = find_hot_keys(events, user_col)
    if hot_keys is None:
        return _compute_progress_with_windows(events, user_col, steps)
    tagged = with_salt_buckets(events, user_col, hot_keys)
    regular = tagged.filter("_pieces IS NULL")
    skewed = tagged.filter("_pieces IS NOT NULL")
    hot_users = freeze(skewed.select(user_col).distinct())
    return _compute_progress_with_windows(regular, user_col, steps).unionByName(
        _compute_progress_with_broadcast(events, hot_users, steps)
    )


def funnel_counts(
    progress: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    by: Sequence[str] = (),
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Return the user count, reach relative to the first step and drop-off from the previous step, per group and step.

    ``measures`` are computed in the same pass and repeated on every row of the group.
    """
    step_counts = F.array(
        *(F.expr(f"count_if(steps_done >= {k})") for k in range(1, len(steps) + 1))
    )
    groups = progress.groupBy(*by).agg(
        step_counts.alias("_reached"), *(measure.column for measure in measures)
    )
    return groups.select(
        "*", F.posexplode("_reached").alias("_step", "n_users")
    ).select(
        *by,
        (F.col("_step") + 1).alias("step_no"),
        F.get(F.lit(list(steps)), "_step").alias("step_name"),
        "n_users",
        percent("n_users", F.get("_reached", 0)).alias("reach_pct"),
        (100 - percent("n_users", F.get("_reached", F.col("_step") - 1))).alias(
            "dropoff_pct"
        ),
        *(measure.name for measure in measures),
    )


def funnel(
    events: DataFrame,
    user_col: str,
    steps: Sequence[str] = PURCHASE_STEPS,
    by: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Compute the funnel for non-null users. With ``by``, compute one per group of events, such as per day."""
    events = events.filter(F.col(user_col).isNotNull())
    if not ordered:
        progress = compute_step_progress(events, [*by, user_col], steps)
    elif by:
        visits = events.withColumn("_visit", F.struct(*by, user_col))
        progress = compute_ordered_progress(visits, "_visit", steps).select(
            "_visit.*", "steps_done"
        )
    else:
        progress = compute_ordered_progress(
            events.filter(F.col("event_name").isin(list(steps))), user_col, steps
        )
    return funnel_counts(progress, steps, by)


def rank_funnel_dropoff(funnel_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``dropoff_rank``, where 1 is the step with the highest drop-off rate. Ties go to the earlier step."""
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc_nulls_last("dropoff_pct"), "step_no"
    )
    return funnel_df.withColumn(
        "dropoff_rank",
        F.when(F.isnotnull("dropoff_pct"), F.row_number().over(rank_window)),
    )


def user_activity(
    users: DataFrame,
    events: DataFrame,
    user_col: str,
    steps: Sequence[str] = PURCHASE_STEPS,
) -> DataFrame:
    """Left-join users to their :func:`compute_step_progress` columns, which are null for users without events.

    Events are aggregated to one row per user first, so very active accounts do not skew the join.
    """
    return users.join(
        compute_step_progress(events, [user_col], steps), user_col, "left"
    )


def app_kpis(
    users: DataFrame, events: DataFrame, user_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute total users, active users (those with any event), buyers and the active-to-buyer conversion rate."""
    return aggregate_measures(user_activity(users, events, user_col), by, APP_KPIS)


def buyers_by_tier(
    users: DataFrame, events: DataFrame, user_col: str, tier_col: str = "tier"
) -> DataFrame:
    """Return each tier's user and buyer counts, its share of all buyers and the percentage of its users who buy."""
    payments = events.filter(F.col("event_name") == PURCHASE_STEPS[-1])
    return app_kpis(users, payments, user_col, by=[tier_col]).select(
        tier_col,
        "app_users",
        "buyers",
        percent_of_group("buyers").alias("buyer_share_pct"),
        percent("buyers", "app_users").alias("buying_pct"),
    )


def rolling_active_users(
    events: DataFrame, user_col: str, days: int = 30, buy_step: str = PURCHASE_STEPS[-1]
) -> DataFrame:
    """Estimate daily active users, plus distinct users and buyers over the trailing ``days``, per date with events.

    Events are aggregated into two HyperLogLog sketches per date, and only the sketches are merged across dates.
    """
    buyer_id = F.when(F.col("event_name") == buy_step, F.col(user_col))
    daily_sketches = (
        events.filter(F.col(user_col).isNotNull())
        .groupBy(F.to_date("event_ts").alias("_date"))
        .agg(
            distinct_sketch(F.col(user_col)).alias("_users"),
            distinct_sketch(buyer_id).alias("_buyers"),
        )
    )
    active_col = f"active_{days}d"
    buyers_col = f"buyers_{days}d"
    return (
        daily_sketches.withColumn(
            "_age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("_date", "_age").alias("event_date"))
        .agg(
            F.max(F.when(F.col("_age") == 0, F.hll_sketch_estimate("_users"))).alias(
                "active_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("_users")).alias(active_col),
            F.hll_sketch_estimate(F.hll_union_agg("_buyers")).alias(buyers_col),
        )
        .filter("active_1d IS NOT NULL")
        .withColumn(f"conversion_{days}d_pct", percent(buyers_col, active_col))
    )


def _compute_progress_with_windows(
    events: DataFrame, user_col: str, steps: Sequence[str]
) -> DataFrame:
    """Compute ordered progress with one window per step, tracking in ``_at`` when the user reached that step."""
    events = events.withColumn("steps_done", F.lit(0))
    after_previous = F.lit(True)
    for step in steps:
        reached_at = F.min(
            F.when((F.col("event_name") == step) & after_previous, F.col("event_ts"))
        )
        events = events.withColumn("_at", reached_at.over(Window.partitionBy(user_col)))
        events = events.withColumn(
            "steps_done", F.expr("steps_done + int(_at IS NOT NULL)")
        )
        after_previous = F.expr("event_ts > _at")
    return events.select(user_col, "steps_done").distinct()


def _compute_progress_with_broadcast(
    events: DataFrame, hot_users: DataFrame, steps: Sequence[str]
) -> DataFrame:
    """Compute ordered progress for hot users with one scan per step, broadcasting the previous step's timestamps."""
    (user_col,) = hot_users.columns
    reached, after_previous = hot_users, "true"
    progress = hot_users.withColumn("steps_done", F.lit(0))
    for step_no, step in enumerate(steps, 1):
        matches = (
            events.filter(F.col("event_name") == step)
            .join(F.broadcast(reached), user_col)
            .filter(after_previous)
        )
        reached = freeze(matches.groupBy(user_col).agg(F.min("event_ts").alias("_at")))
        after_previous = "event_ts > _at"
        progress = progress.union(reached.select(user_col, F.lit(step_no)))
    return progress.groupBy(user_col).agg(F.max("steps_done").alias("steps_done"))
