"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money, null_as_zero
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.measures import percent_of_group
from tallyworks.operators.quantiles import (
    compute_order_statistics,
    quantiles,
    value_counts,
)
from tallyworks.operators.sizing import create_local_df
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

# Marketing segments, defined as SQL predicates on scores from 1 to 5. Customers matching no rule are "other".
SEGMENT_RULES = {
    "vip": "r_score >= 4 AND f_score >= 4 AND m_score >= 3",
    "potential": "r_score >= 4 AND f_score <= 3 AND m_score <= 3",
    "hibernating": "r_score <= 2 AND f_score >= 3",
    "at_risk": "r_score <= 2 AND f_score <= 2 AND m_score <= 2",
}

# The ranking expression for each score; higher is better.
_SCORE_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def aggregate_purchase_history(
    fact: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Compute ``last_order_date``, ``frequency`` and ``monetary`` per customer. Guests form one row with a null id."""
    return fact.groupBy(customer_col).agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        as_money(F.sum("sales")).alias("monetary"),
    )


def history_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a customer's partial histories, which must not share any orders."""
    sums = (F.sum(column).alias(column) for column in ("frequency", "monetary"))
    return [F.max("last_order_date").alias("last_order_date"), *sums]


def rfm_metrics(
    history: DataFrame,
    customer_col: str = "customer_id",
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Derive ``recency_days``, ``frequency`` and ``monetary`` from the output of :func:`aggregate_purchase_history`.

    Recency is relative to ``as_of``, which defaults to the day after the latest order, including guest orders. The
    history is checkpointed because scoring reads it twice.
    """
    history = materialize(history)
    reference_date = (
        F.lit(as_of)
        if as_of
        else history.agg(F.date_add(F.max("last_order_date"), 1)).scalar()
    )
    return history.filter(F.col(customer_col).isNotNull()).select(
        customer_col,
        F.datediff(reference_date, "last_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def add_rfm_scores(
    metrics: DataFrame, levels: int = 5, approx: bool = False
) -> DataFrame:
    """Add the R, F and M scores: ``1 + floor(levels * fraction of customers ranked strictly lower)``.

    A customer's score exceeds ``k`` exactly when their value is above the value at rank ``ceil(k * n / levels)``.
    A few quantile boundaries per metric therefore replace a global ranking, and equal values always get the same
    score. With ``approx``, the boundaries come from a sketch and need no shuffle.
    """
    rank_values = metrics.selectExpr(
        *(f"{expr} AS {score}" for score, expr in _SCORE_EXPRESSIONS.items())
    )
    if approx:
        boundaries = quantiles(
            rank_values,
            rank_values.columns,
            [k / levels for k in range(1, levels)],
            approx=True,
        )
    else:
        boundaries = _compute_exact_boundaries(
            value_counts(rank_values, rank_values.columns), levels
        )
    return metrics.withColumns(
        {
            score: _score(F.expr(expr), boundaries.get(score, []))
            for score, expr in _SCORE_EXPRESSIONS.items()
        }
    )


def assign_rfm_segments(
    scores: DataFrame, rules: Mapping[str, str] = SEGMENT_RULES
) -> DataFrame:
    """Add a ``segment`` column with the name of the first matching rule, or ``other`` if none match."""
    matches = (F.when(F.expr(rule), name) for name, rule in rules.items())
    return scores.withColumn("segment", F.coalesce(*matches, F.lit("other")))


def segment_customers(
    fact: DataFrame, approx: bool = False, as_of: datetime.date | None = None
) -> DataFrame:
    """Compute each customer's RFM metrics, scores and segment from an order-level or line-level fact table."""
    return assign_rfm_segments(
        add_rfm_scores(
            rfm_metrics(aggregate_purchase_history(fact), as_of=as_of), approx=approx
        )
    )


def period_start(end: Column, months: int) -> Column:
    """Return the first day of the period that lasts ``months`` months and ends on ``end``, inclusive."""
    return F.add_months(F.date_add(end, 1), -months)


def segment_history(
    orders: DataFrame,
    ends: Sequence[datetime.date],
    months: int,
    tasks: int | None = None,
) -> DataFrame:
    """Compute RFM metrics, scores and segments within each period. ``orders`` must have one row per order.

    Recency is relative to the day after the period ends. A customer's orders that fall in the same set of periods are
    pre-aggregated, reducing even high-volume customers to a few rows. These are repartitioned by customer into
    ``tasks`` partitions before being exploded by period, so the exploded rows are never shuffled. All periods are
    scored in the same passes.
    """
    if months < 1:
        raise ValueError(f"A period must last at least one month, not {months}")
    period_ends = F.lit(sorted(set(ends))).cast("array<date>")
    matching_ends = F.filter(
        period_ends,
        lambda end: F.col("order_date").between(period_start(end, months), end),
    )
    metrics = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", matching_ends.alias("_ends"))
        .agg(
            *map(
                F.expr,
                (
                    "max(order_date) AS last_order_date",
                    "count(*) AS frequency",
                    "sum(sales) AS monetary",
                ),
            )
        )
        .repartition(
            tasks or get_shuffle_partitions(orders.sparkSession), "customer_id"
        )
        .withColumn("period_end", F.explode("_ends"))
        .groupBy("period_end", "customer_id")
        .agg(*history_merge_aggregates())
        .select(
            period_start(F.col("period_end"), months).alias("period_start"),
            "period_end",
            "customer_id",
            (F.datediff("period_end", "last_order_date") + 1).alias("recency_days"),
            "frequency",
            as_money("monetary").alias("monetary"),
        )
    )
    return assign_rfm_segments(_scores_per_period(materialize(metrics), ends))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Summarise customer count, sales, mean recency and mean frequency per segment."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        F.sum("monetary").alias("sales"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
    )
    return totals.select(
        "segment",
        "n_customers",
        percent_of_group("n_customers").alias("customer_pct"),
        "sales",
        percent_of_group("sales").alias("sales_pct"),
        "mean_recency_days",
        "mean_frequency",
    )


def segment_migration(
    earlier: DataFrame, later: DataFrame, customer_col: str = "customer_id"
) -> DataFrame:
    """Aggregate customers and their spend between two snapshots, per segment transition.

    Customers missing from ``earlier`` get a ``from_segment`` of ``new``.
    """
    previous = earlier.select(
        customer_col,
        F.col("segment").alias("_segment"),
        F.col("monetary").alias("_monetary"),
    )
    return (
        later.join(previous, customer_col, "left")
        .groupBy(
            F.coalesce("_segment", F.lit("new")).alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("n_customers"),
            F.sum(F.col("monetary") - null_as_zero("_monetary")).alias("sales_since"),
        )
    )


def _scores_per_period(
    metrics: DataFrame, ends: Sequence[datetime.date], levels: int = 5
) -> DataFrame:
    """Add scores like :func:`add_rfm_scores`, using separate boundaries for each ``period_end``."""
    rank_values = metrics.selectExpr(
        "period_end",
        *(f"{expr} AS {score}" for score, expr in _SCORE_EXPRESSIONS.items()),
    )
    counts = value_counts(rank_values, list(_SCORE_EXPRESSIONS), by=["period_end"])
    boundaries_by_key = _compute_exact_boundaries(
        counts.selectExpr("period_end || column_name AS column_name", "value", "n"),
        levels,
    )
    boundaries = create_local_df(
        metrics.sparkSession,
        [
            (
                end,
                [
                    boundaries_by_key.get(f"{end}{score}", [])
                    for score in _SCORE_EXPRESSIONS
                ],
            )
            for end in set(ends)
        ],
        "period_end date, _boundaries array<array<decimal(38,2)>>",
    )
    score_exprs = (
        f"1 + size(filter(_boundaries[{i}], boundary -> {expr} > boundary)) AS {score}"
        for i, (score, expr) in enumerate(_SCORE_EXPRESSIONS.items())
    )
    return lookup_join(metrics, boundaries, "period_end", ["customer_id"]).selectExpr(
        *metrics.columns, *score_exprs
    )


def _compute_exact_boundaries(counts: DataFrame, levels: int) -> dict[str, list]:
    def get_boundary_positions(n: int) -> list[int]:
        return [(k * n - 1) // levels for k in range(1, levels)]

    order_stats = compute_order_statistics(counts, get_boundary_positions)
    return {
        score: [values[pos] for pos in get_boundary_positions(n)]
        for score, (n, values) in order_stats.items()
    }


def _score(value: Column, boundaries: list) -> Column:
    return sum(((value > boundary).cast("int") for boundary in boundaries), F.lit(1))
