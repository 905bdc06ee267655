"""Dashboard measures: named aggregates that can be computed with any filter and grouping.

Window functions in this module run over aggregated rows, one per dimension member, and never over fact rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal, TypedDict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import as_money, null_as_zero, percent
from tallyworks.operators.sizing import freeze


@dataclass(frozen=True)
class Measure:
    """An output column name and the Spark SQL aggregate expression that computes it."""

    name: str
    aggregate: str

    @property
    def column(self) -> Column:
        return F.expr(self.aggregate).alias(self.name)


class Between(TypedDict):
    """An inclusive range filter."""

    low: Any
    high: Any


# A "select all" filter. Unlike omitting the filter, it excludes nulls.
ALL_VALUES = "*"

Filters = Mapping[str, Between | Collection | Literal["*"]]

STORES = Measure("n_stores", "count(DISTINCT store_id)")
ORDERS = Measure("n_orders", "count(DISTINCT order_id)")
CUSTOMERS = Measure("n_customers", "count(DISTINCT customer_id)")
QUANTITY = Measure("quantity", "sum(quantity)")
SALES = Measure("sales", "CAST(sum(sales) AS DECIMAL(38,2))")
PROFIT = Measure("profit", "CAST(sum(profit) AS DECIMAL(38,2))")
# Covers only order lines with a known cost. Dividing whole cents ensures that equal margins compare exactly equal.
MARGIN = Measure(
    "margin",
    "try_divide(double(100 * sum(profit)), double(100 * sum(IF(profit IS NULL, NULL, sales))))",
)


def aggregate_measures(
    fact: DataFrame, by: Sequence[Column | str], measures: Sequence[Measure]
) -> DataFrame:
    return fact.groupBy(*by).agg(*(measure.column for measure in measures))


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Keep the rows where every filtered column matches its allowed values or range."""
    for name, allowed in filters.items():
        column = F.col(name)
        if isinstance(allowed, Mapping):
            df = df.filter(column.between(allowed["low"], allowed["high"]))
        else:
            df = df.filter(
                column.isNotNull()
                if allowed == ALL_VALUES
                else column.isin(list(allowed))
            )
    return df


def slice_measures(
    fact: DataFrame, filters: Filters, by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Apply dashboard filters, then aggregate the measures. Nulls never match a filter."""
    return aggregate_measures(apply_filters(fact, filters), by, measures)


def sales_kpis(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute store and order counts and total quantity, sales and profit.

    Two distinct counts would triple the rows. Each order has one store, so aggregate by order, then by store instead.
    """
    sums = [QUANTITY, SALES, PROFIT]
    store_keys = list(dict.fromkeys([*by, "store_id"]))
    order_totals = aggregate_measures(fact, [*store_keys, "order_id"], sums)
    store_totals = aggregate_measures(
        order_totals, store_keys, [Measure("n_orders", "count(order_id)"), *sums]
    )
    counts = [
        Measure("n_stores", "count(store_id)"),
        Measure("n_orders", "coalesce(sum(n_orders), 0)"),
    ]
    return aggregate_measures(store_totals, by, [*counts, *sums])


def monthly_trend(fact: DataFrame, date: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum quantity and sales per calendar month, keyed by its first day. Months without data are omitted."""
    return aggregate_measures(
        fact, [*by, F.trunc(date, "month").alias("month_start")], [QUANTITY, SALES]
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Compute quantity, sales, profit and margin per product."""
    return aggregate_measures(
        fact, ["product_id", "product_name"], [QUANTITY, SALES, PROFIT, MARGIN]
    )


def percent_of_group(value: str, within: Sequence[Column | str] = ()) -> Column:
    """Return an aggregated row's ``value`` as a percentage of the total for its ``within`` group."""
    return percent(value, F.sum(value).over(Window.partitionBy(*within)))


def share_of_total(fact: DataFrame, by: Sequence[str], measure: Measure) -> DataFrame:
    """Aggregate an additive measure per group and add its percentage of the total as ``<name>_pct``."""
    return aggregate_measures(fact, by, [measure]).withColumn(
        f"{measure.name}_pct", percent_of_group(measure.name)
    )


def add_period_change(
    trend: DataFrame, month: str, measure_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the absolute and percentage month-over-month change to a :func:`monthly_trend`.

    Each series is first zero-filled from the earliest to the latest month of the whole trend.
    """
    trend = freeze(trend)
    value_cols = [column for column in trend.columns if column not in (*by, month)]
    months = trend.agg(
        F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
    ).scalar()
    date_spine = (
        trend.select(*by)
        .distinct()
        .withColumn(month, months)
        .withColumn(month, F.explode(month))
    )
    filled = (
        trend.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*by, month)
        .agg(*(null_as_zero(F.max(column)).alias(column) for column in value_cols))
    )
    previous = F.lag(measure_col).over(Window.partitionBy(*by).orderBy(month))
    change = F.col(measure_col) - previous
    return filled.withColumns(
        {f"{measure_col}_change": change, "change_pct": percent(change, previous)}
    )


def decomposition_tree(
    fact: DataFrame, levels: Sequence[str], measure: Measure
) -> DataFrame:
    """Roll up an additive measure over ``levels``, adding each node's ``depth`` and percentage of its parent.

    ``depth`` distinguishes a subtotal from a branch with a null label.
    """
    leaves = aggregate_measures(fact, levels, [measure])
    nodes = leaves.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum(measure.name).alias(measure.name),
    )
    parent_path = [
        F.when(F.col("depth") > depth, F.col(level))
        for depth, level in enumerate(levels, 1)
    ]
    parent_pct = F.when(
        F.col("depth") > 0,
        percent_of_group(measure.name, within=["depth", *parent_path]),
    )
    return nodes.select("depth", *levels, measure.name, parent_pct.alias("parent_pct"))


def crosstab(
    fact: DataFrame,
    row: str,
    pivot_col: str,
    measure: Measure,
    headings: Mapping[str, str],
    other: str = "other",
    total: str = "total",
) -> DataFrame:
    """Pivot an additive measure by ``row`` and ``pivot_col``, with a total column and a total row (``is_total``).

    ``headings`` maps values of ``pivot_col`` to output columns. Unmapped values, including null, go to ``other``.
    """
    cells = aggregate_measures(fact, [row, pivot_col], [measure])
    conditions = {
        heading: F.col(pivot_col) == value for value, heading in headings.items()
    }
    conditions[other] = F.col(pivot_col).isNull() | ~F.col(pivot_col).isin(
        list(headings)
    )
    conditions[total] = F.lit(True)
    # The extra row guarantees a total row even when the fact table is empty.
    expanded = cells.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    ).unionByName(
        fact.sparkSession.sql("SELECT true AS is_total"), allowMissingColumns=True
    )
    return expanded.groupBy(
        "is_total", F.when(~F.col("is_total"), F.col(row)).alias(row)
    ).agg(
        *(
            null_as_zero(F.sum(F.when(cond, F.col(measure.name)))).alias(name)
            for name, cond in conditions.items()
        )
    )


def kpi_gauges(
    fact: DataFrame, selection: Column, measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per measure comparing its value over the selected rows and over all rows, in a single pass."""
    scopes = F.when(selection, F.lit(["all", "selected"])).otherwise(F.lit(["all"]))
    scope_values = aggregate_measures(
        fact.withColumn("_scope", F.explode(scopes)), ["_scope"], measures
    )

    def get_scope_value(measure: Measure, scope: str) -> Column:
        return as_money(
            null_as_zero(F.max(F.when(F.col("_scope") == scope, F.col(measure.name))))
        )

    gauges = [
        F.struct(
            F.lit(measure.name).alias("measure"),
            get_scope_value(measure, "selected").alias("selected_value"),
            get_scope_value(measure, "all").alias("total_value"),
        )
        for measure in measures
    ]
    gauges_df = scope_values.agg(F.array(*gauges).alias("gauges")).select(
        F.inline("gauges")
    )
    return gauges_df.withColumn(
        "selected_pct", percent("selected_value", "total_value")
    )


def get_top_groups(
    fact: DataFrame, by: str, measures: Sequence[Measure], k: int = 1
) -> DataFrame:
    """Return the top ``k`` groups for each measure, with the measure name in ``ranked_by``.

    Ties go to the smallest label. Groups with a null label or value are not ranked.
    """
    groups = aggregate_measures(fact.filter(F.col(by).isNotNull()), [by], measures)
    non_null_measures = [
        F.when(F.col(measure.name).isNotNull(), measure.name) for measure in measures
    ]
    candidates = groups.select(
        F.explode(F.array_compact(F.array(*non_null_measures))).alias("ranked_by"), "*"
    )
    sort_keys = [
        F.when(F.col("ranked_by") == measure.name, F.col(measure.name)).desc()
        for measure in measures
    ]
    rank = F.row_number().over(Window.partitionBy("ranked_by").orderBy(*sort_keys, by))
    return (
        candidates.withColumn("_place", rank)
        .filter(F.col("_place") <= k)
        .drop("_place")
    )
