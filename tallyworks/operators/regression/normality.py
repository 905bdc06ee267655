"""Normality checks: Q-Q plot points and the Shapiro-Wilk test. Both rank values with a distributed sort."""

from __future__ import annotations

import math
from statistics import NormalDist

from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.functions.probability import normal_tail, with_normal_quantile
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.operators.sizing import freeze, create_local_df

# Polynomial coefficients for Royston's (1995, AS R94) approximation, lowest power first. The first two correct
# the outermost weights, in 1/sqrt(n). The others normalise log(1 - W), in n for n <= 11 and in log(n) otherwise.
_END_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)
# Largest sample size for which the approximation was calibrated.
_MAX_CALIBRATED_ROWS = 5_000
_MAX_GROUPS = 100_000

# Filliben's (1975) estimate of the median of each uniform order statistic.
_FILLIBEN_POSITION = """
    CASE rank_no WHEN n_rows THEN pow(0.5D, 1 / n_rows)
                 WHEN 1 THEN -expm1(ln(0.5D) / n_rows)
                 ELSE (rank_no - 0.3175D) / (n_rows + 0.365D) END"""


def qq_points(df: DataFrame, value_col: str, group_col: str, key_col: str) -> DataFrame:
    """Pair each group's ranked values with normal quantiles, and add the least-squares reference line."""
    points_df = with_normal_quantile(
        _rank_values(df, value_col, group_col, key_col),
        _FILLIBEN_POSITION,
        "normal_quantile",
    )
    lines_df = freeze(
        points_df.groupBy(group_col).agg(
            F.regr_slope(value_col, "normal_quantile").alias("line_slope"),
            F.regr_intercept(value_col, "normal_quantile").alias("line_intercept"),
        )
    )
    return lookup_join(
        points_df.select(group_col, "rank_no", value_col, "normal_quantile"),
        lines_df,
        group_col,
        ["rank_no"],
    )


def shapiro_wilk(
    df: DataFrame, value_col: str, group_col: str, key_col: str, alpha: float = 0.05
) -> DataFrame:
    """Run the Shapiro-Wilk test on all values in each group. Intended for low-cardinality groups, such as models.

    All but the outermost weights are proportional to normal scores, so the driver only collects a few sums
    per group and the ranges between the outermost values.
    """
    ranked_df = _rank_values(df, value_col, group_col, key_col).withColumnRenamed(
        value_col, "_value"
    )
    stats_df = (
        with_normal_quantile(
            ranked_df, "(rank_no - 0.375D) / (n_rows + 0.25D)", "_score"
        )
        .groupBy(group_col)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(*) * var_pop(_value) AS spread"),
            F.expr("count(*) * covar_pop(_score, _value) AS agreement"),
            F.expr("sum(_score * _score) AS score_squares"),
            F.expr("max(_value) - min(_value) AS outer_gap"),
            F.expr(
                "max(IF(rank_no < n_rows, _value, NULL)) - min(IF(rank_no > 1, _value, NULL)) AS inner_gap"
            ),
        )
    )
    groups = stats_df.limit(_MAX_GROUPS + 1).collect()
    results = []
    if len(groups) > _MAX_GROUPS:
        raise ValueError(
            f"The test is meant for a few groups, but {group_col} has more than {_MAX_GROUPS}"
        )
    for group in groups:
        w = _shapiro_statistic(group) if group.n >= 3 and group.outer_gap > 0 else None
        p = None if w is None else _shapiro_p_value(w, group.n)
        results.append(
            (
                group[group_col],
                group.n,
                w,
                p,
                None if p is None else p > alpha,
                group.n > _MAX_CALIBRATED_ROWS,
            )
        )
    result_schema = "n_rows bigint, w double, p_value double, likely_normal boolean, p_is_rough boolean"
    return create_local_df(
        df.sparkSession,
        results,
        f"`{group_col}` {dict(df.dtypes)[group_col]}, {result_schema}",
    )


def _rank_values(
    df: DataFrame, value_col: str, group_col: str, key_col: str
) -> DataFrame:
    """Rank non-missing values per group. ``key_col`` breaks ties so that frequent values do not skew partitions."""
    return add_row_numbers(
        df.select(group_col, value_col, key_col).dropna(subset=[value_col]),
        [value_col, key_col],
        [group_col],
        "rank_no",
    )


def _shapiro_statistic(stats: Row) -> float:
    n = stats.n
    if n == 3:
        return min(stats.outer_gap**2 / 2 / stats.spread, 1.0)
    tail_sum = 0.0
    inner_cross_product = stats.agreement
    inner_score_squares = stats.score_squares
    inner_weight_squares = 1.0
    for i, value_range in enumerate(
        (stats.outer_gap, stats.inner_gap) if n > 5 else (stats.outer_gap,)
    ):
        score = -NormalDist().inv_cdf((i + 1 - 0.375) / (n + 0.25))
        weight = score / math.sqrt(stats.score_squares) + polyval(
            n**-0.5, _END_WEIGHT_CORRECTIONS[i]
        )
        tail_sum += weight * value_range
        inner_cross_product -= score * value_range
        inner_score_squares -= 2 * score**2
        inner_weight_squares -= 2 * weight**2
    return min(
        float(
            tail_sum
            + inner_cross_product
            * math.sqrt(inner_weight_squares / inner_score_squares)
        )
        ** 2
        / stats.spread,
        1.0,
    )


def _shapiro_p_value(w: float, n: int) -> float:
    if w == 1:
        return 1.0
    if n == 3:
        return max(6 / math.pi * math.asin(math.sqrt(w)) - 2, 0.0)
    transformed_w = math.log1p(-w)
    if n > 11:
        mean = polyval(math.log(n), _LARGE_SAMPLE_MEAN_COEFFS)
        log_std = polyval(math.log(n), _LARGE_SAMPLE_LOG_STD_COEFFS)
    elif transformed_w < polyval(n, _SMALL_SAMPLE_BOUND_COEFFS):
        transformed_w = -math.log(
            polyval(n, _SMALL_SAMPLE_BOUND_COEFFS) - transformed_w
        )
        mean = polyval(n, _SMALL_SAMPLE_MEAN_COEFFS)
        log_std = polyval(n, _SMALL_SAMPLE_LOG_STD_COEFFS)
    else:
        return 0.0
    return normal_tail((transformed_w - mean) / math.exp(log_std))
