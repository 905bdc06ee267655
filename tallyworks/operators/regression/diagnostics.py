"""Diagnostics for the assumptions of least squares regression.

Most take the DataFrame returned by :func:`~tallyworks.operators.regression.evaluation.residuals` and produce one
result per model. Several scan it twice, so it should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.probability import chi_squared_tail, f_tail
from tallyworks.operators.histograms import aggregate_equal_width_bins
from tallyworks.operators.ordering import add_previous_value, add_row_numbers
from tallyworks.operators.regression import solvers
from tallyworks.operators.regression.bases import SparseMonomialBasis
from tallyworks.operators.regression.blocks import Blocks
from tallyworks.operators.regression.evaluation import regression_metrics, residuals
from tallyworks.operators.regression.models import (
    MOMENT_TERMS,
    LinearModel,
    select_design_terms,
    predict,
    compute_term_moments,
)
from tallyworks.operators.regression.normality import shapiro_wilk
from tallyworks.operators.regression.terms import Terms, count_terms
from tallyworks.operators.regression.tiled import TiledDesign
from tallyworks.operators.sizing import broadcast_if_fits, freeze, create_local_df
from tallyworks.session import run_concurrently
from tallyworks.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05
# Residuals are considered independent when the Durbin-Watson statistic is in this range.
DW_INDEPENDENCE_RANGE = (1.5, 2.5)

# An R-squared within this tolerance of 1 is a perfect fit; the remainder is floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-10


def add_residual_sequence(errors: DataFrame, order_by: str) -> DataFrame:
    """Add ``sequence_no``, the zero-based position of each residual within its model."""
    numbered_df = add_row_numbers(errors, [order_by], ["model"], "sequence_no")
    return numbered_df.withColumn("sequence_no", F.expr("sequence_no - 1")).drop(
        "n_rows"
    )


def actual_vs_predicted(errors: DataFrame) -> DataFrame:
    """Check linearity by aggregating predictions per actual value and adding the identity line's endpoints."""
    points_df = freeze(
        errors.groupBy("model", "actual").agg(
            F.count("*").alias("n_rows"),
            F.avg("predicted").alias("mean_predicted"),
            F.min("predicted").alias("min_predicted"),
            F.max("predicted").alias("max_predicted"),
        )
    )
    line_df = points_df.agg(
        F.struct(F.min("actual").alias("line_low"), F.max("actual").alias("line_high"))
    )
    return points_df.withColumn("_line", line_df.scalar()).select(
        *points_df.columns, "_line.*"
    )


def residual_vs_fitted(errors: DataFrame, bins: int = 20) -> DataFrame:
    """Check constant variance using the residual mean and sample standard deviation per equal-width prediction bin."""
    aggregates = [
        F.count("*").alias("n_rows"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("std_residual"),
    ]
    return aggregate_equal_width_bins(
        errors, "predicted", "model", F.lit(bins), aggregates
    ).fillna({"n_rows": 0})


def residual_histogram(errors: DataFrame, bins: int = 30) -> DataFrame:
    """Check normality by counting residuals in equal-width bins."""
    counts_df = aggregate_equal_width_bins(
        errors, "residual", "model", F.lit(bins), [F.count("*").alias("n_rows")]
    )
    return counts_df.fillna({"n_rows": 0})


def durbin_watson(errors: DataFrame, order_by: str, by: str = "model") -> DataFrame:
    """Check independence with the Durbin-Watson statistic, which ranges from 0 to 4; 2 means no autocorrelation."""
    low, high = DW_INDEPENDENCE_RANGE
    dw = F.col("dw")
    verdict = F.when(dw < low, "positive_autocorrelation").when(
        dw > high, "negative_autocorrelation"
    )
    return (
        add_previous_value(
            errors.select(by, order_by, "residual"),
            "residual",
            [order_by],
            [by],
            "previous",
        )
        .groupBy(by)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                "try_divide(sum(pow(residual - previous, 2)), sum(residual * residual)) AS dw"
            ),
        )
        .withColumn("verdict", verdict.when(dw.isNotNull(), "independent"))
    )


def breusch_pagan(
    df: DataFrame, features: Sequence[str], label: str, degrees: Mapping[str, int]
) -> DataFrame:
    """Check constant variance with Koenker's (1981) test, which regresses the squared residuals on the terms.

    Each named degree is refitted on ``df``. The chi-squared test counts every term, including redundant ones, while
    the F test uses their rank. Degrees with small moment matrices share two passes. For wider designs, the
    cross-products stay distributed as a :class:`~.tiled.TiledDesign`.
    """
    terms = select_design_terms(df, features, max(degrees.values()))
    narrow_degrees = {
        degree
        for degree in degrees.values()
        if len(terms.up_to(degree)) <= MOMENT_TERMS
    }
    fits = (
        _fit_variance_models(
            df,
            features,
            label,
            terms.up_to(max(narrow_degrees)),
            sorted(narrow_degrees),
        )
        if narrow_degrees
        else {}
    )
    for degree in set(degrees.values()) - narrow_degrees:
        fits[degree] = _fit_tiled_variance_model(
            df, features, label, terms.up_to(degree)
        )
    rows = [
        (name, *fits[degree].test(count_terms(len(features), degree)))
        for name, degree in degrees.items()
    ]
    stats_schema = "lm double, lm_df int, lm_p double, f_value double, f_df1 int, f_df2 bigint, f_p double"
    return create_local_df(
        df.sparkSession, rows, f"model string, n_rows bigint, {stats_schema}"
    )


def assumption_report(
    models: Mapping[str, LinearModel], df: DataFrame, label: str, order_by: str
) -> DataFrame:
    """Return four rows per model, with a statistic and a pass/fail result for each assumption.

    All models must use the same features. Linearity is assessed visually, so it reports R-squared without a
    pass/fail result. Undefined tests still produce a row.
    """
    features = next(iter(models.values())).features
    errors = materialize(residuals(models, df, label, [order_by]))
    independence_df, variance_df, normality_df = run_concurrently(
        df.sparkSession,
        lambda: durbin_watson(errors, order_by),
        lambda: breusch_pagan(
            df, features, label, {name: model.degree for name, model in models.items()}
        ),
        lambda: shapiro_wilk(errors, "residual", "model", order_by, SIGNIFICANCE_LEVEL),
    )
    result_dfs = [
        create_local_df(df.sparkSession, [(name,) for name in models], "model string"),
        regression_metrics(errors, "actual", "predicted", ["model"]).select(
            "model", "r2"
        ),
        independence_df.select("model", "dw", "verdict"),
        variance_df.select("model", "lm", "lm_p"),
        normality_df.select("model", "w", "p_value", "likely_normal"),
    ]
    return reduce(
        lambda left, right: left.join(F.broadcast(right), "model", "left"), result_dfs
    ).selectExpr(
        "model",
        f"""stack(4,
            'linearity', r2, NULL, NULL,
            'independence', dw, NULL, verdict = 'independent',
            'constant_variance', lm, lm_p, lm_p >= {SIGNIFICANCE_LEVEL}D,
            'normality', w, p_value, likely_normal
        ) AS (assumption, statistic, p_value, passed)""",
    )


def cohort_report(
    models: Mapping[str, LinearModel], df: DataFrame, label: str, order_by: str
) -> DataFrame:
    """Report error metrics, residual independence and residual normality per model and low-cardinality ``cohort``.

    Rows without a label or a prediction are counted only in ``n_skipped``. Undefined metrics are null.
    """
    series_key = F.concat_ws("\n", "model", "cohort")
    errors = materialize(residuals(models, df, label, ["cohort", order_by]))
    scored_df = errors.dropna(subset=["residual"]).withColumn("_series", series_key)
    independence_df, normality_df = run_concurrently(
        df.sparkSession,
        lambda: freeze(
            durbin_watson(scored_df, order_by, "_series").select("_series", "dw")
        ),
        lambda: shapiro_wilk(scored_df, "residual", "_series", order_by).select(
            "_series", "w"
        ),
    )
    skipped_expr = "count_if(residual IS NULL) AS n_skipped"
    metric_exprs = (
        "n_rows",
        "n_skipped",
        "mean_error AS mean_residual",
        "mae",
        "rmse",
        "r2",
        "dw",
        "w",
    )
    return (
        regression_metrics(
            errors, "actual", "predicted", ["model", "cohort"], also=[skipped_expr]
        )
        .withColumn("_series", series_key)
        .join(broadcast_if_fits(independence_df), "_series", "left")
        .join(broadcast_if_fits(normality_df), "_series", "left")
        .selectExpr("model", "cohort", *metric_exprs)
    )


def vif(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Check multicollinearity with each feature's variance inflation factor (VIF) and R-squared against the others.

    ``features`` maps names to SQL expressions. Both metrics are null for a constant feature, and the VIF is null
    for a perfectly collinear one.
    """
    moments = compute_term_moments(
        df, list(features.values()), [], Terms.all(len(features), 1)
    ).get(0)
    rows = [(name, None, None) for name in features]
    if moments:
        unexplained_ratios = solvers.unexplained_variance_ratios(
            moments.select(range(len(features)))
        ).tolist()
        rows = [
            (
                name,
                1 - ratio if varies else None,
                1 / ratio if varies and ratio >= _PERFECT_FIT_TOLERANCE else None,
            )
            for name, varies, ratio in zip(features, moments.varies, unexplained_ratios)
        ]
    return create_local_df(
        df.sparkSession, rows, "feature string, r2 double, vif double"
    )


@dataclass(frozen=True)
class _VarianceFit:
    """The auxiliary regression of ``n`` squared residuals on a design of the given ``rank``.

    ``mean`` and ``variance`` describe the squared residuals.
    """

    n: int = 0
    rank: int = 0
    r2: float | None = None
    mean: float = 0.0
    variance: float = 0.0
    label_variance: float = 0.0

    def test(self, width: int) -> tuple:
        n = self.n
        rank = self.rank
        residual_dof = self.n - self.rank - 1
        is_noise = math.sqrt(self.variance) <= _PERFECT_FIT_TOLERANCE * (
            self.mean + _PERFECT_FIT_TOLERANCE * self.label_variance
        )
        if self.r2 is None or is_noise or rank < 1 or residual_dof < 1:
            return n, None, width, None, None, rank, residual_dof, None
        r2 = max(float(self.r2), 0.0)
        f = r2 / rank / ((1 - r2) / residual_dof) if r2 < 1 else math.inf
        return (
            n,
            n * r2,
            width,
            chi_squared_tail(n * r2, width),
            f,
            rank,
            residual_dof,
            f_tail(f, rank, residual_dof),
        )


def _fit_variance_models(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    terms: Terms,
    degrees: Sequence[int],
) -> dict[int, _VarianceFit]:
    label_moments = compute_term_moments(df, features, [label], terms).get(0)
    if label_moments is None:
        return dict.fromkeys(degrees, _VarianceFit())
    refits = {
        f"_refit_{degree}": LinearModel.least_squares(
            label_moments, features, degree, terms
        )
        for degree in degrees
    }
    squared_residuals = [f"pow(({label}) - {refit}, 2)" for refit in refits]
    aux_moments = compute_term_moments(
        predict(refits, df), features, squared_residuals, terms
    )[0]
    fits = {}
    for label_idx, degree in enumerate(degrees, -len(degrees)):
        moments = aux_moments.select(range(len(terms.up_to(degree))), label=label_idx)
        fit = solvers.least_squares(moments)
        variances = (m.scatter[-1, -1] / m.n for m in (moments, label_moments))
        r2 = moments.r2(moments.intercept(fit.slopes), fit.slopes)
        fits[degree] = _VarianceFit(
            moments.n, fit.rank, r2, moments.mean[-1], *variances
        )
    return fits


def _fit_tiled_variance_model(
    df: DataFrame, features: Sequence[str], label: str, terms: Terms
) -> _VarianceFit:
    design = TiledDesign(Blocks.of(df, [*features, label]), len(features), terms)
    basis = SparseMonomialBasis(terms)
    if not design.n:
        return _VarianceFit()
    refit = design.fit(lambda block: block[-1])
    aux_fit = design.fit(
        lambda block: (
            block[-1] - refit.intercept - basis.combine(block[:-1], refit.slopes)
        )
        ** 2
    )
    r2 = aux_fit.explained / aux_fit.variance if aux_fit.variance else None
    return _VarianceFit(
        design.n, design.rank, r2, aux_fit.mean, aux_fit.variance, refit.variance
    )
