"""Evaluate and compare models on DataFrames that have a ``split`` column."""

from __future__ import annotations

import itertools
import logging
import math
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import variance
from tallyworks.operators.regression import solvers
from tallyworks.operators.regression.models import (
    Design,
    LinearModel,
    Model,
    fit_polynomials,
    predict,
    compute_term_moments,
)
from tallyworks.operators.regression.terms import Terms, count_terms
from tallyworks.operators.regression.wide import GRADIENT_TOLERANCE, WidePolynomialModel
from tallyworks.operators.sizing import create_local_df, spread
from tallyworks.operators.splitting import IS_TRAIN

log = logging.getLogger(__name__)

DEGREES = (2, 3, 4, 5)
# Damping for a wide design that is nearly square, with about as many independent terms as rows.
SQUARE_DAMPING = 0.01


def residuals(
    models: Mapping[str, Model], df: DataFrame, label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``model``, the ``keep`` columns, ``actual``, ``predicted`` and ``residual`` per model and input row."""
    models_by_col = {
        f"_predicted_{i}": model for i, model in enumerate(models.values())
    }
    predictions = F.explode(
        F.map_from_arrays(F.lit(list(models)), F.array(*models_by_col))
    )
    return (
        predict(models_by_col, df)
        .select(
            *keep,
            F.expr(label).alias("actual"),
            predictions.alias("model", "predicted"),
        )
        .select(
            "model",
            *keep,
            "actual",
            "predicted",
            F.expr("actual - predicted AS residual"),
        )
    )


def regression_metrics(
    df: DataFrame,
    label: str,
    predicted: str,
    group_cols: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Compute mean error, MAE, MSE, RMSE and R-squared per group, plus any SQL aggregates in ``also``.

    R-squared is relative to each group's own label mean.
    """
    return (
        df.selectExpr("*", f"({label}) - ({predicted}) AS _error")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(_error) AS n_rows"),
            F.expr("avg(_error) AS mean_error"),
            F.expr("avg(abs(_error)) AS mae"),
            F.expr("avg(_error * _error) AS mse"),
            *map(F.expr, also),
            variance(F.expr(f"IF(_error IS NULL, NULL, {label})")).alias("_variance"),
        )
        .selectExpr(
            "* EXCEPT (_variance)",
            "sqrt(mse) AS rmse",
            "1 - try_divide(mse, _variance) AS r2",
        )
    )


def compare_models(
    models: Mapping[str, LinearModel],
    df: DataFrame,
    label: str,
    tested: Sequence[str] = (),
) -> DataFrame:
    """Build a leaderboard in one pass, scoring all models on the validation split and ``tested`` on the test split."""
    entries = [(name, "valid") for name in models] + [(name, "test") for name in tested]
    leaderboard_df = create_local_df(
        df.sparkSession,
        [
            (name, split, models[name].alpha, len(models[name].slopes))
            for name, split in entries
        ],
        "model string, split string, alpha double, n_features int",
    )
    holdout_df = df.filter(
        F.col("split").isin(["valid", "test"] if tested else ["valid"])
    )
    key_cols = ["model", "split"]
    metrics_df = regression_metrics(
        residuals(models, holdout_df, label, ["split"]), "actual", "predicted", key_cols
    )
    return leaderboard_df.join(
        F.broadcast(metrics_df.drop("mean_error")), key_cols, "left"
    ).fillna({"n_rows": 0})


def evaluate_holdout(
    models: Mapping[str, Model], df: DataFrame, label: str
) -> DataFrame:
    """Compute each model's final metrics on the test split. ``n_unscored`` counts rows with a missing feature."""
    errors = residuals(models, df.filter("split = 'test'"), label)
    return regression_metrics(
        errors,
        "actual",
        "predicted",
        ["model"],
        ["count_if(predicted IS NULL) AS n_unscored"],
    )


def factor_importance(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    factors: Mapping[str, Sequence[int]],
    degrees: Mapping[str, int],
) -> DataFrame:
    """Measure the loss in validation accuracy when each named degree is refitted without each factor.

    ``factors`` maps each factor to its feature indices. One pass computes the moments for all fits, and a second
    scores them. ``importance_rank`` starts at 1, and RMSE values within 1e-6 of each other are tied.
    """
    design = Design(df.filter(IS_TRAIN), features, label, max(degrees.values()))
    ablations = [(model, factor) for model in degrees for factor in (None, *factors)]
    fits = {
        str(i): design.ols(degrees[model], factors.get(factor, ()))
        for i, (model, factor) in enumerate(ablations)
    }
    errors = residuals(fits, spread(df.filter("split = 'valid'")), label)
    metric_rows = regression_metrics(errors, "actual", "predicted", ["model"]).collect()
    scores = {ablations[int(row.model)]: row for row in metric_rows}
    rows = []
    for model, factor in itertools.product(degrees, factors):
        metrics = [None] * 4
        if scores:
            full, ablated = scores[model, None], scores[model, factor]
            n_higher_rmse = sum(
                scores[model, other].rmse > ablated.rmse + 1e-6 for other in factors
            )
            metrics = [
                full.rmse,
                ablated.rmse,
                None if full.r2 is None else full.r2 - ablated.r2,
                1 + n_higher_rmse,
            ]
        rows.append((model, factor, *metrics))
    metrics_schema = (
        "rmse_full double, rmse_without double, r2_loss double, importance_rank int"
    )
    return create_local_df(
        df.sparkSession, rows, f"model string, factor string, {metrics_schema}"
    )


def degree_sweep(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    degrees: Sequence[int] = DEGREES,
    tolerance: float = GRADIENT_TOLERANCE,
    square_damping: float = SQUARE_DAMPING,
) -> DataFrame:
    """Train a polynomial of each degree, regardless of term count, and compare cost and validation error.

    ``train_seconds`` covers the degree's fit plus an equal share of the single scoring pass. ``n_passes`` counts
    the solver's passes over the training rows, and ``gradient`` is its final relative gradient.

    With about as many independent terms as rows, least squares is ill-conditioned and fits directions of near-zero
    variance: its error explodes, and a wide fit needs about one pass per row to converge. Such degrees are damped by
    ``square_damping``, as reported in the ``damping`` column. Pass 0 for the slower, undamped least squares fit.
    """
    models = {}
    fit_seconds = {}
    start_time = time.perf_counter()
    for model in fit_polynomials(
        df.filter(IS_TRAIN), features, label, degrees, tolerance, square_damping
    ):
        models[str(model.degree)], fit_seconds[model.degree] = (
            model,
            time.perf_counter() - start_time,
        )
        start_time = time.perf_counter()
    errors = residuals(models, spread(df.filter("split = 'valid'")), label)
    metric_rows = regression_metrics(errors, "actual", "predicted", ["model"]).collect()
    valid_metrics = {row.model: (row.rmse, row.r2) for row in metric_rows}
    scoring_seconds = (time.perf_counter() - start_time) / len(models)
    rows = []
    for name, model in models.items():
        is_wide = isinstance(model, WidePolynomialModel)
        solver_stats = (
            (model.passes, model.gradient, float(model.damping))
            if is_wide
            else (1, 0.0, 0.0)
        )
        cost = (
            count_terms(len(features), model.degree),
            fit_seconds[model.degree] + scoring_seconds,
            *solver_stats,
        )
        rows.append((model.degree, *cost, *valid_metrics.get(name, (None, None))))
    return _rank_degrees(
        df, rows, "train_seconds double, n_passes int, gradient double, damping double"
    )


def exact_degree_sweep(
    df: DataFrame, features: Sequence[str], label: str, degrees: Sequence[int] = DEGREES
) -> DataFrame:
    """Compare polynomial degrees for a small feature set in a single pass, and log the timings.

    The moments of the highest degree include those of every lower degree, and the validation error is computed
    from the moments of the validation split.
    """
    start_time = time.perf_counter()
    train_valid_df = df.filter("split IN ('train', 'valid')")
    all_terms = Terms.all(len(features), max(degrees))
    moments = compute_term_moments(
        train_valid_df, features, [label], all_terms, group="split = 'valid'", groups=2
    )
    if 0 not in moments:
        raise ValueError("There are no complete rows to fit a model to")
    shared_seconds = time.perf_counter() - start_time
    rows = []
    for degree in degrees:
        start_time = time.perf_counter()
        terms = range(count_terms(len(features), degree))
        train, valid = (
            moments[group].select(terms) if group in moments else None
            for group in (0, 1)
        )
        slopes = solvers.least_squares(train).slopes
        fit = (train.intercept(slopes), slopes)
        valid_metrics = (
            (math.sqrt(valid.mse(*fit)), valid.r2(*fit)) if valid else (None, None)
        )
        rows.append((degree, len(terms), math.sqrt(train.mse(*fit)), *valid_metrics))
        # The cost of the shared pass is quadratic in the number of terms.
        seconds = (
            time.perf_counter()
            - start_time
            + shared_seconds * (len(terms) / len(all_terms)) ** 2
        )
        log.info(
            "Degree %d took %.3f s with its part of a shared pass of %.3f s",
            degree,
            seconds,
            shared_seconds,
        )
    return _rank_degrees(df, rows, "train_rmse double")


def _rank_degrees(
    df: DataFrame, rows: Sequence[tuple], training_schema: str
) -> DataFrame:
    """Flag the degree with the lowest validation error as ``is_best``, breaking ties by lowest degree."""
    _, best_degree = min(
        ((rmse, degree) for degree, *_, rmse, _ in rows if rmse is not None),
        default=(None, None),
    )
    schema = f"degree int, n_features int, {training_schema}, valid_rmse double, valid_r2 double, is_best boolean"
    return create_local_df(
        df.sparkSession, [(*row, row[0] == best_degree) for row in rows], schema
    )
