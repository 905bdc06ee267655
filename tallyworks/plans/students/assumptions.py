"""Regression assumption checks for the linear and polynomial models on the validation set.

``models`` is the output location of a study from which to load the fitted preprocessor and models. If omitted,
they are fitted first. Students with an ordinal level unseen during the study have no prediction and are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.preparation import filter_usable_rows
from tallyworks.operators.regression import diagnostics, normality
from tallyworks.operators.regression.evaluation import residuals
from tallyworks.operators.sizing import create_local_df
from tallyworks.plans.students.inputs import ROLES, read_prepared, read_students
from tallyworks.plans.students.intake import get_csv_record_schema, read_records
from tallyworks.plans.students.models import MAIN_MODELS, Predictor, exam_score_study
from tallyworks.sources.store import publish
from tallyworks.workspace import materialize, resolve_output_location

IS_VALIDATION = "split = 'valid'"


def regression_assumption_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write each model's linearity, independence, homoscedasticity and normality results, even if checks fail."""
    predictor, validation_df = _get_predictor_and_validation_rows(spark, source, models)
    report = diagnostics.assumption_report(
        predictor.models, validation_df, "label", ROLES.key
    )
    with publish(spark, output) as release:
        return release.write("assumption_report", report)


def saved_model_diagnostics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write diagnostics for the saved models on the validation set, the test set and each monthly upload cohort.

    Nothing is refitted, so errors that grow from month to month indicate data drift. Uploaded scores are capped
    at the saved IQR fences, and records without a score or a prediction are counted as skipped. If ``models`` is
    omitted, the study is first run at the output location.
    """
    if models is None:
        models = output = resolve_output_location(spark, output)
        exam_score_study(spark, source, models)
    usable_df = filter_usable_rows(read_students(spark, source), ROLES)
    survey_columns = get_csv_record_schema().names
    predictor = Predictor.main_models(usable_df, models)
    holdout_df = usable_df.filter("split <> 'train'").selectExpr(
        "split AS cohort", f"{ROLES.key} AS row_id", *survey_columns
    )
    cohort_expr = "date_format(date(received_at), 'yyyy-MM') AS cohort"
    uploaded_df = (
        read_records(spark, source)
        .filter("status = 'ok'")
        .selectExpr(cohort_expr, "line_id AS row_id", *survey_columns)
    )
    cohorts_df = predictor.preparation.transform(holdout_df.unionByName(uploaded_df))
    report = diagnostics.cohort_report(
        predictor.models, cohorts_df, ROLES.target, "row_id"
    )
    with publish(spark, output) as release:
        return release.write("model_diagnostics", report)


def validation_residuals(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Return each model's validation predictions and residuals, numbered in student ID order."""
    sequenced_df = diagnostics.add_residual_sequence(
        _compute_validation_residuals(spark, source, models), ROLES.key
    )
    return sequenced_df.select(
        "model", ROLES.key, "sequence_no", "actual", "predicted", "residual"
    )


def actual_vs_predicted(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Summarise each model's predictions by actual exam score."""
    return diagnostics.actual_vs_predicted(
        _compute_validation_residuals(spark, source, models)
    )


def residual_spread_by_fit(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Return the mean and spread of the residuals in 20 bins of fitted values."""
    return diagnostics.residual_vs_fitted(
        _compute_validation_residuals(spark, source, models)
    )


def residual_histogram(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Return a 30-bin histogram of each model's residuals."""
    return diagnostics.residual_histogram(
        _compute_validation_residuals(spark, source, models)
    )


def residual_qq_points(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Return the points and reference line of each model's normal Q-Q plot."""
    return normality.qq_points(
        _compute_validation_residuals(spark, source, models),
        "residual",
        "model",
        ROLES.key,
    )


def durbin_watson_test(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Test each model's residuals for autocorrelation in student ID order."""
    return _ensure_row_per_model(
        diagnostics.durbin_watson(
            _compute_validation_residuals(spark, source, models), ROLES.key
        )
    )


def shapiro_wilk_test(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Test each model's residuals for normality."""
    results_df = normality.shapiro_wilk(
        _compute_validation_residuals(spark, source, models),
        "residual",
        "model",
        ROLES.key,
    )
    return _ensure_row_per_model(results_df).fillna({"p_is_rough": False})


def breusch_pagan_test(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Test each model for heteroscedasticity (error variance that depends on the features)."""
    if models is None:
        preprocessor, features_df = read_prepared(spark, source)
        return diagnostics.breusch_pagan(
            features_df.filter(IS_VALIDATION),
            preprocessor.features,
            "label",
            MAIN_MODELS,
        )
    predictor, validation_df = _get_predictor_and_validation_rows(spark, source, models)
    return diagnostics.breusch_pagan(
        validation_df, predictor.preparation.features, "label", MAIN_MODELS
    )


def _get_predictor_and_validation_rows(
    spark: SparkSession, source: str, models: str | None
) -> tuple[Predictor, DataFrame]:
    usable_df = filter_usable_rows(read_students(spark, source), ROLES)
    predictor = Predictor.main_models(usable_df, models)
    validation_df = predictor.preparation.feature_table(usable_df.filter(IS_VALIDATION))
    return predictor, (
        validation_df if models is None else validation_df.dropna(subset=ROLES.ordinal)
    )


def _compute_validation_residuals(
    spark: SparkSession, source: str, models: str | None
) -> DataFrame:
    predictor, validation_df = _get_predictor_and_validation_rows(spark, source, models)
    return materialize(
        residuals(predictor.models, validation_df, "label", keep=[ROLES.key])
    )


def _ensure_row_per_model(results_df: DataFrame) -> DataFrame:
    """Return one row per model, even when the validation set is empty."""
    models_df = create_local_df(
        results_df.sparkSession, [(name,) for name in MAIN_MODELS], "model string"
    )
    return models_df.join(F.broadcast(results_df), "model", "left").fillna(
        {"n_rows": 0}
    )
