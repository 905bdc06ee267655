"""Incremental retraining of the exam score models on monthly uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.columns import split_target
from tallyworks.operators.regression.evaluation import regression_metrics, residuals
from tallyworks.operators.regression.models import Design
from tallyworks.operators.sizing import create_local_df
from tallyworks.operators.splitting import IS_TRAIN
from tallyworks.plans.students.inputs import ROLES, read_prepared
from tallyworks.plans.students.intake import read_records
from tallyworks.plans.students.models import MAIN_MODELS, Predictor
from tallyworks.sources.store import Release, latest_release, publish
from tallyworks.workspace import materialize, resolve_output_location

_REPORT_SCHEMA = """
    model string, version string, n_added bigint, n_train bigint, rmse_before double, valid_rmse double,
    valid_r2 double"""


def exam_model_retraining(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a version of the main models for each new month of labeled data and return a report of all versions.

    The first run saves the immutable ``base`` version with its preprocessor and rows. Each monthly version is trained
    on the base rows plus all valid uploads through that month. Versions are saved to ``<output>/versions/<name>``,
    which scoring jobs accept as ``models``. Later runs add only the months that have no version yet.
    """
    output = resolve_output_location(spark, output)
    if not latest_release(spark, output).tables:
        with publish(spark, output) as release:
            preprocessor, features_df = read_prepared(spark, source)
            base_df = release.write(
                "base_rows",
                features_df.filter("split <> 'test'"),
                partition_by=["split"],
            )
            row_counts = [(0, base_df.filter(IS_TRAIN).count())]
            _add_versions(
                release,
                {"base": Predictor.train(preprocessor, base_df)},
                [None],
                row_counts,
                base_df.limit(0),
            )

    base_predictor = _load_predictor(spark, output, "base")
    uploads_df = base_predictor.prepare(
        read_records(spark, source).filter("status = 'ok'")
    )
    month = F.date_format(F.to_date("received_at"), "yyyy-MM").alias("split")
    uploads_df = materialize(
        uploads_df.select("status", month, *ROLES.numbers, *ROLES.ordinal, "dummies")
    )
    labeled_df = split_target(
        uploads_df.filter("status = 'scored'").dropna(), ROLES.target, ["split"]
    )
    with publish(spark, output) as release:
        _train_missing_months(release, base_predictor, labeled_df)
    return release.read("report")


def _train_missing_months(
    release: Release, base_predictor: Predictor, labeled_df: DataFrame
) -> None:
    """Fit the missing monthly versions from base and per-month moments computed in a single pass."""
    monthly_counts = dict(sorted(labeled_df.groupBy("split").count().collect()))
    version_names = ["base", *monthly_counts]
    missing_indices = [
        i
        for i, name in enumerate(version_names)
        if name not in release.state["versions"]
    ]
    if not missing_indices:
        return
    train_df = (
        release.read("base_rows")
        .filter(IS_TRAIN)
        .unionByName(labeled_df, allowMissingColumns=True)
    )
    train_df = train_df.withColumn(
        "fold", F.array_position(F.lit(list(monthly_counts)), F.col("split"))
    )
    design = Design(
        train_df,
        base_predictor.preparation.features,
        "label",
        max(MAIN_MODELS.values()),
        folds=len(version_names),
    )
    versions, row_counts = {}, []
    for i in missing_indices:
        cumulative_design = design.first_folds(i + 1)
        models = {
            model: cumulative_design.ols(degree)
            for model, degree in MAIN_MODELS.items()
        }
        versions[version_names[i]] = Predictor(base_predictor.preparation, models)
        row_counts.append((monthly_counts[version_names[i]], cumulative_design.total.n))
    _add_versions(
        release,
        versions,
        [version_names[i - 1] for i in missing_indices],
        row_counts,
        labeled_df,
    )


def _add_versions(
    release: Release,
    versions: dict[str, Predictor],
    predecessors: Sequence[str | None],
    row_counts: Sequence[tuple[int, int]],
    labeled_df: DataFrame,
) -> None:
    """Save the versions and append their metrics to the report.

    A single pass evaluates each version on the validation split, and its predecessor on the newly added month.
    """
    spark, location = release.spark, release.location
    for name, predictor in versions.items():
        with publish(spark, f"{location}/versions/{name}") as version_release:
            predictor.save(version_release)
    prior_versions = {
        name: _load_predictor(spark, location, name)
        for name in predecessors
        if name and name not in versions
    }
    predictors = (prior_versions | versions).items()
    models = {
        f"{model} {name}": predictor.models[model]
        for name, predictor in predictors
        for model in MAIN_MODELS
    }
    eval_df = (
        release.read("base_rows")
        .filter("split = 'valid'")
        .unionByName(labeled_df, allowMissingColumns=True)
    )
    metrics_df = regression_metrics(
        residuals(models, eval_df, "label", ["split"]),
        "actual",
        "predicted",
        ["model", "split"],
    )
    metrics = {
        (row.model, row.split): (row.rmse, row.r2) for row in metrics_df.collect()
    }

    def get_metrics(
        model: str, version: str | None, split: str
    ) -> tuple[float | None, float | None]:
        return metrics.get((f"{model} {version}", split), (None, None))

    report_rows = [
        (
            model,
            name,
            *counts,
            get_metrics(model, predecessor, name)[0],
            *get_metrics(model, name, "valid"),
        )
        for name, predecessor, counts in zip(versions, predecessors, row_counts)
        for model in MAIN_MODELS
    ]
    release.append("report", create_local_df(spark, report_rows, _REPORT_SCHEMA))
    release.state["versions"] = [*release.state.get("versions", []), *versions]


def _load_predictor(spark: SparkSession, output: str, version: str) -> Predictor:
    return Predictor.load(spark, f"{output}/versions/{version}")
