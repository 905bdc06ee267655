"""Compare retraining, factor importance and the MLlib pipeline with an in-memory NumPy reference."""

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel

from tallyworks.plans.students import models
from tallyworks.plans.students.features_sql import FEATURE_TABLE
from tallyworks.plans.students.inputs import ROLES
from tallyworks.plans.students.intake_sql import INGESTED_LINES
from tallyworks.plans.students.retraining import exam_model_retraining
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.plain_models import (
    DEGREES,
    compute_residuals,
    least_squares,
    monomials,
    get_reference_study,
    r2,
)
from tests.support.tables import read_rows, run_sql, write_source


def rmse(residuals):
    return float(np.mean(residuals**2) ** 0.5)


def expected_versions(source):
    study, rows = get_reference_study(source), []
    month_by_line = {
        line["line_id"]: f"{line['received_at']:%Y-%m}"
        for line in read_rows(source, "student_csv_lines")
    }
    records = pd.DataFrame(
        record for record in run_sql(source, INGESTED_LINES) if record["status"] == "ok"
    )
    x = study.encode(records).to_numpy()
    y = study.capped(records, "exam_score").to_numpy()
    months = np.where(
        np.isnan(x).any(axis=1) | np.isnan(y),
        "never",
        records.line_id.map(month_by_line),
    )
    for model, degree in DEGREES.items():
        x_base = monomials(study.x, degree)
        x_new = monomials(x, degree)
        fit = None
        for month in ["", *sorted(set(months) - {"never"})]:
            month_mask = months == month
            cumulative_mask = months <= month
            rmse_before = fit and rmse(
                compute_residuals(fit, x_new[month_mask], y[month_mask])
            )
            labels = np.append(study.y[study.train], y[cumulative_mask])
            fit = least_squares(
                np.vstack([x_base[study.train], x_new[cumulative_mask]]), labels
            )
            residuals = compute_residuals(
                fit, x_base[study.valid], study.y[study.valid]
            )
            metrics = rmse_before, rmse(residuals), r2(residuals, study.y[study.valid])
            rows.append(
                (model, month or "base", int(month_mask.sum()), len(labels), *metrics)
            )
    return rows


def test_retraining_creates_one_version_per_month(spark, awkward_source, as_if_large):
    assert_rows(
        exam_model_retraining(spark, awkward_source),
        expected_versions(awkward_source),
        tolerance=1e-7,
    )


def test_rerun_adds_only_missing_versions(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.01")
    output = str(tmp_path / "models")
    expected = expected_versions(source)
    first_month, *_, last_month = sorted({row[1] for row in expected} - {"base"})
    tables = {
        name: read_rows(source, name) for name in ("students", "student_csv_lines")
    }
    tables["student_csv_lines"] = [
        row
        for row in tables["student_csv_lines"]
        if f"{row['received_at']:%Y-%m}" == first_month
    ]
    initial_source = write_source(
        tmp_path,
        {name: [tuple(row.values()) for row in rows] for name, rows in tables.items()},
    )

    exam_model_retraining(spark, initial_source, output)
    assert_rows(exam_model_retraining(spark, source, output), expected, tolerance=1e-7)

    assert [
        latest_release(spark, f"{output}/versions/{name}").number
        for name in ("base", first_month, last_month)
    ] == [1, 1, 1]
    assert set(
        models.Predictor.load(spark, f"{output}/versions/{last_month}").models
    ) == set(DEGREES)


def test_factor_importance(spark, source):
    study, expected = get_reference_study(source), []

    def compute_validation_rmse(degree, excluded_factor):
        x = monomials(
            study.x[
                :,
                [
                    not f"{name}_".startswith(f"{excluded_factor}_")
                    for name in study.names
                ],
            ],
            degree,
        )
        return rmse(
            compute_residuals(
                least_squares(x[study.train], study.y[study.train]), x, study.y
            )[study.valid]
        )

    for model, degree in DEGREES.items():
        full_rmse = compute_validation_rmse(degree, None)
        ablated_rmses = {
            factor: compute_validation_rmse(degree, factor)
            for factor in (*ROLES.numeric, *ROLES.categorical)
        }
        for factor, ablated_rmse in ablated_rmses.items():
            rank = 1 + sum(
                other_rmse > ablated_rmse + 1e-6
                for other_rmse in ablated_rmses.values()
            )
            expected.append(
                (
                    model,
                    factor,
                    full_rmse,
                    ablated_rmse,
                    float(
                        (ablated_rmse**2 - full_rmse**2) / study.y[study.valid].var()
                    ),
                    rank,
                )
            )
    assert_rows(models.exam_factor_importance(spark, source), expected, tolerance=1e-7)


def test_reloaded_pipeline_reproduces_feature_table_and_linear_model(
    spark, source, tmp_path
):
    study = get_reference_study(source)
    predictions_df = models.exam_score_pipeline(spark, source, str(tmp_path)).filter(
        "split = 'train'"
    )
    expected = zip(
        study.ids[study.train].tolist(),
        study.predict("linear", study.x[study.train]).tolist(),
    )
    assert_rows(
        predictions_df.select("student_id", "prediction"), expected, tolerance=1e-5
    )

    pipeline = PipelineModel.load(latest_release(spark, tmp_path).state["pipeline"])
    features_df = pipeline.transform(models.read_students(spark, source)).drop(
        "features", "weight", "prediction"
    )
    assert_matches_sql(features_df, source, FEATURE_TABLE)
