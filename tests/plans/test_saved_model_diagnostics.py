"""Compare the saved model diagnostics report with an in-memory NumPy reference."""

import datetime

import numpy as np
import pandas as pd
import pytest

from tallyworks.operators.preparation import FittedPreprocessor
from tallyworks.plans.students.assumptions import saved_model_diagnostics
from tallyworks.plans.students.intake_sql import INGESTED_LINES
from tallyworks.plans.students.models import exam_score_study
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_rows
from tests.support.plain_models import DEGREES, get_reference_study, r2, shapiro_w
from tests.support.tables import run_sql, write_source

UPLOADS = f"""
SELECT strftime(received_at, '%Y-%m') AS cohort, records.*
FROM ({INGESTED_LINES}) records JOIN student_csv_lines USING (line_id) WHERE status = 'ok' ORDER BY line_id"""


def test_reports_diagnostics_per_cohort(spark, source):
    study = get_reference_study(source)
    cohorts = {"valid": study.students[study.valid], "test": study.students[study.test]}
    cohorts |= dict(list(pd.DataFrame(run_sql(source, UPLOADS)).groupby("cohort")))
    expected = []
    for cohort, records in cohorts.items():
        labels = study.capped(records, "exam_score").to_numpy()
        for model in DEGREES:
            residuals = labels - study.predict(model, study.encode(records).to_numpy())
            e = residuals[~np.isnan(residuals)]
            y = labels[~np.isnan(residuals)]
            error_metrics = e.mean(), abs(e).mean(), np.mean(e**2) ** 0.5
            dw = np.sum(np.diff(e) ** 2) / np.sum(e**2)
            expected.append(
                (
                    model,
                    cohort,
                    len(e),
                    len(records) - len(e),
                    *error_metrics,
                    r2(e, y),
                    dw,
                    shapiro_w(e),
                )
            )
    assert_rows(saved_model_diagnostics(spark, source), expected, 1e-7)


def test_reports_small_cohorts_without_modifying_saved_models(
    spark, awkward_source, tmp_path, monkeypatch
):
    exam_score_study(spark, awkward_source, tmp_path / "study")
    original_release = latest_release(spark, tmp_path / "study")
    monkeypatch.delattr(FittedPreprocessor, "fit")
    csv_prefix = "20,80,70,1,7,3" + "," * 14
    lines = [
        (1, "a.csv", 2, datetime.datetime(2025, 9, 30, 23, 59), csv_prefix + "NA"),
        (2, "a.csv", 3, datetime.datetime(2025, 10, 1), csv_prefix + "66"),
        (3, "a.csv", 4, datetime.datetime(2025, 11, 1), "cut,short"),
    ]
    uploads_source = write_source(tmp_path / "uploads", {"student_csv_lines": lines})

    saved_model_diagnostics(
        spark, uploads_source, tmp_path / "report", models=tmp_path / "study"
    )

    report_df = (
        latest_release(spark, tmp_path / "report")
        .read("model_diagnostics")
        .filter("model = 'linear'")
    )
    actual_df = report_df.selectExpr(
        "cohort", "n_rows", "n_skipped", "mae IS NOT NULL", "coalesce(r2, dw, w)"
    )
    assert_rows(
        actual_df, [("2025-09", 0, 1, False, None), ("2025-10", 1, 0, True, None)]
    )
    assert latest_release(spark, tmp_path / "study") == original_release


def test_raises_when_no_saved_models_exist(spark, awkward_source, tmp_path):
    with pytest.raises(LookupError, match="No models"):
        saved_model_diagnostics(spark, awkward_source, models=tmp_path)
