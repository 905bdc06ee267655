"""Test the model jobs against in-memory NumPy reference implementations."""

import logging
import math

import numpy as np
import pytest

from tallyworks.plans.students import assumptions, models
from tallyworks.plans.students.features_sql import TRAIN_ONLY_FEATURE_TABLE
from tallyworks.plans.students.inputs import ROLES
from tallyworks.plans.students.intake_sql import INGESTED_LINES
from tests.support.compare import assert_rows
from tests.support.plain_models import (
    DEGREES,
    compute_residuals,
    lasso,
    least_squares,
    monomials,
    get_reference_study,
    r2,
)
from tests.support.tables import read_rows, run_sql, write_source

RIDGE_ALPHAS = [10.0**power for power in range(-4, 4)]
LASSO_ALPHAS = np.logspace(-3, 3, 50).tolist()


@pytest.fixture
def study(source):
    return get_reference_study(source)


def get_training_data(study):
    return study.x[study.train], study.y[study.train]


def terms(study, fit):
    return zip(["intercept", *study.names], [fit[0], *fit[1].tolist()])


def held_out_errors(study, fit_fn):
    """Yield each fold's residuals and labels, training on the other folds with ``fit_fn``."""
    for fold in range(5):
        train = study.train & (study.fold != fold)
        holdout = study.train & (study.fold == fold)
        yield compute_residuals(
            fit_fn(study.x[train], study.y[train]), study.x[holdout], study.y[holdout]
        ), study.y[holdout]


def leave_one_out_errors(study):
    x, y = get_training_data(study)
    u, singular_values, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    leverages = (
        1 / len(y) + u**2 @ (singular_values**2 / (singular_values**2 + alpha))
        for alpha in RIDGE_ALPHAS
    )
    return [
        np.mean((compute_residuals(least_squares(x, y, a), x, y) / (1 - h)) ** 2)
        for a, h in zip(RIDGE_ALPHAS, leverages)
    ]


def lasso_errors(study):
    return [
        np.mean(
            [
                np.mean(e**2)
                for e, _ in held_out_errors(study, lambda x, y: lasso(x, y, alpha))
            ]
        )
        for alpha in LASSO_ALPHAS
    ]


def read_accepted_records(source):
    return [
        record for record in run_sql(source, INGESTED_LINES) if record["status"] == "ok"
    ]


def test_linear_coefficients(spark, source, study):
    assert_rows(
        models.linear_coefficients(spark, source), terms(study, study.fits["linear"])
    )


def test_ridge_coefficient_path(spark, source, study):
    expected = [
        (alpha_no, term, alpha, value)
        for alpha_no, alpha in enumerate(RIDGE_ALPHAS, 1)
        for term, value in terms(study, least_squares(*get_training_data(study), alpha))
    ]
    assert_rows(models.ridge_coefficient_path(spark, source), expected, tolerance=1e-8)


def test_lasso_path_satisfies_kkt_conditions(spark, source, study):
    x, y = get_training_data(study)
    path = {
        (row.alpha_no, row.term): row
        for row in models.lasso_coefficient_path(spark, source).collect()
    }
    assert len(path) == 50 * (len(study.names) + 1)
    for alpha_no, alpha in enumerate(LASSO_ALPHAS, 1):
        coefs = np.array([path[alpha_no, name].coefficient for name in study.names])
        e = compute_residuals((path[alpha_no, "intercept"].coefficient, coefs), x, y)
        neg_gradient = x.T @ e / len(y)
        assert path[alpha_no, "intercept"].alpha == pytest.approx(alpha)
        assert abs(e.mean()) < 1e-9
        assert abs(neg_gradient).max() < alpha + 1e-9
        assert neg_gradient[coefs != 0] == pytest.approx(
            alpha * np.sign(coefs[coefs != 0]), abs=1e-9
        )


def test_ridge_leave_one_out(spark, source, study):
    mses = leave_one_out_errors(study)
    variance = study.y[study.train].var()
    best_idx = int(np.argmin(mses))
    expected = [
        (i + 1, RIDGE_ALPHAS[i], mse, 1 - mse / variance, i == best_idx)
        for i, mse in enumerate(mses)
    ]
    assert_rows(models.ridge_leave_one_out(spark, source), expected)


def test_ridge_kfold_scores(spark, source, study):
    expected = []
    for alpha_no, alpha in enumerate(RIDGE_ALPHAS, 1):
        scores = [
            r2(*fold)
            for fold in held_out_errors(study, lambda x, y: least_squares(x, y, alpha))
        ]
        expected.append((alpha_no, alpha, np.mean(scores), min(scores), max(scores)))
    assert_rows(models.ridge_kfold_scores(spark, source), expected)


def test_lasso_cross_validation(spark, source, study):
    mses = lasso_errors(study)
    expected = [
        (i + 1, LASSO_ALPHAS[i], mse, bool(i == np.argmin(mses)))
        for i, mse in enumerate(mses)
    ]
    assert_rows(models.lasso_cross_validation(spark, source), expected)


def test_leaderboard(spark, source, study):
    ridge_alpha = RIDGE_ALPHAS[np.argmin(leave_one_out_errors(study))]
    lasso_alpha = LASSO_ALPHAS[np.argmin(lasso_errors(study))]
    entries = [
        (name, split, None, study.fits[name])
        for name in DEGREES
        for split in ("valid", "test")
    ]
    entries.append(
        (
            "ridge",
            "valid",
            ridge_alpha,
            least_squares(*get_training_data(study), ridge_alpha),
        )
    )
    entries.append(
        ("lasso", "valid", lasso_alpha, lasso(*get_training_data(study), lasso_alpha))
    )
    expected = []
    for name, split, alpha, fit in entries:
        y = study.y[study.split == split]
        e = compute_residuals(
            fit, monomials(study.x[study.split == split], DEGREES.get(name, 1)), y
        )
        mse = np.mean(e**2)
        expected.append(
            (
                name,
                split,
                alpha,
                len(fit[1]),
                len(y),
                abs(e).mean(),
                mse,
                mse**0.5,
                r2(e, y),
            )
        )
    assert_rows(models.exam_score_study(spark, source), expected)


def test_leakage_free_test_scores(spark, source):
    feature_cols = [*ROLES.numeric, *ROLES.ordinal]
    table = run_sql(source, TRAIN_ONLY_FEATURE_TABLE)
    rows = [row for row in table if None not in row.values()]
    features = np.array(
        [[row[column] for column in feature_cols] + row["dummies"] for row in rows]
    )
    y = np.array([float(row["label"]) for row in rows])
    split = np.array([row["split"] for row in rows])
    expected = []
    for model, degree in DEGREES.items():
        x = monomials(features, degree)
        train = split == "train"
        test = split == "test"
        e = compute_residuals(least_squares(x[train], y[train]), x[test], y[test])
        mse = np.mean(e**2)
        n_unscored = sum(row["split"] == "test" for row in table) - len(e)
        expected.append(
            (
                model,
                len(e),
                e.mean(),
                abs(e).mean(),
                mse,
                n_unscored,
                mse**0.5,
                r2(e, y[test]),
            )
        )
    assert_rows(models.leakage_free_test_scores(spark, source), expected)


def test_batch_scoring(spark, source, study):
    assert_rows(
        models.exam_score_batch_scoring(spark, source),
        study.score(read_accepted_records(source)),
        1e-7,
    )


def test_scoring_with_saved_models_does_not_require_students_table(
    spark, awkward_source, tmp_path
):
    models.exam_score_study(spark, awkward_source, tmp_path / "study")
    lines = [
        tuple(line.values()) for line in read_rows(awkward_source, "student_csv_lines")
    ]
    uploads = write_source(tmp_path / "uploads", {"student_csv_lines": lines})

    scored_df = models.exam_score_batch_scoring(
        spark, uploads, tmp_path / "scores", models=tmp_path / "study"
    )

    assert set(models.Predictor.load(spark, tmp_path / "study").models) == {
        "linear",
        "ridge",
        "lasso",
        "polynomial",
    }
    assert_rows(
        scored_df,
        get_reference_study(awkward_source).score(read_accepted_records(uploads)),
        1e-7,
    )


def test_diagnostics_use_saved_models_without_retraining(
    spark, awkward_source, tmp_path, monkeypatch
):
    reports = (assumptions.validation_residuals, models.model_error_by_group)
    baseline_results = [report(spark, awkward_source).collect() for report in reports]
    models.exam_score_study(spark, awkward_source, tmp_path)

    monkeypatch.delattr(models.FittedPreprocessor, "fit")
    for report, expected in zip(reports, baseline_results):
        assert_rows(report(spark, awkward_source, models=tmp_path), expected, 1e-7)


def test_numeric_degree_sweep(spark, source, study, caplog):
    rows = []
    for degree in range(2, 6):
        x = monomials(study.x[:, :6], degree)
        e = compute_residuals(
            least_squares(x[study.train], study.y[study.train]), x, study.y
        )
        rmses = [np.mean(e[mask] ** 2) ** 0.5 for mask in (study.train, study.valid)]
        rows.append(
            (degree, x.shape[1], *rmses, r2(e[study.valid], study.y[study.valid]))
        )
    best_row = min(rows, key=lambda row: row[3])

    with caplog.at_level(logging.INFO, "tallyworks"):
        assert_rows(
            models.numeric_degree_sweep(spark, source),
            [(*row, row is best_row) for row in rows],
            1e-7,
        )
    assert all(f"Degree {degree} took" in caplog.text for degree in range(2, 6))


def test_degree_sweep_on_all_features_matches_exact_least_squares(spark, data_dir):
    source = str(data_dir / "sf0.01")
    study = get_reference_study(source)
    sweep_rows = models.polynomial_degree_sweep(spark, source, degrees=(2, 3)).collect()

    assert [(row.n_features, row.is_best) for row in sweep_rows] == [
        (324, True),
        (2924, False),
    ]
    for row in sweep_rows:
        x = monomials(study.x, row.degree)
        e = compute_residuals(
            least_squares(x[study.train], study.y[study.train]),
            x[study.valid],
            study.y[study.valid],
        )
        assert row.valid_rmse == pytest.approx(np.mean(e**2) ** 0.5, rel=1e-5)
        assert row.valid_r2 == pytest.approx(r2(e, study.y[study.valid]), abs=1e-5)


def test_underdetermined_degree_sweep_matches_minimum_norm_solutions(spark, data_dir):
    source = str(data_dir / "sf0.001")
    study = get_reference_study(source)
    sweep_rows = models.polynomial_degree_sweep(spark, source).collect()

    assert [(row.degree, row.is_best) for row in sweep_rows] == [
        (2, True),
        (3, False),
        (4, False),
        (5, False),
    ]
    for row in sweep_rows:
        x = monomials(study.x, row.degree)
        x -= x[study.train].mean(axis=0)
        y = study.y - study.y[study.train].mean()
        kernel = x @ x[study.train].T
        e = (
            y
            - kernel
            @ np.linalg.lstsq(kernel[study.train], y[study.train], rcond=1e-13)[0]
        )
        assert row.valid_rmse == pytest.approx(
            np.mean(e[study.valid] ** 2) ** 0.5, rel=1e-5
        )


def test_study_handles_high_cardinality_categorical_column(spark, data_dir, tmp_path):
    students = read_rows(data_dir / "sf0.001", "students")
    for i, student in enumerate(students[:70]):
        student["gender"] = f"spelling {i}"
    source = write_source(
        tmp_path, {"students": [tuple(student.values()) for student in students]}
    )
    study = get_reference_study(source)

    metrics_df = (
        models.exam_score_study(spark, source)
        .filter("model = 'polynomial'")
        .select("split", "n_features", "mse")
    )

    n_features = len(study.fits["polynomial"][1])
    mse = {
        split: np.mean(study.residuals("polynomial", study.split == split) ** 2)
        for split in ("valid", "test")
    }
    assert n_features > 4_096
    assert_rows(
        metrics_df, [(split, n_features, value) for split, value in mse.items()], 1e-7
    )


def test_degree_sweep_on_edge_case_data(spark, awkward_source, as_if_large):
    study = get_reference_study(awkward_source)
    sweep_rows = models.polynomial_degree_sweep(spark, awkward_source).collect()

    assert [row.n_features for row in sweep_rows] == [
        math.comb(len(study.names) + d, d) - 1 for d in range(2, 6)
    ]
    assert all(row.gradient <= 1e-6 and row.damping == 0 for row in sweep_rows)
    assert sweep_rows[0].valid_rmse == pytest.approx(
        np.mean(study.residuals("polynomial", study.valid) ** 2) ** 0.5
    )
    assert [row for row in sweep_rows if row.is_best] == [
        max(sweep_rows, key=lambda row: row.valid_r2)
    ]


def test_errors_by_group(spark, source, study):
    expected = []
    for model in DEGREES:
        for column in ROLES.categorical:
            values = study.students[column].to_numpy()
            for level in set(values[study.test]):
                mask = study.test & (values == level)
                e = study.residuals(model, mask)
                metrics = (
                    e.mean(),
                    abs(e).mean(),
                    np.mean(e**2) ** 0.5,
                    r2(e, study.y[mask]),
                )
                expected.append((model, column, level, len(e), *metrics))
    assert_rows(models.model_error_by_group(spark, source), expected, 1e-8)


def test_variance_inflation(spark, source, study):
    x, _ = get_training_data(study)
    expected = []
    for i, name in enumerate(study.names):
        other_features = np.delete(x, i, axis=1)
        score = r2(
            compute_residuals(
                least_squares(other_features, x[:, i]), other_features, x[:, i]
            ),
            x[:, i],
        )
        expected.append(
            (
                name,
                score,
                None if score is None or score > 1 - 1e-10 else 1 / (1 - score),
            )
        )
    assert_rows(models.variance_inflation(spark, source), expected)
