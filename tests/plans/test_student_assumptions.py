"""Compare residual diagnostics with an in-memory NumPy reference."""

from statistics import NormalDist

import numpy as np
import pytest

from tallyworks.functions.probability import chi_squared_tail, f_tail
from tallyworks.plans.students import assumptions
from tests.support.compare import assert_rows
from tests.support.plain_models import (
    DEGREES,
    compute_residuals,
    least_squares,
    monomials,
    get_reference_study,
    r2,
    shapiro_w,
)

TOLERANCE = 1e-7


@pytest.fixture
def study(source):
    return get_reference_study(source)


@pytest.fixture
def residuals(study):
    return {model: study.residuals(model, study.valid) for model in DEGREES}


def durbin_watson(e):
    return np.sum(np.diff(e) ** 2) / np.sum(e**2)


def shapiro_wilk(e):
    w, log_n = shapiro_w(e), np.log(len(e))
    mean = -1.5861 - 0.31082 * log_n - 0.083751 * log_n**2 + 0.0038915 * log_n**3
    return w, 1 - NormalDist(
        mean, np.exp(-0.4803 - 0.082676 * log_n + 0.0030302 * log_n**2)
    ).cdf(np.log(1 - w))


def breusch_pagan(study, model):
    x = monomials(study.x[study.valid], DEGREES[model])
    y = study.y[study.valid]
    squared_residuals = compute_residuals(least_squares(x, y), x, y) ** 2
    aux_fit = least_squares(x, squared_residuals)
    (n, n_features), rank = x.shape, aux_fit[2]
    resid_dof = n - rank - 1
    if resid_dof < 1 or np.allclose(squared_residuals, 0):
        return n, None, n_features, None, None, rank, resid_dof, None
    aux_r2 = r2(compute_residuals(aux_fit, x, squared_residuals), squared_residuals)
    f = aux_r2 / rank / ((1 - aux_r2) / resid_dof)
    return (
        n,
        n * aux_r2,
        n_features,
        chi_squared_tail(n * aux_r2, n_features),
        f,
        rank,
        resid_dof,
        f_tail(f, rank, resid_dof),
    )


def test_validation_residuals(spark, source, study, residuals):
    ids = study.ids[study.valid].tolist()
    labels = study.y[study.valid]
    expected = [
        (model, student_id, row_index, int(y), y - e, e)
        for model in DEGREES
        for row_index, (student_id, y, e) in enumerate(
            zip(ids, labels, residuals[model])
        )
    ]
    assert_rows(assumptions.validation_residuals(spark, source), expected, TOLERANCE)


def test_actual_vs_predicted(spark, source, study, residuals):
    y = study.y[study.valid]
    expected = []
    for model, e in residuals.items():
        for actual in set(y):
            preds = (y - e)[y == actual]
            expected.append(
                (
                    model,
                    int(actual),
                    len(preds),
                    preds.mean(),
                    preds.min(),
                    preds.max(),
                    int(y.min()),
                    int(y.max()),
                )
            )
    assert_rows(assumptions.actual_vs_predicted(spark, source), expected, TOLERANCE)


def test_residual_spread_by_fit(spark, source, study, residuals):
    expected = []
    for model, e in residuals.items():
        predicted = study.y[study.valid] - e
        edges = np.histogram_bin_edges(predicted, 20)
        for i in range(20):
            bin_resid = e[np.digitize(predicted, edges[1:-1]) == i]
            mean = bin_resid.mean() if len(bin_resid) else None
            stddev = bin_resid.std(ddof=1) if len(bin_resid) > 1 else None
            expected.append(
                (model, i + 1, edges[i], edges[i + 1], len(bin_resid), mean, stddev)
            )
    assert_rows(assumptions.residual_spread_by_fit(spark, source), expected, TOLERANCE)


def test_residual_histogram(spark, source, residuals):
    expected = []
    for model, e in residuals.items():
        counts, edges = np.histogram(e, 30)
        expected += [
            (model, i + 1, edges[i], edges[i + 1], int(n)) for i, n in enumerate(counts)
        ]
    assert_rows(assumptions.residual_histogram(spark, source), expected, TOLERANCE)


def test_qq_points(spark, source, residuals):
    expected = []
    for model, e in residuals.items():
        n = len(e)
        positions = [
            1 - 0.5 ** (1 / n),
            *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(position) for position in positions]
        line_coeffs = np.polyfit(quantiles, np.sort(e), 1)
        expected += [
            (model, i + 1, value, quantiles[i], *line_coeffs)
            for i, value in enumerate(np.sort(e))
        ]
    assert_rows(assumptions.residual_qq_points(spark, source), expected, TOLERANCE)


def test_durbin_watson(spark, source, residuals):
    expected = []
    for model, e in residuals.items():
        dw = durbin_watson(e)
        verdict = (
            "positive_autocorrelation"
            if dw < 1.5
            else "negative_autocorrelation" if dw > 2.5 else "independent"
        )
        expected.append((model, len(e), dw, verdict))
    assert_rows(assumptions.durbin_watson_test(spark, source), expected, TOLERANCE)


def test_shapiro_wilk(spark, source, residuals):
    results = {model: (len(e), *shapiro_wilk(e)) for model, e in residuals.items()}
    expected = [
        (model, n, w, p, p > 0.05, n > 5000) for model, (n, w, p) in results.items()
    ]
    assert_rows(assumptions.shapiro_wilk_test(spark, source), expected, TOLERANCE)


def test_breusch_pagan(spark, source, study):
    expected = [(model, *breusch_pagan(study, model)) for model in DEGREES]
    assert_rows(assumptions.breusch_pagan_test(spark, source), expected, TOLERANCE)


def test_assumption_report(spark, source, study, residuals):
    expected = []
    for model, e in residuals.items():
        dw, (w, w_p), (_, lm, _, lm_p, *_) = (
            durbin_watson(e),
            shapiro_wilk(e),
            breusch_pagan(study, model),
        )
        expected += [
            (model, "linearity", r2(e, study.y[study.valid]), None, None),
            (model, "independence", dw, None, bool(1.5 <= dw <= 2.5)),
            (
                model,
                "constant_variance",
                lm,
                lm_p,
                None if lm is None else lm_p >= 0.05,
            ),
            (model, "normality", w, w_p, w_p > 0.05),
        ]
    assert_rows(
        assumptions.regression_assumption_report(spark, source), expected, TOLERANCE
    )
