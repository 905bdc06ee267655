import math
from statistics import NormalDist

import pytest

from tallyworks.functions.probability import (
    chi_squared_tail,
    f_tail,
    with_normal_quantile,
)
from tallyworks.operators.regression import diagnostics
from tallyworks.operators.regression.evaluation import residuals
from tallyworks.operators.regression.models import LinearModel
from tallyworks.operators.regression.normality import qq_points, shapiro_wilk
from tests.support.compare import assert_rows

MODELS = {"line": LinearModel(["x"], 1, 2.2, [0.6])}


@pytest.fixture
def points(frame):
    return frame("x int, y int", [(3, 5), (1, 2), (5, 5), (2, 4), (4, 4)])


@pytest.fixture
def errors_of(frame):
    def build_residuals_df(**models):
        rows = [
            (model, i, float(value))
            for model, values in models.items()
            for i, value in enumerate(values)
        ]
        return frame("model string, id int, residual double", rows)

    return build_residuals_df


def test_normal_quantile(frame):
    probabilities = [1e-300, 1e-12, 1e-10, 0.001, 0.074, 0.076, 0.5, 0.9, 0.999999]
    expected = [(p, NormalDist().inv_cdf(p)) for p in probabilities]
    assert_rows(
        with_normal_quantile(frame("p double", probabilities), "p", "z"),
        expected,
        tolerance=1e-13,
    )


def test_tail_probabilities_at_five_percent_critical_values():
    for x, df in (
        (3.841459, 1),
        (5.991465, 2),
        (11.070498, 5),
        (36.415029, 24),
        (124.342113, 100),
    ):
        assert chi_squared_tail(x, df) == pytest.approx(0.05, abs=1e-6)
    for f, df1, df2 in (
        (161.4476, 1, 1),
        (4.964603, 1, 10),
        (3.325835, 5, 10),
        (1.887360, 24, 30),
    ):
        assert f_tail(f, df1, df2) == pytest.approx(0.05, abs=1e-6)


@pytest.mark.parametrize("f", [0.01, 0.9, 1.0, 1.1, 30])
def test_f_tail_matches_closed_form_and_asymptotic_limit(f):
    assert f_tail(f, 2, 700) == pytest.approx((1 + f / 350) ** -350, rel=1e-9)
    assert f_tail(f, 304, 10**8) == pytest.approx(f_tail(f, 304, 10**12), abs=1e-6)


def test_durbin_watson_and_breusch_pagan_match_hand_computed_values(points):
    durbin_watson_df = diagnostics.durbin_watson(
        residuals(MODELS, points, "y", keep=["x"]), "x"
    )
    assert_rows(
        durbin_watson_df, [("line", 5, 2.016667, "independent")], tolerance=1e-6
    )
    breusch_pagan_df = diagnostics.breusch_pagan(points, ["x"], "y", {"line": 1})
    assert_rows(
        breusch_pagan_df.drop("f_p"),
        [("line", 5, 1.388889, 1, 0.238593, 1.153846, 1, 3)],
        tolerance=1e-6,
    )


def test_durbin_watson_classifies_autocorrelation(errors_of):
    residuals_df = errors_of(
        drift=[1, 1, -1, -1], zigzag=[1, -1, 1, -1], one=[1], zero=[0, 0]
    )
    result_df = diagnostics.durbin_watson(residuals_df, "id")
    expected = [
        ("drift", 4, 1.0, "positive_autocorrelation"),
        ("zigzag", 4, 3.0, "negative_autocorrelation"),
    ]
    assert_rows(result_df, [*expected, ("one", 1, None, None), ("zero", 2, None, None)])


def test_breusch_pagan_is_undefined_for_constant_magnitude_residuals(spark):
    df = spark.range(40).selectExpr(
        "id div 2 * 0.1D AS x", "x / 3 AS exact", "x / 3 + id % 2 AS even"
    )
    for label in ("exact", "even"):
        result_df = diagnostics.breusch_pagan(df, ["x"], label, {"m": 1})
        assert_rows(result_df, [("m", 40, None, 1, None, None, 1, 38, None)])


def test_shapiro_wilk_on_known_samples(errors_of):
    # Weights of eleven men, from Shapiro and Wilk (1965).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = errors_of(
        weights=weights,
        three=[1, 2, 4],
        five=range(5),
        twenty=range(20),
        two=[1, 2],
        flat=[0.1] * 9,
    )
    expected = [
        ("weights", 11, 0.78881, 0.006704, False),
        ("three", 3, 27 / 28, 0.636887, True),
        ("five", 5, 0.98676, 0.9672, True),
        ("twenty", 20, 0.96038, 0.5514, True),
        ("two", 2, None, None, None),
        ("flat", 9, None, None, None),
    ]
    assert_rows(
        shapiro_wilk(df, "residual", "model", "id").drop("p_is_rough"),
        expected,
        tolerance=1e-4,
    )


def test_qq_points_has_no_reference_line_for_single_residual(errors_of):
    assert_rows(
        qq_points(errors_of(one=[3]), "residual", "model", "id"),
        [("one", 1, 3.0, 0.0, None, None)],
    )


def test_histogram_centers_constant_residuals_in_unit_range(errors_of):
    histogram_df = diagnostics.residual_histogram(errors_of(flat=[2, 2, 2]), bins=2)
    assert_rows(histogram_df, [("flat", 1, 1.5, 2.0, 0), ("flat", 2, 2.0, 2.5, 3)])


def test_assumption_report_includes_undefined_tests(points):
    report_df = diagnostics.assumption_report(MODELS, points.limit(0), "y", "x")
    assumptions = ("linearity", "independence", "constant_variance", "normality")
    assert_rows(
        report_df,
        [("line", assumption, None, None, None) for assumption in assumptions],
    )


def test_vif_of_two_correlated_features(points):
    vif_df = diagnostics.vif(points, {"x": "x", "y": "y", "constant": str(math.pi)})
    assert_rows(vif_df, [("x", 0.6, 2.5), ("y", 0.6, 2.5), ("constant", None, None)])
