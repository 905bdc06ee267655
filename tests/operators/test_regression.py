import itertools

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallyworks.operators.regression import blocks, models, tuning
from tallyworks.operators.regression.evaluation import regression_metrics
from tallyworks.operators.regression.models import (
    Design,
    fit_lasso,
    fit_ols,
    fit_ridge,
    predict,
)
from tallyworks.operators.regression.terms import (
    Terms,
    count_terms,
    add_polynomial_features,
    term_names,
)
from tallyworks.operators.regression.wide import WideDesign
from tests.support.compare import assert_rows
from tests.support.plain_models import (
    compute_residuals,
    lasso,
    least_squares,
    monomials,
)

FEATURES = list("abcde")


def sample(n_rows, seed=0):
    """Generate features (two continuous, one with three levels, two mutually exclusive indicators) and a label."""
    rng = np.random.default_rng(seed)
    level = rng.integers(3, size=n_rows)
    x = np.column_stack(
        [
            rng.normal(size=n_rows),
            rng.uniform(size=n_rows),
            rng.integers(3, size=n_rows),
            level == 1,
            level == 2,
        ]
    )
    return x, x[:, 0] ** 3 - 2 * x[:, 1] * x[:, 2] * x[:, 3] + x[:, 4] + rng.normal(
        size=n_rows
    )


@pytest.fixture
def rows_of(frame):
    schema = ", ".join(f"{column} double" for column in [*FEATURES, "y"])
    return lambda x, y: frame(schema, map(tuple, np.column_stack([x, y]).tolist()))


def test_simple_linear_regression_coefficients_and_metrics(frame):
    df = frame(
        "x int, y int", [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (None, 9), (9, None)]
    )
    model = fit_ols(df, ["x"], "y")
    assert (model.intercept, *model.slopes) == pytest.approx((2.2, 0.6))
    assert_rows(
        regression_metrics(predict({"p": model}, df), "y", "p"),
        [(5, 0.0, 0.64, 0.48, 0.48**0.5, 0.6)],
    )


def test_ols_returns_minimum_norm_solution_for_collinear_features(spark):
    df = spark.range(50).selectExpr("id AS x", "3 + 5 * id AS y")
    model = fit_ols(df, ["x", "2 * x", "0.1"], "y")
    assert (model.intercept, *model.slopes) == pytest.approx((3, 1, 2, 0))


def test_ols_is_numerically_stable_with_large_scales_and_offsets(spark):
    df = spark.range(500).selectExpr("id % 7 AS a", "id % 11 AS b", "a + b AS y")
    assert fit_ols(df, ["1e9 * a", "1e9 + b"], "y").slopes == pytest.approx(
        [1e-9, 1], rel=1e-6, abs=0
    )


def test_ols_with_fewer_rows_than_terms(rows_of):
    x, y = sample(12)
    model = Design(rows_of(x, y), FEATURES, "y", degree=2).ols(2)
    assert model.slopes == pytest.approx(least_squares(monomials(x, 2), y)[1], abs=1e-8)


def test_ridge_and_lasso_match_reference_implementations(rows_of):
    x, y = sample(80)
    assert fit_ridge(rows_of(x, y), FEATURES, "y", 10).slopes == pytest.approx(
        least_squares(x, y, 10)[1]
    )
    assert fit_lasso(rows_of(x, y), FEATURES, "y", 0.2).slopes == pytest.approx(
        lasso(x, y, 0.2)[1]
    )


def test_lasso_matches_mllib(rows_of):
    df = rows_of(*sample(80))
    estimator = LinearRegression(
        labelCol="y", regParam=0.2, elasticNetParam=1, standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    )
    assert fit_lasso(df, FEATURES, "y", 0.2).slopes == pytest.approx(
        mllib_model.coefficients.toArray(), abs=1e-5
    )


def test_leave_one_out_matches_refitting_without_each_row(rows_of):
    x, y = sample(25)
    for row in tuning.ridge_loo_select(Design(rows_of(x, y), FEATURES, "y")).collect():
        refits = [
            least_squares(np.delete(x, i, 0), np.delete(y, i), row.alpha)
            for i in range(len(y))
        ]
        assert row.loo_mse == pytest.approx(
            np.mean(
                [
                    compute_residuals(fit, x[i], y[i]) ** 2
                    for i, fit in enumerate(refits)
                ]
            )
        )


def test_all_alphas_tie_for_constant_label(spark):
    design = Design(
        spark.range(40).selectExpr("id AS x", "7 AS y", "id % 5 AS fold"),
        ["x"],
        "y",
        folds=5,
    )
    assert_rows(
        tuning.ridge_loo_select(design).filter("chosen"), [(1, 0.0001, 0.0, None, True)]
    )
    assert_rows(
        tuning.lasso_cv_select(design).filter("chosen"), [(50, 1000.0, 0.0, True)]
    )
    assert tuning.ridge_kfold_scores(design).dropna().isEmpty()


def test_empty_fold_yields_null_scores_for_ridge_but_not_lasso(spark):
    design = Design(
        spark.range(40).selectExpr("id AS x", "id * id AS y", "id % 4 AS fold"),
        ["x"],
        "y",
        folds=5,
    )
    assert tuning.ridge_kfold_scores(design).dropna().isEmpty()
    assert tuning.lasso_cv_select(design).dropna().count() == 50


def test_fit_raises_without_complete_rows(frame):
    with pytest.raises(ValueError, match="no complete rows"):
        fit_ols(frame("x int, y int", [(1, None)]), ["x"], "y")


def test_polynomial_terms(frame):
    assert [count_terms(24, degree) for degree in (2, 3, 4, 5)] == [
        324,
        2924,
        20474,
        118754,
    ]
    assert term_names(["a", "b"], 2) == ["a", "b", "a * a", "a * b", "b * b"]
    expanded_df = add_polynomial_features(
        frame("a int, b int", [(2, 3), (2, None)]), ["a", "b"], 3
    )
    terms = [
        [2, 3, 4, 6, 9, 8, 12, 18, 27],
        [2, None, 4, None, None, 8, None, None, None],
    ]
    assert_rows(expanded_df, [(2, 3, 9, terms[0]), (2, None, 9, terms[1])])


@pytest.mark.parametrize("degree", [2, 5])
def test_iterative_solver_matches_exact_fit_on_held_out_rows(rows_of, degree):
    (x, y), (x_test, _) = sample(3000), sample(200, seed=1)
    model = (
        Design(rows_of(x, y), FEATURES, "y")
        .widened(degree)
        .fit(degree, tolerance=1e-10)
    )
    intercept, slopes, rank = least_squares(monomials(x, degree), y)

    assert model.gradient <= 1e-10
    assert model.basis.size == rank + 1
    assert model.predict_block(x_test.T) == pytest.approx(
        intercept + monomials(x_test, degree) @ slopes, abs=1e-7
    )


@pytest.mark.parametrize("preconditioner_rows", [100, 24])
def test_iterative_solver_finds_minimum_norm_solution_when_underdetermined(
    rows_of, preconditioner_rows
):
    (x, y), (x_test, _) = sample(30), sample(50, seed=1)
    x[1] = x[0]
    df = rows_of(x, y)
    design = WideDesign(
        df, FEATURES, "y", Design(df, FEATURES, "y").moments(), 5, preconditioner_rows
    )
    intercept, slopes, _ = least_squares(monomials(x, 5), y)

    predicted = design.fit(5, tolerance=1e-9).predict_block(x_test.T)

    assert predicted == pytest.approx(
        intercept + monomials(x_test, 5) @ slopes, rel=1e-3, abs=1e-3
    )


@pytest.mark.parametrize("n_rows, degree", [(40, 4), (700, 3)])
def test_unseen_level_combinations_use_minimum_norm_solution_at_any_row_count(
    rows_of, n_rows, degree
):
    (x, y), (x_test, _) = sample(n_rows), sample(200, seed=1)
    x[x[:, 2] == 2, 3] = 0
    intercept, slopes, _ = least_squares(monomials(x, degree), y)

    model = (
        Design(rows_of(x, y), FEATURES, "y").widened(degree).fit(degree, tolerance=1e-8)
    )

    assert model.predict_block(x_test.T) == pytest.approx(
        intercept + monomials(x_test, degree) @ slopes, abs=1e-4
    )


def test_damping_penalizes_variance_over_all_feature_combinations(rows_of):
    (x, y), (x_test, _) = sample(40), sample(200, seed=1)
    marginals = [
        np.unique(group, axis=0, return_counts=True)
        for group in np.hsplit(x, [1, 2, 3])
    ]
    combinations = np.array(
        [
            np.concatenate(row)
            for row in itertools.product(*(values for values, _ in marginals))
        ]
    )
    counts = np.prod(
        list(itertools.product(*(counts for _, counts in marginals))), axis=1
    )
    covariance = np.cov(monomials(combinations, 3).T, fweights=counts, ddof=0)
    means = monomials(x, 3).mean(axis=0)
    terms = monomials(x, 3) - means
    slopes = np.linalg.lstsq(
        terms.T @ terms + 0.05 * len(y) * covariance, terms.T @ y, rcond=1e-12
    )[0]

    model = Design(rows_of(x, y), FEATURES, "y").widened(3).damped_fit(3, damping=0.05)

    expected = y.mean() + (monomials(x_test, 3) - means) @ slopes
    assert model.predict_block(x_test.T) == pytest.approx(expected, abs=1e-3)


def test_design_is_nearly_square_only_above_factorization_row_limit(rows_of):
    df = rows_of(*sample(100))
    moments = Design(df, FEATURES, "y").moments()
    over_limit, within_limit = (
        WideDesign(df, FEATURES, "y", moments, 9, max_rows) for max_rows in (99, 100)
    )
    assert [
        degree for degree in range(2, 10) if over_limit.is_nearly_square(degree)
    ] == [4, 5, 6]
    assert not within_limit.is_nearly_square(5)


@pytest.mark.parametrize("moment_terms", [2_048, 100])
def test_moment_and_iterative_solvers_agree_with_many_rare_levels(
    frame, monkeypatch, moment_terms
):
    monkeypatch.setattr(models, "MOMENT_TERMS", moment_terms)
    x, y = sample(400)
    x = np.hstack([x, np.eye(400, 95, k=2)])
    df = frame("x array<double>, y double", zip(x.tolist(), y.tolist()))
    intercept, slopes, _ = least_squares(monomials(x, 2), y)

    model = Design(df, [f"x[{i}]" for i in range(100)], "y", degree=2).ols(2)

    assert (model.intercept, *model.slopes) == pytest.approx(
        (intercept, *slopes), abs=1e-5
    )


def test_term_order_matches_reference_monomials():
    x, _ = sample(3)
    assert Terms.all(5, 3).of(x.T).T == pytest.approx(monomials(x, 3))


def test_lasso_converges_with_nearly_collinear_features(rows_of):
    x, y = sample(200)
    x[:, 1] = x[:, 0] + 1e-4 * x[:, 1]
    y += 1e4 * (x[:, 1] - x[:, 0])
    model = fit_lasso(rows_of(x, y), FEATURES, "y", 1e-8)
    negative_gradient = (
        x.T
        @ compute_residuals((model.intercept, np.array(model.slopes)), x, y)
        / len(y)
    )
    assert negative_gradient == pytest.approx(1e-8 * np.sign(model.slopes), abs=1e-9)


def test_reduce_limits_fan_in_per_task(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 4)

    def merge(acc, other):
        context = TaskContext.get()
        task_id = context and context.taskAttemptId()
        fan_in = acc["merged"] + 1 if acc.get("process", "none") == task_id else 2
        max_fan_in = max(acc["most"], other["most"], fan_in)
        return {
            "rows": acc["rows"] + other["rows"],
            "process": task_id,
            "merged": fan_in,
            "most": max_fan_in,
        }

    row_blocks = blocks.Blocks.of(spark.range(50, numPartitions=50), ["id"])
    total = row_blocks.reduce(
        lambda block: {"rows": block.shape[1], "most": 1}, merge, size=4
    )
    assert (total["rows"], total["most"]) == (50, 4)


@pytest.mark.parametrize("degree, typo", [(2, 1e7), (5, 100)])
def test_polynomial_fit_is_numerically_stable_with_extreme_outlier(
    rows_of, degree, typo
):
    x, y = sample(2000)
    x[0, 0] = typo
    x[:, 0] = (x[:, 0] - x[:, 0].mean()) / x[:, 0].std()
    terms = monomials(x, degree)
    terms /= np.maximum(terms.std(axis=0), 1e-300)
    df = rows_of(x, y).selectExpr("*", "pmod(hash(b), 3) AS fold")

    design = Design(df, FEATURES, "y", degree, folds=3)
    model = design.ols(degree)

    expected = compute_residuals(least_squares(terms, y), terms, y)
    assert y - model.predict_block(x.T) == pytest.approx(expected, abs=1e-5)
    assert design.total.mse(model.intercept, model.slopes) == pytest.approx(
        np.mean(expected**2), rel=1e-7
    )
