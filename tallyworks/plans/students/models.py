"""Training, tuning, comparison and batch scoring for the exam score models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ml_stages import FeaturePreparer
from tallyworks.operators.preparation import (
    FittedPreprocessor,
    prepare_features,
    filter_usable_rows,
)
from tallyworks.operators.regression import evaluation, tuning
from tallyworks.operators.regression.diagnostics import vif
from tallyworks.operators.regression.models import Design, LinearModel, predict
from tallyworks.operators.regression.wide import GRADIENT_TOLERANCE
from tallyworks.operators.sizing import create_local_df
from tallyworks.operators.splitting import IS_TRAIN, assign_folds
from tallyworks.plans.students.inputs import (
    ROLES,
    load_preparation,
    read_prepared,
    read_students,
    save_preparation,
)
from tallyworks.plans.students.intake import read_records
from tallyworks.sources.store import Release, latest_release, publish

# Model name -> polynomial degree for the two models used in testing, diagnostics and scoring.
MAIN_MODELS = {"linear": 1, "polynomial": 2}


@dataclass(frozen=True)
class Predictor:
    """Trained models bundled with the fitted preprocessor used to train them."""

    preparation: FittedPreprocessor
    models: Mapping[str, LinearModel]

    @classmethod
    def train(
        cls, preprocessor: FittedPreprocessor, features_df: DataFrame
    ) -> Predictor:
        """Fit the main models on the training split in a single pass."""
        design = Design(
            features_df.filter(IS_TRAIN),
            preprocessor.features,
            "label",
            max(MAIN_MODELS.values()),
        )
        return cls(
            preprocessor,
            {name: design.ols(degree) for name, degree in MAIN_MODELS.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Predictor:
        release = latest_release(spark, location)
        if "models" not in release.state:
            raise LookupError(f"No models have been published at {location}")
        models = {
            name: LinearModel(**params)
            for name, params in release.state["models"].items()
        }
        return cls(load_preparation(release), models)

    @classmethod
    def main_models(cls, usable_df: DataFrame, location: str | None) -> Predictor:
        """Load the main models from the study at ``location``, or train them on ``usable_df`` if none is given."""
        if location is None:
            preprocessor = FittedPreprocessor.fit(usable_df, ROLES)
            return cls.train(preprocessor, preprocessor.feature_table(usable_df))
        saved_predictor = cls.load(usable_df.sparkSession, location)
        return cls(
            saved_predictor.preparation,
            {name: saved_predictor.models[name] for name in MAIN_MODELS},
        )

    def save(self, release: Release) -> None:
        save_preparation(release, self.preparation)
        release.state["models"] = {
            name: asdict(model) for name, model in self.models.items()
        }

    def score(self, records_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
        """Apply :meth:`prepare` and add a ``<name>_score`` prediction column for each named model."""
        return predict(
            {f"{name}_score": self.models[name] for name in model_names},
            self.prepare(records_df),
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Preprocess parsed CSV records and update their ``status``.

        Status ``ok`` becomes ``scored``, or ``missing_number`` or ``unknown_level`` if the record cannot be scored.
        """
        roles = self.preparation.roles
        status_expr = f"""
            CASE WHEN status <> 'ok' THEN status
                 WHEN {" + ".join(roles.numeric)} IS NULL THEN 'missing_number'
                 WHEN {" + ".join(roles.ordinal)} IS NULL THEN 'unknown_level'
                 ELSE 'scored' END"""
        return self.preparation.transform(records_df).withColumn(
            "status", F.expr(status_expr)
        )


def exam_score_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train linear, ridge, lasso and polynomial models on the same split and publish them with a leaderboard.

    Takes three passes: one for all four fits and lasso cross-validation, one to select the ridge penalty, and one
    to score the holdout rows. Only the main models are evaluated on the test split.
    """
    preprocessor, features_df = prepare_features(read_students(spark, source), ROLES)
    design = _build_cv_design(
        preprocessor, features_df, degree=MAIN_MODELS["polynomial"]
    )
    models = {
        "linear": design.ols(),
        "ridge": design.ridge(tuning.get_chosen_alpha(tuning.ridge_loo_select(design))),
        "lasso": design.lasso_path(
            [tuning.get_chosen_alpha(tuning.lasso_cv_select(design))]
        )[0],
        "polynomial": design.ols(MAIN_MODELS["polynomial"]),
    }
    with publish(spark, output) as release:
        Predictor(preprocessor, models).save(release)
        return release.write(
            "leaderboard",
            evaluation.compare_models(models, features_df, "label", tested=MAIN_MODELS),
        )


def exam_score_batch_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Publish predictions from both main models for every valid uploaded record.

    ``models`` is the output location of a study. If omitted, the models are trained and saved first.
    """
    if models is None:
        with publish(spark, output) as release:
            Predictor.train(*read_prepared(spark, source)).save(release)
        models = output = release.location
    valid_df = read_records(spark, source).filter("status = 'ok'")
    scored_df = Predictor.load(spark, models).score(valid_df, MAIN_MODELS)
    with publish(spark, output) as release:
        return release.write(
            "predictions",
            scored_df.select("line_id", "status", "linear_score", "polynomial_score"),
        )


def exam_score_pipeline(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save preprocessing and linear regression as an MLlib pipeline, then reload it and return its predictions.

    Intended for teams that serve models with MLlib. The model path is stored in the release state under ``pipeline``.
    """
    students_df = read_students(spark, source)
    regression = LinearRegression(
        weightCol="weight", solver="normal", tol=1e-12, maxIter=1_000
    )
    with publish(spark, output) as release:
        release.state["pipeline"] = f"{release.location}/pipeline/{uuid.uuid4().hex}"
        Pipeline(stages=[FeaturePreparer(ROLES), regression]).fit(students_df).save(
            release.state["pipeline"]
        )
    scored_df = PipelineModel.load(release.state["pipeline"]).transform(students_df)
    return scored_df.select(ROLES.key, "split", "label", "prediction")


def exam_factor_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank survey questions by drop-column importance for the main models, measured on the validation split."""
    preprocessor, features_df = read_prepared(spark, source)
    return evaluation.factor_importance(
        features_df, preprocessor.features, "label", preprocessor.factors, MAIN_MODELS
    )


def leakage_free_test_scores(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the main models on uncapped test labels, with preprocessing fitted on the training split only.

    The study caps the label in every split, hiding the largest errors. These metrics reflect expected production error.
    """
    preprocessor, features_df = prepare_features(
        read_students(spark, source), ROLES, fit_on="train"
    )
    return evaluation.evaluate_holdout(
        Predictor.train(preprocessor, features_df).models, features_df, "label"
    )


def linear_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the intercept and feature coefficients of the OLS linear model."""
    preprocessor, features_df = read_prepared(spark, source)
    return _build_coefficients_df(
        spark, preprocessor, [_build_design(preprocessor, features_df).ols()]
    ).select("term", "coefficient")


def ridge_coefficient_path(spark: SparkSession, source: str) -> DataFrame:
    """Return the ridge regularization path: the coefficients at each alpha."""
    preprocessor, features_df = read_prepared(spark, source)
    design = _build_design(preprocessor, features_df)
    return _build_coefficients_df(
        spark, preprocessor, [design.ridge(alpha) for alpha in tuning.RIDGE_ALPHAS]
    )


def lasso_coefficient_path(spark: SparkSession, source: str) -> DataFrame:
    """Return the lasso regularization path, showing which coefficients are nonzero at each alpha."""
    preprocessor, features_df = read_prepared(spark, source)
    return _build_coefficients_df(
        spark,
        preprocessor,
        _build_design(preprocessor, features_df).lasso_path(tuning.LASSO_ALPHAS),
    )


def ridge_leave_one_out(spark: SparkSession, source: str) -> DataFrame:
    """Select the ridge penalty by leave-one-out cross-validation on the training split."""
    return tuning.ridge_loo_select(_build_design(*read_prepared(spark, source)))


def ridge_kfold_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the five-fold R-squared for each ridge penalty, to cross-check the leave-one-out selection."""
    return tuning.ridge_kfold_scores(_build_cv_design(*read_prepared(spark, source)))


def lasso_cross_validation(spark: SparkSession, source: str) -> DataFrame:
    """Select the lasso penalty from 50 candidates by five-fold cross-validation."""
    return tuning.lasso_cv_select(_build_cv_design(*read_prepared(spark, source)))


def polynomial_degree_sweep(
    spark: SparkSession,
    source: str,
    degrees: Sequence[int] = evaluation.DEGREES,
    tolerance: float = GRADIENT_TOLERANCE,
    square_damping: float = evaluation.SQUARE_DAMPING,
) -> DataFrame:
    """Compare polynomials over all features (default degrees 2-5) by term count, training time and validation error.

    A wide design with about as many independent terms as rows is regularized by ``square_damping``, as reported in
    the ``damping`` column. All other degrees use minimum-norm least squares.
    """
    preprocessor, features_df = read_prepared(spark, source)
    return evaluation.degree_sweep(
        features_df, preprocessor.features, "label", degrees, tolerance, square_damping
    )


def numeric_degree_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare the errors of polynomials of degree 2 to 5 using only the six numeric features."""
    _, features_df = read_prepared(spark, source)
    return evaluation.exact_degree_sweep(features_df, ROLES.numeric, "label")


def model_error_by_group(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the main models' test errors per level of each categorical column, to identify high-error subgroups.

    Grouping uses the raw values, so missing values form their own group. ``models`` is the output location of a
    study. If omitted, the models are trained first.
    """
    usable_df = filter_usable_rows(read_students(spark, source), ROLES)
    predictor = Predictor.main_models(usable_df, models)
    answers_map = F.map_from_arrays(
        F.lit(ROLES.categorical), F.array(*ROLES.categorical)
    )
    features_df = predictor.preparation.feature_table(
        usable_df.withColumn("answers", answers_map)
    )
    residuals_df = evaluation.residuals(
        predictor.models,
        features_df.filter("split = 'test'"),
        "label",
        keep=["answers"],
    )
    exploded_df = residuals_df.select(
        "*", F.explode("answers").alias("column_name", "level_name")
    )
    group_cols = ["model", "column_name", "level_name"]
    return evaluation.regression_metrics(
        exploded_df, "actual", "predicted", group_cols
    ).drop("mse")


def variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) on the training split."""
    preprocessor, features_df = read_prepared(spark, source)
    return vif(
        features_df.filter(IS_TRAIN),
        dict(zip(preprocessor.feature_names, preprocessor.features)),
    )


def _build_design(preprocessor: FittedPreprocessor, features_df: DataFrame) -> Design:
    return Design(features_df.filter(IS_TRAIN), preprocessor.features, "label")


def _build_cv_design(
    preprocessor: FittedPreprocessor, features_df: DataFrame, degree: int = 1
) -> Design:
    train_df = assign_folds(features_df.filter(IS_TRAIN), ROLES.key, tuning.NUM_FOLDS)
    return Design(train_df, preprocessor.features, "label", degree, tuning.NUM_FOLDS)


def _build_coefficients_df(
    spark: SparkSession, preprocessor: FittedPreprocessor, models: Sequence[LinearModel]
) -> DataFrame:
    rows = [
        (alpha_no, term, model.alpha, coefficient)
        for alpha_no, model in enumerate(models, 1)
        for term, coefficient in [
            ("intercept", model.intercept),
            *zip(preprocessor.feature_names, model.slopes),
        ]
    ]
    return create_local_df(
        spark, rows, "alpha_no int, term string, alpha double, coefficient double"
    )
