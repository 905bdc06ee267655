"""Survey column roles and the preprocessed feature table shared by all models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.preparation import (
    ColumnRoles,
    FittedPreprocessor,
    prepare_features,
)
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import Release

ROLES = ColumnRoles(
    key="student_id",
    target="exam_score",
    numeric=[
        "hours_studied",
        "attendance",
        "previous_scores",
        "tutoring_sessions",
        "sleep_hours",
        "physical_activity",
    ],
    ordinal=["parental_education_level", "motivation_level", "teacher_quality"],
    nominal=[
        "gender",
        "school_type",
        "distance_from_home",
        "parental_involvement",
        "access_to_resources",
        "extracurricular_activities",
        "internet_access",
        "family_income",
        "peer_influence",
        "learning_disabilities",
    ],
    capped=["hours_studied", "tutoring_sessions", "exam_score"],
)

# Columns that are often null because students skip these questions.
MODE_IMPUTED_COLUMNS = (
    "teacher_quality",
    "parental_education_level",
    "distance_from_home",
)


def read_students(
    spark: SparkSession, source: str, allow_missing: bool = False
) -> DataFrame:
    return read_table(spark, source, "students", allow_missing)


def read_prepared(
    spark: SparkSession, source: str
) -> tuple[FittedPreprocessor, DataFrame]:
    """Return the fitted preprocessor and the feature table, a projection of the scan that is cheap to recompute."""
    return prepare_features(read_students(spark, source), ROLES)


def save_preparation(release: Release, preprocessor: FittedPreprocessor) -> None:
    release.state["preparation"] = preprocessor.to_json()
    if preprocessor.ordinal_codes is not None:
        release.write("ordinal_codes", preprocessor.ordinal_codes)


def load_preparation(release: Release) -> FittedPreprocessor:
    state = release.state["preparation"]
    return FittedPreprocessor.from_json(
        state, None if state["ordinal_levels"] else release.read("ordinal_codes")
    )
