"""Build the student feature table, or run each preprocessing step individually."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import encoding, outliers, splitting
from tallyworks.operators.checks import require_no_nulls
from tallyworks.operators.preparation import (
    FitOn,
    FittedPreprocessor,
    filter_usable_rows,
)
from tallyworks.operators.profiling import null_counts
from tallyworks.operators.regression import terms
from tallyworks.operators.scaling import StandardScaler
from tallyworks.operators.sizing import spread
from tallyworks.operators.sparse_encoding import SparseOneHot
from tallyworks.plans.students.inputs import (
    MODE_IMPUTED_COLUMNS,
    ROLES,
    read_prepared,
    read_students,
    save_preparation,
)
from tallyworks.sources.encoders import save_encoder
from tallyworks.sources.store import publish

log = logging.getLogger(__name__)

# The ordinal columns' levels from lowest to highest.
ORDINAL_LEVELS = {
    "parental_education_level": ("Secondary", "Bachelor", "Master"),
    "motivation_level": ("Low", "Medium", "High"),
    "teacher_quality": ("Low", "Medium", "High"),
}


def student_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute, cap, encode, split and scale rows with no numeric nulls; write the features and fitted preprocessor."""
    return _write_features(spark, source, output, "all")


def student_features_train_only(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the feature table, fitting on the training set only to avoid leakage. The exam score is not capped."""
    return _write_features(spark, source, output, "train")


def impute_modes(spark: SparkSession, source: str) -> DataFrame:
    """Impute nulls in ``MODE_IMPUTED_COLUMNS`` with each column's mode and log the remaining null counts."""
    imputed_df = encoding.impute_mode(
        read_students(spark, source).select(ROLES.key, *MODE_IMPUTED_COLUMNS),
        MODE_IMPUTED_COLUMNS,
    )
    remaining_nulls = dict(
        null_counts(imputed_df.select(*MODE_IMPUTED_COLUMNS)).collect()
    )
    log.log(
        logging.WARNING if any(remaining_nulls.values()) else logging.INFO,
        "Missing after filling: %s",
        remaining_nulls,
    )
    return imputed_df


def cap_outliers(
    spark: SparkSession, source: str, columns: Sequence[str] = ROLES.capped
) -> DataFrame:
    """Cap values at their column's IQR fences. Missing columns are skipped with a warning."""
    capped_df = outliers.cap_outliers(
        read_students(spark, source, allow_missing=True), columns
    )
    return capped_df.select(
        ROLES.key,
        *(column for column in columns if column in capped_df.columns),
        "n_capped",
    )


def capping_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the values outside the IQR fences before and after capping."""
    return outliers.cap_report(read_students(spark, source), ROLES.capped)


def label_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label-encode the ordinal columns in alphabetical order and save the mapping for reuse on other data."""
    students = read_students(spark, source).select(ROLES.key, *ROLES.ordinal)
    with publish(spark, output) as release:
        codes = release.write(
            "label_codes", encoding.label_codes(students, ROLES.ordinal)
        )
    return encoding.label_encode(students, ROLES.ordinal, ROLES.key, codes)


def ordinal_encode(spark: SparkSession, source: str) -> DataFrame:
    """Encode the ordinal columns in the order defined by ``ORDINAL_LEVELS``."""
    return encoding.ordinal_encode(
        read_students(spark, source).select(ROLES.key, *ROLES.ordinal), ORDINAL_LEVELS
    )


def one_hot_encode(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] = ROLES.nominal,
) -> DataFrame:
    """One-hot encode the nominal columns and save the encoder; return the 0/1 indicators and active feature names."""
    students = read_students(spark, source, allow_missing=True)
    with publish(spark, output) as release:
        encoder = save_encoder(release, SparseOneHot.fit(students, columns))
    encoded_df = encoder.transform(students, [ROLES.key])
    return encoded_df.select(
        ROLES.key, encoder.indicators().alias("indicators"), "active_names"
    )


def exact_split_and_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign an exact 70/15/15 train/validation/test split and five evenly sized training folds."""
    return splitting.assign_exact_split_and_folds(
        read_students(spark, source).select(ROLES.key), ROLES.key
    )


def standard_scale(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardise the numeric features using training set means and standard deviations, and save the scaler."""
    students = splitting.split_dataset(read_students(spark, source), ROLES.key)
    scaler = StandardScaler.fit(students.filter(splitting.IS_TRAIN), ROLES.numeric)
    with publish(spark, output) as release:
        release.state["scaler"] = asdict(scaler)
    return scaler.transform(students).select(ROLES.key, "split", *ROLES.numeric)


def polynomial_features(spark: SparkSession, source: str, degree: int = 2) -> DataFrame:
    """Return each student's preprocessed features, followed by their polynomial terms up to ``degree``."""
    preprocessor, features_df = read_prepared(spark, source)
    expanded_df = terms.add_polynomial_features(
        spread(features_df), preprocessor.features, degree
    )
    return expanded_df.select(ROLES.key, "split", "n_terms", "terms")


def _write_features(
    spark: SparkSession, source: str, output: str | None, fit_on: FitOn
) -> DataFrame:
    usable_df = filter_usable_rows(read_students(spark, source), ROLES)
    preprocessor = FittedPreprocessor.fit(usable_df, ROLES, fit_on)
    require_no_nulls(
        preprocessor.imputer.transform(usable_df).select(*ROLES.categorical),
        "the filled answers",
    )
    with publish(spark, output) as release:
        save_preparation(release, preprocessor)
        return release.write(
            "student_features",
            preprocessor.feature_table(usable_df),
            partition_by=["split"],
        )
