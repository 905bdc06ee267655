"""Exploratory data analysis of the student survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import correlation, histograms, outliers, profiling
from tallyworks.operators.encoding import impute_mode
from tallyworks.operators.quantiles import value_counts
from tallyworks.plans.students.inputs import (
    MODE_IMPUTED_COLUMNS,
    ROLES,
    read_prepared,
    read_students,
)
from tallyworks.sources.store import publish


def student_profile_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each survey column's type, counts and mode, plus summary statistics for numeric columns."""
    report = profiling.profile(read_students(spark, source).drop(ROLES.key))
    with publish(spark, output) as release:
        return release.write("student_profile", report)


def table_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last five students by ID, with their row numbers."""
    return profiling.preview(read_students(spark, source), ROLES.key)


def duplicate_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the table's shape and duplicate row count, ignoring the student ID."""
    return profiling.count_duplicates(read_students(spark, source).drop(ROLES.key))


def missing_value_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the null count and percentage for each column with missing values."""
    return profiling.null_percent(read_students(spark, source))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count students per level of each categorical column after imputing ``MODE_IMPUTED_COLUMNS``."""
    counts = value_counts(
        impute_mode(read_students(spark, source), MODE_IMPUTED_COLUMNS),
        ROLES.categorical,
    )
    return counts.toDF("column_name", "level_name", "n_students")


def numeric_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of each numeric column, with fewer bins for low-cardinality columns."""
    return histograms.histogram(read_students(spark, source), ROLES.numbers)


def density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Return a kernel density estimate to overlay on each histogram."""
    return histograms.kde(read_students(spark, source), ROLES.numbers)


def box_plot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return box plot statistics for each numeric column, before and after outlier capping."""
    return outliers.box_stats(read_students(spark, source), ROLES.numbers, ROLES.capped)


def outlier_values(spark: SparkSession, source: str) -> DataFrame:
    """Return outliers in hours studied, tutoring sessions and exam score with student IDs, ranked largest first."""
    return outliers.outlier_report(
        read_students(spark, source), ROLES.capped, ROLES.key
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return pairwise correlations and heatmap cells for the numeric columns after outlier capping."""
    return correlation.corr_matrix(
        outliers.cap_outliers(read_students(spark, source), ROLES.capped), ROLES.numbers
    )


def target_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Rank the preprocessed features, and the exam score itself, by correlation with the exam score."""
    preprocessor, features_df = read_prepared(spark, source)
    features_by_name = dict(zip(preprocessor.feature_names, preprocessor.features))
    return correlation.target_correlation(
        features_df, features_by_name | {ROLES.target: "label"}, "label"
    )
