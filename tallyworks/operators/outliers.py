"""Outlier detection and capping using Tukey's fences.

An outlier is strictly more than ``k`` interquartile ranges (IQR) below Q1 or above Q3.
Nulls are never outliers and are preserved when capping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_as_null, percent
from tallyworks.operators.columns import select_existing
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.operators.quantiles import (
    APPROX_ACCURACY,
    QUARTILES,
    quantiles,
    quantiles_from_counts,
    value_counts,
)
from tallyworks.operators.sizing import freeze, create_local_df
from tallyworks.workspace import materialize

TUKEY_K = 1.5

Quartiles = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class OutlierCapper:
    """Caps each column at its lower and upper fences. Both fences are None if the column had no non-null values."""

    fences: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        k: float = TUKEY_K,
        approx: bool = False,
    ) -> OutlierCapper:
        """Compute the fences for each column. Columns missing from ``df`` are skipped with a warning."""
        columns = select_existing(df, columns).columns
        return cls.from_quartiles(quantiles(df, columns, QUARTILES, approx), columns, k)

    @classmethod
    def from_quartiles(
        cls, quartiles: Quartiles, columns: Sequence[str], k: float
    ) -> OutlierCapper:
        return cls(
            {
                c: _compute_fences(quartiles[c], k) if c in quartiles else [None, None]
                for c in columns
            }
        )

    def is_outlier(self, column: str, value: Column) -> Column:
        lower, upper = self.fences[column]
        return F.coalesce((value < lower) | (value > upper), F.lit(False))

    def clamp(self, column: str, value: Column) -> Column:
        lower, upper = self.fences[column]
        return (
            F.when(value < lower, lower)
            .when(value > upper, upper)
            .otherwise(value.cast("double"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: self.clamp(column, nan_as_null(df, column))
                for column in self.fences
            }
        )


def iqr_bounds(df: DataFrame, columns: Sequence[str], k: float = TUKEY_K) -> DataFrame:
    """Return the quartiles, IQR and fences of each column that has non-null values."""
    return _build_bounds_df(df.sparkSession, quantiles(df, columns, QUARTILES), k)


def find_outlier_rows(df: DataFrame, column: str, k: float = TUKEY_K) -> DataFrame:
    """Return the rows whose value in ``column`` is an outlier."""
    return df.filter(
        OutlierCapper.fit(df, [column], k).is_outlier(column, nan_as_null(df, column))
    )


def outlier_report(
    df: DataFrame, columns: Sequence[str], key: str, k: float = TUKEY_K
) -> DataFrame:
    """Return each outlier with its row key and its column's fences and outlier count.

    Outliers are numbered within each column in descending order of value.
    """
    value_map = F.map_from_arrays(
        F.lit(list(columns)), F.array(*(nan_as_null(df, c) for c in columns))
    )
    fences_df = iqr_bounds(df, columns, k).select(
        "column_name", "lower_fence", "upper_fence"
    )
    outliers_df = (
        df.select(key, F.explode(value_map).alias("column_name", "outlier_value"))
        .join(F.broadcast(fences_df), "column_name")
        .filter("outlier_value < lower_fence OR outlier_value > upper_fence")
    )
    ranked_df = add_row_numbers(
        outliers_df, [F.desc("outlier_value"), key], by=["column_name"], name="value_no"
    )
    return ranked_df.withColumnRenamed("n_rows", "n_outliers").select(
        "column_name",
        key,
        "outlier_value",
        "value_no",
        "lower_fence",
        "upper_fence",
        "n_outliers",
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], k: float = TUKEY_K
) -> DataFrame:
    """Cap outliers at the nearest fence, keeping every row. ``n_capped`` counts the capped values in each row."""
    capper = OutlierCapper.fit(df, columns, k)
    outlier_flags = (
        capper.is_outlier(column, nan_as_null(df, column)).cast("int")
        for column in capper.fences
    )
    return capper.transform(df.withColumn("n_capped", sum(outlier_flags, F.lit(0))))


def cap_report(df: DataFrame, columns: Sequence[str], k: float = TUKEY_K) -> DataFrame:
    """Return each column's outlier count and percentage of all rows before and after capping, using the same fences."""
    capper = OutlierCapper.fit(df, columns, k)

    def build_column_report(column: str) -> Column:
        value = nan_as_null(df, column)
        fields = [F.lit(column).alias("column_name")]
        for side, fence in zip(("lower", "upper"), capper.fences[column]):
            fields.append(F.lit(fence).cast("double").alias(f"{side}_fence"))
        for stage, stage_value in (
            ("before", value),
            ("after", capper.clamp(column, value)),
        ):
            outlier_count = F.count_if(capper.is_outlier(column, stage_value))
            fields += [
                outlier_count.alias(f"n_{stage}"),
                percent(outlier_count, F.count("*")).alias(f"pct_{stage}"),
            ]
        return F.struct(*fields)

    return df.agg(
        F.array(*map(build_column_report, capper.fences)).alias("reports")
    ).select(F.inline("reports"))


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    cap_columns: Sequence[str] = (),
    k: float = TUKEY_K,
) -> DataFrame:
    """Return box plot statistics for each column, with ``stage`` set to ``raw``.

    Whiskers end at the most extreme values within the fences. If ``cap_columns`` is given, a ``capped`` stage
    repeats all statistics after capping those columns. Both stages are derived from the same value counts, so
    the input is scanned once.
    """
    counts_df = freeze(value_counts(df, columns))
    quartiles = quantiles_from_counts(counts_df, QUARTILES)
    stats_df = _compute_box_stats(counts_df, quartiles, "raw", k)
    if not cap_columns:
        return stats_df
    capper = OutlierCapper.from_quartiles(quartiles, cap_columns, k)
    capped_values = (
        F.when(F.col("column_name") == c, capper.clamp(c, F.col("value")))
        for c in cap_columns
    )
    counts_df = counts_df.withColumn("value", F.coalesce(*capped_values, "value"))
    counts_df = freeze(
        counts_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    )
    return stats_df.unionByName(
        _compute_box_stats(
            counts_df, quantiles_from_counts(counts_df, QUARTILES), "capped", k
        )
    )


def approx_fences_by_group(
    df: DataFrame, by: str, value_column: str, key: str, k: float = TUKEY_K
) -> DataFrame:
    """Return approximate quartiles, their fences and the exact outlier count per group, including the null group.

    Quartiles are merged from per-task sketches, so even a large group is never sorted or collected in one task.
    """
    values_df = materialize(
        df.select(
            F.struct(by).alias("_group"), key, F.col(value_column).alias("_value")
        )
    )
    quartiles = F.percentile_approx("_value", list(QUARTILES), APPROX_ACCURACY)
    quartile_names = ("q1", "median", "q3")
    fence_offset = F.lit(Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    fences_df = freeze(
        values_df.groupBy("_group")
        .agg(
            F.count("*").alias("n_rows"),
            *(quartiles[i].alias(name) for i, name in enumerate(quartile_names)),
        )
        .withColumns(
            {
                "lower_fence": F.col("q1") - fence_offset,
                "upper_fence": F.col("q3") + fence_offset,
            }
        )
    )
    return (
        lookup_join(values_df, fences_df, "_group", [key], "inner")
        .groupBy(F.col("_group")[by].alias(by), *fences_df.drop("_group").columns)
        .agg(
            F.expr(
                "count_if(_value < lower_fence OR _value > upper_fence) AS n_outliers"
            )
        )
    )


def _compute_fences(quartiles: Sequence[float], k: float) -> list[float]:
    q1, _, q3 = map(float, quartiles)
    return [q1 - k * (q3 - q1), q3 + k * (q3 - q1)]


def _build_bounds_df(spark: SparkSession, quartiles: Quartiles, k: float) -> DataFrame:
    return create_local_df(
        spark,
        [
            (column, *q, q[2] - q[0], *_compute_fences(q, k))
            for column, q in quartiles.items()
        ],
        "column_name string, q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double",
    )


def _compute_box_stats(
    counts_df: DataFrame, quartiles: Quartiles, stage: str, k: float
) -> DataFrame:
    bounds_df = _build_bounds_df(counts_df.sparkSession, quartiles, k)
    return (
        counts_df.join(F.broadcast(bounds_df), "column_name")
        .withColumn(
            "inside",
            F.expr(
                "IF(value >= lower_fence AND value <= upper_fence, double(value), NULL)"
            ),
        )
        .groupBy(F.lit(stage).alias("stage"), *bounds_df.columns)
        .agg(
            F.min("inside").alias("whisker_low"),
            F.max("inside").alias("whisker_high"),
            F.expr("sum(IF(inside IS NULL, n, 0)) AS n_outliers"),
        )
    )
