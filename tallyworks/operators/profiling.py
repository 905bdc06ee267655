"""Data profiling operators. Each operator processes all of its columns in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import (
    distinct_sketch,
    nan_as_null,
    null_as_zero,
    rounded_percent,
)
from tallyworks.operators.columns import select_numeric
from tallyworks.operators.quantiles import (
    QUARTILES,
    quantiles_from_counts,
    value_counts,
)
from tallyworks.operators.sizing import freeze, create_local_df
from tallyworks.session import run_concurrently

_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def column_info(df: DataFrame, approx_distinct: bool = False) -> DataFrame:
    """Return each column's position, type, row, non-null and null counts, and optional approximate distinct count."""

    def build_aggs(column: str) -> list[Column]:
        value = nan_as_null(df, column)
        estimate = (
            [F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct")]
            if approx_distinct
            else []
        )
        return [F.count(value).alias("n_filled"), *estimate]

    return _aggregate_per_column(df, build_aggs).withColumn(
        "n_null", F.expr("n_rows - n_filled")
    )


def null_counts(df: DataFrame) -> DataFrame:
    return column_info(df).select("column_name", "n_null")


def null_percent(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, with the null percentage as a number and as a label such as ``1.7 %``."""
    return (
        column_info(df)
        .filter("n_null > 0")
        .withColumn("missing_pct", rounded_percent(F.col("n_null"), F.col("n_rows")))
        .selectExpr(
            "column_name",
            "n_null AS n_missing",
            "missing_pct",
            "concat(regexp_replace(string(missing_pct), '0$', ''), ' %') AS pct_label",
        )
    )


def count_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count duplicate rows on ``columns`` (all by default), excluding first occurrences. Nulls compare as equal."""
    columns = columns or df.columns
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS n_rows",
            f"{len(columns)} AS n_columns",
            "count(*) AS n_distinct",
        )
        .withColumn("n_duplicates", F.expr("n_rows - n_distinct"))
    )


def column_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode as ``mode_value``, taking the smallest on ties. Columns must have compatible types."""
    return _summarise_counts(value_counts(df, columns)).select(
        "column_name", "mode_value"
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str], approx: bool = False
) -> DataFrame:
    """Count the distinct non-null values in each column."""
    df = df.select(*columns)
    if approx:
        return column_info(df, approx_distinct=True).selectExpr(
            "column_name", "approx_distinct AS n_distinct"
        )
    exact_df = _aggregate_per_column(
        df,
        lambda column: [F.count_distinct(nan_as_null(df, column)).alias("n_distinct")],
    )
    return exact_df.select("column_name", "n_distinct")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns.

    Columns with no non-null values are omitted.
    """
    return _describe_counts(freeze(value_counts(df, columns)))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, counts and mode, plus :func:`describe` statistics if it is numeric.

    Each column is scanned once, and all statistics are derived from its value counts.
    """
    numeric_columns = select_numeric(df).columns
    column_metadata = [
        (name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    stats_schema = ", ".join(f"{statistic} double" for statistic in _STATISTICS)
    partial_dfs = [
        create_local_df(
            df.sparkSession,
            column_metadata,
            "column_name string, column_no int, data_type string",
        ),
        create_local_df(df.sparkSession, [], stats_schema),
    ]
    for same_type_columns in group_columns_by_type(df, df.columns):
        counts_df = value_counts(df, same_type_columns, keep_nulls=True)
        if same_type_columns[0] in numeric_columns:
            counts_df = freeze(counts_df)
            partial_dfs.append(_describe_counts(counts_df.filter("value IS NOT NULL")))
        partial_dfs.append(
            _summarise_counts(counts_df).withColumn(
                "mode_value", F.expr("string(mode_value)")
            )
        )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_dfs)
        .groupBy("column_name")
        .agg(
            *(F.max(name).alias(name) for name in ("column_no", "data_type")),
            *(
                null_as_zero(F.max(name)).alias(name)
                for name in ("n_rows", "n_filled", "n_null", "n_distinct")
            ),
            *(F.max(name).alias(name) for name in ("mode_value", *_STATISTICS)),
        )
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows ordered by a unique column, with their zero-based position as ``row_no``.

    Only the sort column is scanned in full. Its first and last keys are pushed down as a filter when reading the rest.
    """
    keys_df = df.select(order_by)
    row_count, head, tail = run_concurrently(
        df.sparkSession,
        keys_df.count,
        lambda: keys_df.orderBy(F.asc(order_by)).take(n),
        lambda: keys_df.orderBy(F.desc(order_by)).take(n),
    )
    positions = {key: i for i, (key,) in enumerate(head)} | {
        key: row_count - 1 - i for i, (key,) in enumerate(tail)
    }
    positions_df = create_local_df(
        df.sparkSession, positions.items(), f"{keys_df.schema.toDDL()}, row_no bigint"
    )
    return F.broadcast(positions_df).join(
        df.filter(F.col(order_by).isin(list(positions))), order_by
    )


def group_columns_by_type(df: DataFrame, columns: Sequence[str]) -> list[list[str]]:
    """Group columns by data type so that each group can share the ``value`` column of :func:`value_counts`."""
    dtypes = dict(df.dtypes)
    columns_by_type: dict[str, list[str]] = {}
    for column in columns:
        columns_by_type.setdefault(dtypes[column], []).append(column)
    return list(columns_by_type.values())


def _aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    column_stats = F.array(*(F.struct(*build_aggs(column)) for column in df.columns))
    names, dtypes = (F.lit(list(values)) for values in zip(*df.dtypes))
    return (
        df.agg(F.count("*").alias("n_rows"), column_stats.alias("facts"))
        .select("n_rows", F.posexplode("facts").alias("position", "facts"))
        .select(
            F.get(names, "position").alias("column_name"),
            (F.col("position") + 1).alias("column_no"),
            F.get(dtypes, "position").alias("data_type"),
            "n_rows",
            "facts.*",
        )
    )


def _summarise_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, 0, n)) AS n_filled"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
        F.expr("count(value) AS n_distinct"),
        F.expr(
            "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS mode_value"
        ),
    )


def _describe_counts(counts_df: DataFrame) -> DataFrame:
    """Compute summary statistics from value counts.

    To avoid catastrophic cancellation, values are centred on the median, which is always within one standard
    deviation of the mean.
    """
    quartiles_df = create_local_df(
        counts_df.sparkSession,
        [
            (column, *values)
            for column, values in quantiles_from_counts(counts_df, QUARTILES).items()
        ],
        "column_name string, q1 double, median double, q3 double",
    )
    return (
        counts_df.join(F.broadcast(quartiles_df), "column_name")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.expr("sum(n) AS n_filled"),
            F.expr("sum(n * (value - median)) AS total"),
            F.expr("sum(n * pow(value - median, 2)) AS squares"),
            F.expr("double(min(value)) AS min_value"),
            F.expr("double(max(value)) AS max_value"),
        )
        .withColumn("mean", F.expr("median + total / n_filled"))
        .withColumn(
            "std",
            F.expr(
                "sqrt(try_divide(squares - total * total / n_filled, n_filled - 1))"
            ),
        )
        .select("column_name", "n_filled", *_STATISTICS)
    )
