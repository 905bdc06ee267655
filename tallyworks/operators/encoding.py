"""Imputation and encoding of categorical columns. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_as_null
from tallyworks.operators.columns import select_existing, select_numeric
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.operators.profiling import column_mode, group_columns_by_type
from tallyworks.operators.quantiles import value_counts
from tallyworks.operators.sizing import collect_if_small, freeze, create_local_df

_COMPARED_LEVELS = 4
# With this many indicators, every dense row takes 4 MB.
MAX_DENSE_LEVELS = 2**20


def level_counts(
    counts_df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Collect each column's counts, sorted by level. Above ``MAX_DENSE_LEVELS``, raise without collecting the rest."""
    levels_df = counts_df.filter(F.col("column_name").isin(list(columns)))
    rows = levels_df.take(MAX_DENSE_LEVELS + 1)
    if len(rows) > MAX_DENSE_LEVELS:
        widest_col, n_levels = (
            levels_df.groupBy("column_name")
            .count()
            .orderBy(F.desc("count"), "column_name")
            .first()
        )
        raise ValueError(
            f"Too many levels for dense indicators, {n_levels} of them in {widest_col}; use SparseOneHot"
        )
    counts: dict[str, dict[str, int]] = {column: {} for column in columns}
    for column, level, count in sorted(rows):
        counts[column][level] = count
    return counts


@dataclass(frozen=True)
class ModeImputer:
    """Imputes nulls with each column's mode. Columns with no values at fit time have no mode."""

    modes: Mapping[str, Any]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ModeImputer:
        type_groups = group_columns_by_type(df, columns)
        return cls(
            {
                column: mode
                for group in type_groups
                for column, mode in column_mode(df, group).collect()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.coalesce(nan_as_null(df, c), F.lit(mode))
                for c, mode in self.modes.items()
            }
        )


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with their column's most frequent value. ``n_imputed`` counts the imputed values per row."""
    imputer = ModeImputer.fit(df, columns)
    null_flags = (
        nan_as_null(df, column).isNull().cast("int") for column in imputer.modes
    )
    return imputer.transform(df.withColumn("n_imputed", sum(null_flags, F.lit(0))))


def ordinal_encode(
    df: DataFrame, ordered_levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each level with its zero-based index in the given order. Any other value becomes null."""

    def encode_column(column: str, levels: Sequence[str]) -> Column:
        return F.get(
            F.sequence(F.lit(0), F.lit(len(levels))), _level_index(column, levels) - 1
        )

    return df.withColumns(
        {
            column: encode_column(column, levels)
            for column, levels in ordered_levels.items()
        }
    )


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, level, code)``, indexing each column's sorted levels from 0. Supports any cardinality."""
    levels_df = freeze(
        value_counts(df, columns).selectExpr("column_name", "value AS level")
    )
    collected_levels = collect_if_small(levels_df)
    if collected_levels is None:
        numbered_df = add_row_numbers(levels_df, ["level"], by=["column_name"])
        return numbered_df.selectExpr("column_name", "level", "int(row_no - 1) AS code")
    levels_by_column = groupby(
        sorted(collected_levels), key=lambda row: row.column_name
    )
    rows = [
        (*row, code) for _, group in levels_by_column for code, row in enumerate(group)
    ]
    return create_local_df(
        df.sparkSession, rows, "column_name string, level string, code int"
    )


def label_encode(
    df: DataFrame,
    columns: Sequence[str],
    key: str | None,
    codes_df: DataFrame | None = None,
) -> DataFrame:
    """Replace levels with their :func:`label_codes`, fitted on ``df`` unless provided. Unseen levels become null.

    Skewed levels are salted by ``key``, or by all numeric columns if no key is given, to spread them across tasks.
    """
    salt_cols = [key] if key else select_numeric(df).columns
    codes_df = label_codes(df, columns) if codes_df is None else codes_df
    encoded_df = df
    for column in columns:
        lookup_df = codes_df.filter(F.col("column_name") == column).selectExpr(
            f"level AS `{column}`", "code AS _code"
        )
        encoded_df = (
            lookup_join(encoded_df, lookup_df, column, salt_cols, key_source=df)
            .drop(column)
            .withColumnRenamed("_code", column)
        )
    return encoded_df.select(*df.columns)


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes the given ``levels`` of each column. Nulls and all other levels encode as all zeros.

    The output is dense. For more than a few hundred indicators, use :class:`~.sparse_encoding.SparseOneHot`.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = True
    ) -> OneHotEncoder:
        """Learn each column's sorted levels. Missing columns are skipped with a warning."""
        columns = select_existing(df, columns).columns
        counts = level_counts(value_counts(df, columns), columns) if columns else {}
        return cls(
            {
                column: list(levels)[int(drop_first) :]
                for column, levels in counts.items()
            }
        )

    @property
    def names(self) -> list[str]:
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    def indicators(self) -> Column:
        """Return all indicators as one array. Unlike column names, array indices distinguish ``Low`` from ``low``.

        High-cardinality columns use one lookup to slice a constant array so that its single 1 is at the level's index.
        Low-cardinality columns use comparisons, which are shorter and keep the generated code small enough to compile.
        """
        arrays = []
        for is_low_cardinality, group in groupby(
            self.levels.items(), key=lambda item: len(item[1]) <= _COMPARED_LEVELS
        ):
            if is_low_cardinality:
                comparisons = (
                    F.equal_null(column, F.lit(level))
                    for column, levels in group
                    for level in levels
                )
                arrays.append(F.array(*comparisons).cast("array<int>"))
            else:
                arrays.extend(
                    _one_hot_array(column, levels) for column, levels in group
                )
        return (
            arrays[0]
            if len(arrays) == 1
            else F.concat(F.array().cast("array<int>"), *arrays)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with one column per indicator."""
        indicators = F.col("_indicators")
        passthrough_cols = [
            column for column in df.columns if column not in self.levels
        ]
        encoded_df = df.withColumn("_indicators", self.indicators())
        return encoded_df.select(
            *passthrough_cols,
            *(indicators[i].alias(name) for i, name in enumerate(self.names)),
        )


def one_hot(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """Replace each column with 0/1 indicator columns named ``<column>_<level>``."""
    return OneHotEncoder.fit(df, columns, drop_first).transform(df)


def _one_hot_array(column: str, levels: Sequence[str]) -> Column:
    zeros = F.array_repeat(F.lit(0), len(levels))
    return F.slice(
        F.concat(zeros, F.lit([1]), zeros),
        len(levels) + 2 - _level_index(column, levels),
        len(levels),
    )


def _level_index(column: str, levels: Sequence[str]) -> Column:
    """Return the value's one-based index in ``levels``, or 0 if absent. All levels share one literal in the plan."""
    levels_array = F.from_json(F.lit(json.dumps(list(levels))), "array<string>")
    return F.coalesce(
        F.array_position(levels_array, F.col(column).cast("string")).cast("int"),
        F.lit(0),
    )
