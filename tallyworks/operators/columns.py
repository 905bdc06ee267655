"""Helpers for selecting and casting columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

log = logging.getLogger(__name__)


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, NumericType))
    )


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, logging a warning for each missing one."""
    for column in columns:
        if column not in df.columns:
            log.warning("Skipping column %s, which the table lacks", column)
    return df.select(*(column for column in columns if column in df.columns))


def split_target(df: DataFrame, target_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Select the key columns, the target aliased as ``label``, and all remaining columns as features."""
    feature_cols = [
        column for column in df.columns if column not in (*key_cols, target_col)
    ]
    return df.select(*key_cols, F.col(target_col).alias("label"), *feature_cols)


def cast_to_int(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the columns (all by default) to ``long``. Booleans become 0 or 1, and fractions are truncated."""
    return df.withColumns(
        {c: F.col(c).cast("long") for c in (df.columns if columns is None else columns)}
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Spark would inline a regular column's expression into every downstream filter or array function that uses it.
    Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
