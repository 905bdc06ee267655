"""Data quality checks that fail a job before it publishes its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the job's result depends on."""


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a sample row if the DataFrame is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise DataQualityError(f"{message}, for example {sample_row.asDict()}")


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    duplicates_df = df.groupBy(*key).count().filter("count > 1")
    require_empty(duplicates_df, f"{table} has several rows for one {', '.join(key)}")


def require_no_nulls(df: DataFrame, table: str) -> None:
    require_empty(
        df.filter(" OR ".join(f"`{column}` IS NULL" for column in df.columns)),
        f"Nulls remain in {table}",
    )
