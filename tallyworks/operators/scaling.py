"""Standardisation of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import nan_as_null, variance


@dataclass(frozen=True)
class StandardScaler:
    """Standardise columns using their mean and population standard deviation.

    Constant columns are only centred. A column with no values at fit time has no mean and is transformed to null.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaler:
        values = [nan_as_null(df, column).cast("double") for column in columns]
        means, variances = df.agg(
            F.array(*map(F.avg, values)), F.array(*map(variance, values))
        ).first()
        return cls(
            dict(zip(columns, means)),
            {c: math.sqrt(v or 1) for c, v in zip(columns, variances)},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: (nan_as_null(df, c) - mean) / self.deviations[c]
                for c, mean in self.means.items()
            }
        )


def standard_scale(
    df: DataFrame, columns: Sequence[str], fit_on: str = "true"
) -> DataFrame:
    """Fit a scaler on the rows matching the SQL predicate ``fit_on``, then transform all rows."""
    return StandardScaler.fit(df.filter(fit_on), columns).transform(df)
