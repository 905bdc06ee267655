"""Preprocessing pipeline from a raw table to model-ready features: impute, cap, encode, split and scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import encoding
from tallyworks.operators.columns import cast_to_int, split_target
from tallyworks.operators.encoding import ModeImputer, OneHotEncoder
from tallyworks.operators.outliers import OutlierCapper
from tallyworks.operators.quantiles import value_counts
from tallyworks.operators.scaling import StandardScaler
from tallyworks.operators.sizing import freeze
from tallyworks.operators.splitting import IS_TRAIN, split_dataset
from tallyworks.session import run_concurrently

FitOn = Literal["all", "train"]

# Maximum number of ordinal levels to inline as a list. Above this, they are joined from a distributed lookup table.
_MAX_INLINE_LEVELS = 256


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column in a model. ``capped`` lists the numeric inputs or target whose outliers are capped."""

    key: str
    target: str
    numeric: Sequence[str]
    ordinal: Sequence[str]
    nominal: Sequence[str]
    capped: Sequence[str]

    @property
    def categorical(self) -> list[str]:
        return [*self.ordinal, *self.nominal]

    @property
    def numbers(self) -> list[str]:
        return [*self.numeric, self.target]


@dataclass(frozen=True)
class FittedPreprocessor:
    """Fitted preprocessing steps that can be applied to the original table or to new data with the same schema.

    Rows are transformed independently. The transform is a plain projection unless the ordinal columns have high
    cardinality, in which case it joins the ``ordinal_codes`` lookup table instead of using ``ordinal_levels``.
    """

    roles: ColumnRoles
    imputer: ModeImputer
    capper: OutlierCapper
    ordinal_levels: Mapping[str, Sequence[str]]
    one_hot: OneHotEncoder
    scaler: StandardScaler
    ordinal_codes: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def fit(
        cls, df: DataFrame, roles: ColumnRoles, fit_on: FitOn = "all"
    ) -> FittedPreprocessor:
        """Fit on the output of :func:`filter_usable_rows`. The scaler is always fitted on the training rows.

        With ``fit_on="all"``, modes, fences and levels are computed from all rows. With ``fit_on="train"``,
        held-out rows are excluded and the target is not capped, so neither leakage nor capping biases held-out errors.
        """
        train_df = df.filter(IS_TRAIN)
        fit_df = {"all": df, "train": train_df}[fit_on]
        cap_columns = [
            column
            for column in roles.capped
            if fit_on == "all" or column != roles.target
        ]

        def fit_capper_and_scaler() -> tuple[OutlierCapper, StandardScaler]:
            capper = OutlierCapper.fit(fit_df, cap_columns)
            return capper, StandardScaler.fit(
                _cap_and_cast_to_int(train_df, capper), roles.numeric
            )

        def count_levels() -> dict[str, dict[str, int]]:
            counts_df = freeze(value_counts(fit_df, roles.categorical))
            ordinal_rows = counts_df.filter(
                F.col("column_name").isin(list(roles.ordinal))
            ).take(_MAX_INLINE_LEVELS + 1)
            return encoding.level_counts(
                counts_df,
                (
                    roles.nominal
                    if len(ordinal_rows) > _MAX_INLINE_LEVELS
                    else roles.categorical
                ),
            )

        (capper, scaler), counts = run_concurrently(
            df.sparkSession, fit_capper_and_scaler, count_levels
        )
        # Impute all-null columns with an empty string. Levels are sorted, so mode ties resolve to the smallest.
        counts = {column: levels or {"": 0} for column, levels in counts.items()}
        modes = {
            column: max(levels, key=levels.get) for column, levels in counts.items()
        }
        codes_df = None
        if len(counts) < len(roles.categorical):
            modes |= (
                dict.fromkeys(roles.ordinal, "")
                | ModeImputer.fit(fit_df, roles.ordinal).modes
            )
            codes_df = encoding.label_codes(
                ModeImputer(modes).transform(fit_df), roles.ordinal
            )
        return cls(
            roles,
            ModeImputer(modes),
            capper,
            {
                column: list(counts[column])
                for column in roles.ordinal
                if column in counts
            },
            OneHotEncoder(
                {column: list(counts[column])[1:] for column in roles.nominal}
            ),
            scaler,
            codes_df,
        )

    @property
    def feature_names(self) -> list[str]:
        return [*self.roles.numeric, *self.roles.ordinal, *self.one_hot.names]

    @property
    def features(self) -> list[str]:
        """SQL expressions that select the features from transformed rows, in the order of :attr:`feature_names`."""
        scalar_exprs = [
            f"`{column}`" for column in (*self.roles.numeric, *self.roles.ordinal)
        ]
        return scalar_exprs + [f"dummies[{i}]" for i in range(len(self.one_hot.names))]

    @property
    def factors(self) -> dict[str, list[int]]:
        """Mapping from each input column to the indices of the features derived from it."""
        source_columns = [*self.roles.numeric, *self.roles.ordinal]
        source_columns += [
            column for column, levels in self.one_hot.levels.items() for _ in levels
        ]
        columns = [*self.roles.numeric, *self.roles.categorical]
        return {
            column: [i for i, source in enumerate(source_columns) if source == column]
            for column in columns
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted steps, replacing nominal columns with the ``dummies`` array. Unused columns pass through."""
        df = _cap_and_cast_to_int(self.imputer.transform(df), self.capper)
        if self.ordinal_codes is not None:
            df = encoding.label_encode(df, self.roles.ordinal, None, self.ordinal_codes)
        df = encoding.ordinal_encode(df, self.ordinal_levels).withColumn(
            "dummies", self.one_hot.indicators()
        )
        return self.scaler.transform(df.drop(*self.roles.nominal))

    def feature_table(self, df: DataFrame) -> DataFrame:
        """Transform the output of :func:`filter_usable_rows` into the key, ``split``, ``label`` and feature columns."""
        return split_target(
            self.transform(df), self.roles.target, [self.roles.key, "split"]
        )

    def to_json(self) -> dict[str, Any]:
        """Return the fitted state as a JSON-serializable dict, with ``ordinal_codes`` set to None."""
        return asdict(replace(self, ordinal_codes=None)) | {
            "feature_names": self.feature_names
        }

    @classmethod
    def from_json(
        cls, state: Mapping[str, Any], ordinal_codes: DataFrame | None = None
    ) -> FittedPreprocessor:
        return cls(
            ColumnRoles(**state["roles"]),
            ModeImputer(**state["imputer"]),
            OutlierCapper(**state["capper"]),
            state["ordinal_levels"],
            OneHotEncoder(**state["one_hot"]),
            StandardScaler(**state["scaler"]),
            ordinal_codes,
        )


def filter_usable_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Drop rows missing the target or any numeric input, and add the ``split`` column."""
    return split_dataset(df.dropna(subset=roles.numbers), roles.key)


def prepare_features(
    df: DataFrame, roles: ColumnRoles, fit_on: FitOn = "all"
) -> tuple[FittedPreprocessor, DataFrame]:
    """Fit a preprocessor on a raw table and return it with the feature table."""
    usable_df = filter_usable_rows(df, roles)
    preprocessor = FittedPreprocessor.fit(usable_df, roles, fit_on)
    return preprocessor, preprocessor.feature_table(usable_df)


def _cap_and_cast_to_int(df: DataFrame, capper: OutlierCapper) -> DataFrame:
    subset_capper = OutlierCapper(
        {
            column: fences
            for column, fences in capper.fences.items()
            if column in df.columns
        }
    )
    return cast_to_int(subset_capper.transform(df), list(subset_capper.fences))
