"""Persistable ``pyspark.ml`` pipeline stages for feature preprocessing and sparse one-hot encoding.

A fitted stage stores its small state in a ``Param`` and its category levels as Parquet files next to the saved params.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.preparation import (
    ColumnRoles,
    FitOn,
    FittedPreprocessor,
    filter_usable_rows,
)
from tallyworks.operators.regression.blocks import vector
from tallyworks.operators.sparse_encoding import SparseOneHot
from tallyworks.operators.splitting import split_dataset
from tallyworks.sources.files import Folder

_LEVELS_DIR = "levels"


class _PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(
        Params._dummy(),
        "state",
        "the stage's settings and what it has learned, as JSON",
    )
    levels: DataFrame | None = None

    def _keep(self, levels: DataFrame | None = None, **state: Any) -> _PersistableStage:
        self.levels = levels
        return self._set(state=json.dumps(state))

    def _kept(self, name: str) -> Any:
        return json.loads(self.getOrDefault(self.state))[name]

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.levels is not None:
            self.instance.levels.write.parquet(f"{path}/{_LEVELS_DIR}")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableStage:
        stage = super().load(path)
        if Folder(self.sparkSession, path).names(_LEVELS_DIR):
            stage.levels = self.sparkSession.read.parquet(f"{path}/{_LEVELS_DIR}")
        return stage


class FeaturePreparer(Estimator, _PersistableStage):
    """Fits a :class:`~.preparation.FittedPreprocessor` on a raw table."""

    def __init__(self, roles: ColumnRoles | None = None, fit_on: FitOn = "all"):
        super().__init__()
        self._keep(roles=roles and asdict(roles), fit_on=fit_on)

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        roles = ColumnRoles(**self._kept("roles"))
        preprocessor = FittedPreprocessor.fit(
            filter_usable_rows(dataset, roles), roles, self._kept("fit_on")
        )
        return FeaturePreparerModel()._keep(
            preprocessor.ordinal_codes, preparation=preprocessor.to_json()
        )


class FeaturePreparerModel(Model, _PersistableStage):
    """Transforms raw rows into the feature table, adding a ``features`` vector and a ``weight`` column.

    ``weight`` is 1 for training rows and 0 otherwise, so a downstream stage using it as ``weightCol`` ignores held-out
    rows. Rows with a missing numeric value or an unknown ordinal level are dropped. The target column is optional.
    """

    @property
    def preparation(self) -> FittedPreprocessor:
        return FittedPreprocessor.from_json(self._kept("preparation"), self.levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preprocessor = self.preparation
        roles = preprocessor.roles
        if roles.target in dataset.columns:
            features_df = preprocessor.feature_table(filter_usable_rows(dataset, roles))
        else:
            features_df = preprocessor.transform(
                split_dataset(dataset.dropna(subset=roles.numeric), roles.key)
            )
        new_cols = {
            "features": array_to_vector(vector(preprocessor.features)),
            "weight": F.expr("double(split = 'train')"),
        }
        return features_df.dropna(subset=roles.ordinal).withColumns(new_cols)


class SparseOneHotEncoder(Estimator, _PersistableStage):
    """Learns the category levels of ``columns``, with no limit on cardinality. ``key`` uniquely identifies a row."""

    def __init__(
        self,
        columns: Sequence[str] = (),
        key: str = "",
        output: str = "indicators",
        drop_first: bool = True,
    ):
        super().__init__()
        self._keep(columns=list(columns), key=key, output=output, drop_first=drop_first)

    def _fit(self, dataset: DataFrame) -> SparseOneHotModel:
        encoder = SparseOneHot.fit(
            dataset, self._kept("columns"), self._kept("drop_first")
        )
        settings = {name: self._kept(name) for name in ("key", "output")}
        return SparseOneHotModel()._keep(
            encoder.levels,
            size=encoder.size,
            level_bytes=encoder.level_bytes,
            **settings,
        )


class SparseOneHotModel(Model, _PersistableStage):
    """Adds the one-hot indicators as a single sparse vector column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = SparseOneHot(
            self.levels, self._kept("size"), self._kept("level_bytes")
        )
        encoded = encoder.transform(dataset, [self._kept("key")])
        return encoded.select(
            *dataset.columns, encoder.vector().alias(self._kept("output"))
        )
