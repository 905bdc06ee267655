"""Sparse one-hot encoding for any cardinality. Levels stay distributed, and rows store only active indices."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.columns import select_existing
from tallyworks.operators.encoding import label_codes
from tallyworks.operators.joins import find_hot_keys, salted_join
from tallyworks.operators.sizing import get_broadcast_threshold, freeze, create_local_df

_LEVEL_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class SparseOneHot:
    """A fitted sparse one-hot encoder.

    ``levels`` is a lookup table with the ``column_name``, ``level`` and ``position`` of all ``size`` indicators.
    ``level_bytes`` maps each encoded column, in order, to the estimated size of its rows in that table.
    """

    levels: DataFrame
    size: int
    level_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = True
    ) -> SparseOneHot:
        """Index the levels by column, then in lexicographic order. Columns missing from ``df`` are skipped."""
        columns, n_dropped = select_existing(df, columns).columns, int(drop_first)
        if not columns:
            return cls(
                create_local_df(
                    df.sparkSession,
                    [],
                    "column_name string, level string, position int",
                ),
                0,
                {},
            )
        codes = freeze(
            label_codes(
                df.select(*(F.col(column).cast("string") for column in columns)),
                columns,
            )
        )
        codes = codes.filter(F.col("code") >= n_dropped)
        aggregates = F.count("*"), F.sum(
            F.octet_length("level") + _LEVEL_OVERHEAD_BYTES
        )
        column_stats = {
            column: stats
            for column, *stats in codes.groupBy("column_name")
            .agg(*aggregates)
            .collect()
        }
        counts, sizes = zip(*(column_stats.get(column, (0, 0)) for column in columns))
        *offsets, size = itertools.accumulate(counts, initial=0)
        position = (
            F.map_from_arrays(F.lit(columns), F.lit(offsets))[F.col("column_name")]
            + F.col("code")
            - n_dropped
        )
        return cls(
            codes.select("column_name", "level", position.alias("position")),
            size,
            dict(zip(columns, sizes)),
        )

    def transform(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add each row's active ``positions`` in ascending order, and their ``active_names``, e.g. ``gender_Male``.

        Null, dropped and unseen levels set no indicator. A column's levels are broadcast if they fit. Otherwise
        hot keys are salted by ``row_key`` to avoid join skew.
        """
        encoded, active = df, []
        for i, (column, n_bytes) in enumerate(self.level_bytes.items()):
            level = F.col(column).cast("string").alias("_level")
            position = f"_position_{i}"
            lookup = self.levels.filter(F.col("column_name") == column)
            lookup = lookup.selectExpr("level AS _level", f"position AS {position}")
            if n_bytes <= get_broadcast_threshold(df.sparkSession):
                encoded = (
                    encoded.select("*", level)
                    .join(F.broadcast(lookup), "_level", "left")
                    .drop("_level")
                )
            else:
                hot_keys = find_hot_keys(df.select(level), "_level")
                encoded = salted_join(
                    encoded.select("*", level),
                    lookup,
                    "_level",
                    row_key,
                    hot_keys,
                    "left",
                ).drop("_level")
            name = F.concat(F.lit(f"{column}_"), level).alias("name")
            active.append(
                F.when(
                    F.isnotnull(position),
                    F.struct(F.col(position).alias("position"), name),
                )
            )
        active = F.array_compact(
            F.array(*active).cast("array<struct<position: int, name: string>>")
        )
        output_columns = F.col("_ones.position").alias("positions"), F.col(
            "_ones.name"
        ).alias("active_names")
        return encoded.withColumn("_ones", active).select(*df.columns, *output_columns)

    def vector(self) -> Column:
        """Convert ``positions`` to a sparse MLlib vector. JSON is the only way to build one without a Python UDF."""
        fields = f"0 AS type, {self.size} AS size, positions AS indices, array_repeat(1, size(positions)) AS values"
        return F.from_json(
            F.expr(f"to_json(struct(struct({fields}) AS v))"),
            StructType().add("v", VectorUDT()),
        )["v"]

    def indicators(self) -> Column:
        """Convert ``positions`` to a dense array of zeros and ones."""
        return F.expr(
            f"transform(array_repeat(0, {self.size}), (zero, i) -> int(array_contains(positions, i)))"
        )


def sparse_one_hot(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    name: str = "indicators",
    drop_first: bool = True,
) -> DataFrame:
    """Replace ``columns`` with a single one-hot encoded sparse vector."""
    encoder = SparseOneHot.fit(df, columns, drop_first)
    return (
        encoder.transform(df, [key])
        .withColumn(name, encoder.vector())
        .drop("positions", "active_names", *columns)
    )
