"""Size checks that guard every unbounded collect or broadcast in the library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.session import get_task_slots
from tallyworks.workspace import materialize

# Session config key for the maximum number of intermediate result rows to collect to the driver.
SMALL_ROWS_SETTING = "spark.tallyworks.smallResultRows"
DEFAULT_SMALL_ROWS = 10_000
# Session config key for the maximum estimated size of a broadcast DataFrame.
BROADCAST_BYTES_SETTING = "spark.tallyworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20
# Session config key for the approximate maximum number of rows per task in sorts, joins and aggregations.
TASK_ROWS_SETTING = "spark.tallyworks.rowsPerTask"
DEFAULT_TASK_ROWS = 400_000

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, based on file statistics. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits. Intended for unskewed joins, where it only avoids a shuffle."""
    return df.hint("broadcast") if fits_broadcast(df) else df


def underutilises_cluster(df: DataFrame) -> bool:
    """Return whether the input is so small that scanning it uses fewer than half of the task slots."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )
    return input_bytes / _MIN_SPLIT_BYTES < get_task_slots(df.sparkSession) / 2


def count_partitions(df: DataFrame) -> int:
    """Return the partition count. Runs only upstream shuffles, if any, which actions on the same DataFrame reuse."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all task slots before expensive per-row work. Large inputs are unchanged."""
    return (
        df.repartition(get_task_slots(df.sparkSession))
        if underutilises_cluster(df)
        else df
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that bounds the rows per task, rounded up to a multiple of the task slots.

    Spark sizes tasks by compressed bytes, but narrow rows need about 40 times that memory in hash tables and sorts.
    """
    slots = get_task_slots(spark)
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return slots * max(-(-row_count // (slots * rows_per_task)), 1)


def collect_if_small(materialized_df: DataFrame) -> list[Row] | None:
    """Collect a DataFrame returned by :func:`freeze`, or return None if it is too large and must stay distributed."""
    limit = _get_small_rows_threshold(materialized_df)
    rows = materialized_df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and reading it starts no worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def freeze(df: DataFrame) -> DataFrame:
    """Materialize a summary for reuse: as a local relation if it is small, otherwise as a checkpoint.

    The initial row count only causes the final stage to run twice, because Spark reuses upstream shuffle output.
    """
    execution = df._jdf.queryExecution()
    if execution.optimizedPlan().nodeName() in ("LocalRelation", "LogicalRDD"):
        return df
    if execution.toRdd().count() > _get_small_rows_threshold(df):
        return materialize(df)
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _get_small_rows_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SMALL_ROWS_SETTING, str(DEFAULT_SMALL_ROWS)))
