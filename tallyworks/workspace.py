"""Shared checkpoint storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back on a temporary folder, which lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_location(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new unique path in the shared folder."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/tallyworks/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder. Use this for results that are read more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pinned(df: DataFrame) -> DataFrame:
    """Return ``df`` with partitioning that is stable across actions, without persisting it.

    Otherwise Spark recomputes file splits for each action, based on the number of cores available at the time.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )
