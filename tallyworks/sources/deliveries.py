"""Atomically append deliveries of Parquet files to a published table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.operators.checks import DataQualityError
from tallyworks.operators.sizing import freeze, create_local_df
from tallyworks.sources.footers import (
    format_schema_errors,
    input_files,
    find_schema_errors,
)
from tallyworks.sources.store import latest_release, publish

log = logging.getLogger(__name__)

_TABLE = "delivered_rows"


@dataclass(frozen=True)
class Delivery:
    """A delivery's status (``published`` or ``refused``) and its errors from :func:`~.footers.find_schema_errors`."""

    status: str
    faults: DataFrame


def publish_delivery(
    spark: SparkSession, folder: str, schema: StructType | str, location: str
) -> Delivery:
    """Validate the schema of every file under ``folder`` and, if all pass, append them to the release at ``location``.

    A delivery is identified by its folder. A refused delivery can be fixed and resubmitted. Resubmitting a published
    delivery is a no-op, but raises an error if its file count has changed.
    """
    df = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    files = input_files(df)
    delivery_id = folder.rstrip("/")
    errors_df = freeze(find_schema_errors(spark, files, df.schema))
    if error_messages := format_schema_errors(errors_df):
        log.warning(
            "Refused the delivery %s: %s", delivery_id, "; ".join(error_messages)
        )
        return Delivery("refused", errors_df)
    n_published_files = (
        latest_release(spark, location).state.get("deliveries", {}).get(delivery_id)
    )
    if n_published_files is None:
        with publish(spark, location) as release:
            release.append(_TABLE, df)
            release.state.setdefault("deliveries", {})[delivery_id] = len(files)
    elif n_published_files != len(files):
        raise DataQualityError(
            f"The delivery {delivery_id} has {len(files)} files, but was published with {n_published_files}"
        )
    return Delivery("published", errors_df)


def read_published_rows(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Return the rows of all published deliveries, or an empty DataFrame if there are none."""
    release = latest_release(spark, location)
    return (
        release.read(_TABLE)
        if _TABLE in release.tables
        else create_local_df(spark, [], schema)
    )
