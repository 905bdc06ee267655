"""Compute changes between snapshots of a keyed table, and apply them to rebuild a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Map-side aggregation prevents skew from hot keys."""
    value_columns = [column for column in df.columns if column not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*key, "_row.*").select(*df.columns)


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes from ``old`` to ``new``. Both snapshots must have unique, non-null keys.

    ``change_type`` is ``insert``, ``update`` or ``delete``. The other columns hold the new values, which are
    null for deletes. Values are compared using null-safe equality.
    """
    attributes = F.struct(*(column for column in new.columns if column not in key))
    joined = old.select(*key, attributes.alias("_old")).join(
        new.select(*key, attributes.alias("_new")), list(key), "full"
    )
    change_type = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .otherwise("update")
    )
    return joined.filter("_old IS DISTINCT FROM _new").select(
        *key, change_type.alias("change_type"), "_new.*"
    )


def apply_snapshot_changes(
    base: DataFrame, changes: DataFrame, key: Sequence[str], version: str | None = None
) -> DataFrame:
    """Apply full-row upserts and deletes in the format returned by :func:`diff_snapshots`.

    If a key has multiple changes, the one with the highest ``version`` is applied.
    """
    combined = base.withColumn("_is_change", F.lit(False)).unionByName(
        changes.withColumn("_is_change", F.lit(True)), allowMissingColumns=True
    )
    latest = get_latest_per_key(
        combined, key, ["_is_change", version] if version else ["_is_change"]
    )
    return latest.filter("change_type IS DISTINCT FROM 'delete'").select(*base.columns)
