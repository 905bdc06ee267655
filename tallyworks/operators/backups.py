"""Restore a table from a chain of full and incremental backups.

A backup chain has the table's columns plus ``BACKUP_METADATA_COLUMNS``. Level 0 is a full backup, so any row
missing from it is treated as deleted. Level 1 is incremental and contains the rows written or deleted since the
previous backup. Exact duplicates are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.snapshots import get_latest_per_key, diff_snapshots

BACKUP_METADATA_COLUMNS = ("backup_no", "backup_level", "taken_at", "is_deleted")


def get_latest_full_backups(backups: DataFrame, count: int) -> list[int | None]:
    """Return the latest ``count`` full backup numbers, newest first, padded with None if there are too few."""
    full_backups = backups.filter("backup_level = 0").select("backup_no").distinct()
    backup_numbers = [
        row.backup_no for row in full_backups.orderBy(F.desc("backup_no")).take(count)
    ]
    return backup_numbers + [None] * (count - len(backup_numbers))


def read_full_backup(backups: DataFrame, backup_no: int | None) -> DataFrame:
    """Return the table snapshot stored in the given full backup."""
    snapshot = backups.filter(F.col("backup_no") == backup_no).filter(
        "backup_level = 0 AND NOT is_deleted"
    )
    return snapshot.drop(*BACKUP_METADATA_COLUMNS).distinct()


def restore(backups: DataFrame, key: str) -> DataFrame:
    """Restore the latest state of the table, including each row's source ``backup_no``.

    The latest full backup number is looked up first, so that the scan can skip older backups.
    """
    (base_no,) = get_latest_full_backups(backups, 1)
    if base_no is None:
        predicate = "backup_level = 1"
    else:
        predicate = f"(backup_level = 0 AND backup_no = {base_no}) OR (backup_level = 1 AND backup_no > {base_no})"
    latest_rows = get_latest_per_key(
        backups.filter(predicate).drop("backup_level", "taken_at"), [key], ["backup_no"]
    )
    return latest_rows.filter("NOT is_deleted").drop("is_deleted")


def find_unrecorded_changes(backups: DataFrame, key: str) -> DataFrame:
    """Compare the latest full backup with the state restored from earlier backups, using :func:`diff_snapshots`."""
    (latest_full_no,) = get_latest_full_backups(backups, 1)
    previous_snapshot = restore(
        backups.filter(F.col("backup_no") < latest_full_no), key
    ).drop("backup_no")
    return diff_snapshots(
        previous_snapshot, read_full_backup(backups, latest_full_no), [key]
    )


def version_history(backups: DataFrame, key: str) -> DataFrame:
    """Return every row version, valid from ``from_backup`` (inclusive) to ``to_backup`` (exclusive).

    A write is valid until the key's next write or the next full backup, whichever comes first. Contiguous
    identical writes are merged into one version. No table snapshot is ever rebuilt, and after deduplication
    each key has at most one row per backup in its window partition.
    """
    attributes = [
        column
        for column in backups.columns
        if column not in (key, *BACKUP_METADATA_COLUMNS)
    ]
    window = Window.partitionBy(key).orderBy("backup_no")
    content = F.struct("is_deleted", *attributes)
    is_same_version = (F.lag("until").over(window) == F.col("backup_no")) & (
        F.lag(content).over(window) == content
    )
    return (
        backups.join(F.broadcast(_backup_timeline(backups)), "backup_no")
        .filter("backup_level = IF(is_full, 0, 1)")
        .select(key, "backup_no", "next_full", "is_deleted", *attributes)
        .distinct()
        .withColumn("until", F.least(F.lead("backup_no").over(window), "next_full"))
        .withColumn("is_new", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("is_new").over(window))
        .filter("NOT is_deleted")
        .groupBy(key, "version", *attributes)
        .agg(
            F.min("backup_no").alias("from_backup"),
            F.max_by("until", "backup_no").alias("to_backup"),
        )
        .select(key, "from_backup", "to_backup", *attributes)
    )


def _backup_timeline(backups: DataFrame) -> DataFrame:
    """Return one row per backup, regardless of table size, with ``is_full`` and the next full backup's number."""
    later_backups_window = Window.orderBy(F.desc("backup_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        backups.groupBy("backup_no")
        .agg(F.expr("bool_or(backup_level = 0) AS is_full"))
        .withColumn(
            "next_full",
            F.min(F.expr("IF(is_full, backup_no, NULL)")).over(later_backups_window),
        )
    )
