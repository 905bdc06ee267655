"""Backup and restore jobs for the item catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import backups
from tallyworks.operators.checks import require_empty, require_unique
from tallyworks.operators.snapshots import apply_snapshot_changes, diff_snapshots
from tallyworks.session import run_concurrently
from tallyworks.sources.catalog import read_table
from tallyworks.sources.store import publish

KEY = "item_id"


def gold_backup_increment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes between the two most recent full backups.

    The increment is published only after verifying that the written files rebuild the newer snapshot.
    """
    chain = read_table(spark, source, "gold_backups")
    newer, older = (
        backups.read_full_backup(chain, number)
        for number in backups.get_latest_full_backups(chain, 2)
    )
    run_concurrently(
        spark,
        *(
            partial(require_unique, snapshot, [KEY], "A full backup")
            for snapshot in (older, newer)
        ),
    )
    with publish(spark, output) as release:
        increment = release.write("increment", diff_snapshots(older, newer, [KEY]))
        rebuilt = apply_snapshot_changes(older, increment, [KEY])
        require_empty(
            diff_snapshots(rebuilt, newer, [KEY]),
            "The increment does not rebuild the newer backup",
        )
    return increment


def gold_backup_restore(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Restore and write the catalogue from the latest full backup and subsequent incremental backups."""
    return _write_restored_catalogue(read_table(spark, source, "gold_backups"), output)


def gold_point_in_time_restore(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    moment: str = "2025-11-20 12:00:00",
) -> DataFrame:
    """Restore and write the catalogue from backups taken at or before ``moment``, to roll back a later mistake."""
    chain = read_table(spark, source, "gold_backups")
    return _write_restored_catalogue(
        chain.filter(F.col("taken_at") <= F.lit(str(moment)).cast("timestamp_ntz")),
        output,
    )


def gold_item_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each item, with the range of backups in which it was valid."""
    return backups.version_history(read_table(spark, source, "gold_backups"), KEY)


def gold_backup_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return changes captured only in the latest full backup, which would be unrecoverable without it.

    Far more than a day's worth of changes indicates that the incremental backups are missing writes.
    """
    return backups.find_unrecorded_changes(
        read_table(spark, source, "gold_backups"), KEY
    )


def _write_restored_catalogue(chain: DataFrame, output: str | None) -> DataFrame:
    with publish(chain.sparkSession, output) as release:
        catalogue = release.write("catalogue", backups.restore(chain, KEY))
        require_unique(catalogue, [KEY], "The restored catalogue")
    return catalogue
