"""Atomic publication of a job's tables.

A job writes to new folders and then commits one small manifest that lists them::

    <location>/_releases/0000000007.json
    <location>/<table>/0000000007-<id>/part-....parquet

Readers use the latest manifest. A job that is interrupted or fails a check commits no manifest, so the previous
tables stay readable, and the progress saved in a manifest is always consistent with its tables. Files are never
overwritten or deleted. Only one job at a time may publish to a location.
"""

from __future__ import annotations

import datetime
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.sizing import estimate_size_bytes
from tallyworks.operators.snapshots import get_latest_per_key
from tallyworks.sources.files import Folder
from tallyworks.workspace import materialize, resolve_output_location

log = logging.getLogger(__name__)

# Compaction threshold. Each append or upsert adds a folder that holds only its own rows.
FOLDERS_PER_MERGE = 16

_RELEASE_NO_COLUMN = "_release_no"
_PART_COLUMN = "table_part"


@dataclass
class Release:
    """A snapshot of a location's tables as of one manifest. ``state`` is free-form JSON saved in that manifest."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    def read(
        self, name: str, matching: DataFrame | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table's current rows.

        ``matching`` filters to rows whose keys occur in that DataFrame, and ``without`` lists columns to drop.
        Both are applied before the shuffle that deduplicates an upserted table to the latest row per key.
        """
        if name not in self.tables:
            raise LookupError(f"No table {name} has been published at {self.location}")
        table = self.tables[name]
        df = self._scan(table, table["folders"]).drop(*without)
        if matching is not None:
            df = BatchKeys(matching).matching(df)
        if table["key"] and len(table["folders"]) > 1:
            df = get_latest_per_key(df, table["key"], [_RELEASE_NO_COLUMN])
        return df.drop(_RELEASE_NO_COLUMN)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the table and return the stored rows."""
        return self._add_folder(
            name, df, keep=[], partition_by=partition_by, file_format=file_format
        )

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        by: str,
        overwrite_values: Collection[datetime.date | int] | None = None,
    ) -> DataFrame:
        """Write ``df`` partitioned by the date or integer column ``by``, and return the whole table.

        Existing partitions listed in ``overwrite_values`` (all by default) are dropped, even if ``df`` has no rows for
        them. Partitions present in ``df`` are always replaced. The others are neither read nor rewritten.
        """
        existing = [] if overwrite_values is None else self._folders(name)
        self._add_folder(
            name,
            df.withColumn(_PART_COLUMN, F.col(by)),
            keep=[],
            partition_by=[_PART_COLUMN],
        )
        (folder,) = self._folders(name)
        written = Folder(self.spark, f"{self.location}/{folder}").names(
            f"{_PART_COLUMN}=*"
        )
        replaced = {
            *written,
            *(f"{_PART_COLUMN}={value}" for value in overwrite_values or ()),
        }
        retained = [
            partition
            for partition in existing
            if partition.rpartition("/")[2] not in replaced
        ]
        self.tables[name].update(
            folders=retained + [f"{folder}/{partition}" for partition in written],
            schema=df.schema.jsonValue(),
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the table and return only the newly stored rows.

        Compaction is tiered to limit write amplification: every ``FOLDERS_PER_MERGE`` folders in a tier are merged
        into one folder in the next tier.
        """
        n_appends = self.tables.get(name, {}).get("appends", 0) + 1
        appended_df = self._add_folder(name, df, keep=self._folders(name))
        n_tier_writes = n_appends
        while n_tier_writes % FOLDERS_PER_MERGE == 0:
            retained = self._folders(name)[:-FOLDERS_PER_MERGE]
            to_compact = self._folders(name)[-FOLDERS_PER_MERGE:]
            self._add_folder(
                name, self._scan(self.tables[name], to_compact), keep=retained
            )
            n_tier_writes //= FOLDERS_PER_MERGE
        self.tables[name]["appends"] = n_appends
        return appended_df

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key; call at most once per table per release.

        A folder is compacted only once the newer ones total half its size, so the cost scales with the batch sizes.
        """
        self._add_folder(name, df, keep=self._folders(name), key=key)
        table = self.tables[name]
        folders = self._folders(name)
        if len(folders) <= FOLDERS_PER_MERGE:
            return
        sizes = [estimate_size_bytes(self._scan(table, [folder])) for folder in folders]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), None
        )
        if compact_from is not None:
            compacted_df = get_latest_per_key(
                self._scan(table, folders[compact_from:]), key, [_RELEASE_NO_COLUMN]
            )
            self._add_folder(name, compacted_df, keep=folders[:compact_from], key=key)

    def accumulate(
        self, name: str, df: DataFrame, key: Sequence[str], aggregates: Sequence[Column]
    ) -> None:
        """Upsert running totals, using ``aggregates`` to merge the new and stored rows for each key."""
        if name in self.tables:
            df = materialize(df)
            stored_df = self.read(name, matching=df.select(*key))
            df = stored_df.unionByName(df).groupBy(*key).agg(*aggregates)
        self.upsert(name, df, key)

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _scan(self, table: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        df = self.spark.read.load(
            [f"{self.location}/{folder}" for folder in folders], table["format"], schema
        )
        # Spark moves partition columns to the end on read, so restore the schema's column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _add_folder(
        self,
        name: str,
        df: DataFrame,
        keep: list[str],
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        if key:
            df = df.withColumn(_RELEASE_NO_COLUMN, F.lit(self.number))
        folder = f"{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        df.write.save(
            f"{self.location}/{folder}",
            file_format,
            partitionBy=list(partition_by) or None,
        )
        table = {
            "folders": [*keep, folder],
            "format": file_format,
            "key": list(key),
            "schema": df.schema.jsonValue(),
        }
        self.tables[name] = table
        return self._scan(table, [folder])


def latest_release(spark: SparkSession, location: str) -> Release:
    """Return the latest release at the location, or an empty release if nothing has been published."""
    manifests = Folder(spark, f"{location}/_releases")
    name = manifests.last_name("*.json")
    return Release(
        spark, str(location), **(json.loads(manifests.read(name)) if name else {})
    )


@contextmanager
def publish(spark: SparkSession, location: str | None) -> Iterator[Release]:
    """Yield the next release, initialized from the latest one, and commit it if the block succeeds.

    ``location`` defaults to a new path in the cluster's shared folder.
    """
    release = latest_release(spark, resolve_output_location(spark, location))
    release.number += 1
    yield release
    manifest = {
        "number": release.number,
        "tables": release.tables,
        "state": release.state,
    }
    Folder(spark, f"{release.location}/_releases").create(
        f"{release.number:010d}.json", json.dumps(manifest)
    )
    log.info("Published release %d at %s", release.number, release.location)
