"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.corpus import balanced_join, stored, text_or_empty
from tallyworks.session import session_settings, get_shuffle_partitions
from tallyworks.sources.store import latest_release, publish

SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
RUNS_PER_MERGE = 4

_INDEX_SCHEMA = "text_sha256 string, keep_id bigint"


def text_digest() -> Column:
    """Return the hex SHA-256 digest of ``text``, lowercasing A-Z and treating null as an empty string."""
    text = text_or_empty()
    # ``lower`` is much faster than ``translate`` but also lowercases non-ASCII letters, so use it only on ASCII text.
    lowercased = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    return F.sha2(
        lowercased.otherwise(
            F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        ),
        256,
    )


class DigestIndex:
    """An index of distinct texts, stored at ``location`` as *runs* of Parquet files bucketed and sorted by digest.

    New data is shuffled into matching buckets and merge-joined with each run, so the index needs no shuffle or sort.
    Each batch appends a run. Tiered compaction keeps both the number of runs and write amplification low.
    ``buckets`` applies only when the index is created, and defaults to the session's shuffle partition count.
    Any later session can reopen the index, but only one job may write to it at a time.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark, self._location = spark, location
        metadata = latest_release(spark, location).state
        self.buckets: int = metadata.get(
            "buckets", buckets or get_shuffle_partitions(spark)
        )
        self._runs: list[str] = metadata.get("runs", [])
        self._batches: int = metadata.get("batches", 0)

    def entries(self) -> DataFrame:
        """Return each indexed ``text_sha256`` with the ``keep_id`` of its retained document."""
        return self._union(self._runs)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``text_sha256`` is not yet indexed, partitioned like the index.

        Uses sort-merge anti-joins. Spark relies on the runs' sort order only when ``SORTED_SCAN_CONF`` is applied.
        """
        unmatched_df = digests_df.repartition(self.buckets, "text_sha256")
        for run in self._runs:
            unmatched_df = unmatched_df.join(
                self._read(run).hint("merge"), "text_sha256", "left_anti"
            )
        return unmatched_df

    def compact(self, buckets: int | None = None) -> None:
        """Compact all runs into one. Pass ``buckets`` to rebucket an index that has outgrown its bucket count."""
        entries_df, self.buckets = self.entries(), buckets or self.buckets
        self._publish([self._write_run(entries_df)], batches=0)

    def deduplicate(self, docs_df: DataFrame, batches: int = 1) -> DataFrame:
        """Add new texts to the index and flag the rows to keep.

        A text that is already indexed retains its existing document. Among new duplicates, the largest ``doc_id`` is
        kept, with null ids sorting lowest. Only one of a set of identical rows is kept. Null and empty texts are equal,
        and texts are never truncated. Texts are indexed in ``batches`` equal-width id ranges, highest first. The
        operation is idempotent, so an interrupted job can simply be rerun.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in ``docs_df`` with the same text), ``kept`` and
        ``text_sha256``. Other input columns are ignored regardless of name. Empty input returns no rows.
        """
        row_id = F.monotonically_increasing_id().alias("row")
        hashed_df = stored(
            docs_df.select(
                F.col("doc_id").cast("long"), text_digest().alias("text_sha256"), row_id
            )
        )
        min_id, max_id = (
            bound or 0
            for bound in hashed_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        boundaries = (
            min_id + (max_id - min_id + 1) * k // batches for k in range(1, batches)
        )
        batch_index = sum(
            (
                F.when(F.col("doc_id") >= boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            F.lit(0),
        )
        last_row = F.max(F.struct("doc_id", "row")).alias("last")
        group_size = F.count("*").alias("group_size")
        with session_settings(self._spark, SORTED_SCAN_CONF):
            for i in reversed(range(batches)):
                self._append(
                    hashed_df.filter(batch_index == i)
                    .groupBy("text_sha256")
                    .agg(F.max("doc_id"))
                )
            groups_df = (
                hashed_df.groupBy("text_sha256")
                .agg(last_row, group_size)
                .repartition(self.buckets, "text_sha256")
            )
            for run in self._runs:
                groups_df = groups_df.join(
                    self._read(run).toDF("text_sha256", run).hint("merge"),
                    "text_sha256",
                    "left",
                )
            groups_df = stored(
                groups_df.withColumn("keep_id", F.coalesce(*self._runs)).drop(
                    *self._runs
                )
            )
        is_kept = (F.col("row") == F.col("last.row")) & F.col("doc_id").eqNullSafe(
            F.col("keep_id")
        )
        joined_df = balanced_join(hashed_df, groups_df, "text_sha256", ["row"])
        return joined_df.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def _append(self, digests_df: DataFrame) -> None:
        runs = [*self._runs, self._write_run(self.unseen(digests_df))]
        tier_run_count = self._batches + 1
        while tier_run_count % RUNS_PER_MERGE == 0:
            runs[-RUNS_PER_MERGE:] = [
                self._write_run(self._union(runs[-RUNS_PER_MERGE:]))
            ]
            tier_run_count //= RUNS_PER_MERGE
        self._publish(runs, self._batches + 1)

    def _publish(self, runs: list[str], batches: int) -> None:
        with publish(self._spark, self._location) as release:
            release.state.update(buckets=self.buckets, runs=runs, batches=batches)
        self._runs, self._batches = runs, batches

    def _write_run(self, entries_df: DataFrame) -> str:
        """Write a new run and return its name. One task writes each bucket, so each bucket is a single sorted file."""
        run = f"run_{uuid.uuid4().hex}"
        entries_df.repartition(self.buckets, "text_sha256").write.insertInto(
            self._table(run)
        )
        return run

    def _union(self, runs: list[str]) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            *(f"{self._location}/{run}" for run in runs)
        )

    def _read(self, run: str) -> DataFrame:
        return self._spark.table(self._table(run))

    def _table(self, run: str) -> str:
        """Register the run as a table and return its name. Spark reads bucketing metadata only from the catalog."""
        escaped_path = f"{self._location}/{run}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS digest_index_{run} ({_INDEX_SCHEMA}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return f"digest_index_{run}"
