"""Apply each micro-batch of a stream to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import is_local_mode, session_settings, get_task_slots
from tallyworks.sources.files import Folder
from tallyworks.sources.store import Release, latest_release, publish
from tallyworks.workspace import resolve_output_location

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream_df: DataFrame,
    output: str | None,
    apply_batch: Callable[[DataFrame, Release], None],
    follow: str | None = None,
) -> Release:
    """Process all available data, publishing one release per micro-batch, and return the latest release.

    If ``follow`` is a trigger interval such as ``1 minute``, keep polling for new data until interrupted or until
    the query, listed in ``spark.streams.active``, is stopped.

    Spark replays a batch if it stopped before committing it. The batch id is published together with the tables, so
    replays are detected and skipped. For a streaming aggregation, a batch contains only the updated rows.
    """
    spark = stream_df.sparkSession
    output = resolve_output_location(spark, output)
    checkpoint = f"{output}/_checkpoint"
    if "batch" in latest_release(spark, output).state and not Folder(
        spark, checkpoint
    ).last_name("offsets"):
        raise RuntimeError(
            f"{checkpoint} is gone, so it is unknown which files the tables already include"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= latest_release(spark, output).state.get("batch", -1):
            # A replayed batch must still be computed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with publish(batch_df.sparkSession, output) as release:
            apply_batch(batch_df, release)
            release.state["batch"] = batch_id

    trigger = {"processingTime": follow} if follow else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with session_settings(spark, _state_settings(spark)):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return latest_release(spark, output)


def advance_max_timestamp(
    release: Release, batch_df: DataFrame, ts_col: str
) -> tuple[Column, Column]:
    """Update the stream's maximum timestamp and return its previous and new ``timestamp_ntz`` values (null if none)."""
    prev_max_ts = F.lit(release.state.get("clock")).cast("timestamp_ntz")
    release.state["clock"] = batch_df.agg(
        F.greatest(F.max(ts_col), prev_max_ts).cast("string")
    ).first()[0]
    return prev_max_ts, F.lit(release.state["clock"]).cast("timestamp_ntz")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings: RocksDB with changelog checkpointing, unless the session overrides them."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and its default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(get_task_slots(spark))
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
