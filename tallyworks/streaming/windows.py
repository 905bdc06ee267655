"""Sales aggregations over event-time windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.measures import QUANTITY, SALES
from tallyworks.session import run_concurrently
from tallyworks.sources.store import Release
from tallyworks.workspace import materialize

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def stream_sales(
    sales: DataFrame,
    ts_col: str,
    window_duration: str,
    delay: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales count, quantity and value per tumbling window of the ``timestamp_ntz`` column ``ts_col``.

    By default, all late data is included. Set a watermark ``delay`` only if there are too many windows to keep in
    state: a window then closes once any sale is that far past its end, and Spark drops later rows for it.
    :class:`ClosingWindows` closes windows without losing those rows.
    """
    # A watermark requires a TIMESTAMP. Converting via epoch seconds, unlike a cast, ignores the session time zone.
    event_time = F.timestamp_seconds(_to_epoch_seconds(F.col(ts_col)))
    window_start = F.expr(
        f"{_EPOCH} + unix_micros(window.start) * INTERVAL 1 MICROSECOND AS window_start"
    )
    timestamped_df = sales.withColumn("_instant", event_time)
    return (
        (timestamped_df.withWatermark("_instant", delay) if delay else timestamped_df)
        .groupBy(F.window("_instant", window_duration), *by)
        .agg(F.count("*").alias("n_sales"), QUANTITY.column, SALES.column)
        .select(window_start, *by, "n_sales", "quantity", "sales")
    )


@dataclass(frozen=True)
class ClosingWindows:
    """Sums of ``amounts`` per tumbling ``window`` and group, finalized ``delay`` after the window's end.

    Windows close based on the maximum *arrival* time, so a far-future event time cannot close them early. Three tables
    are maintained. ``open_windows`` is the only running state. A finalized window is appended once to
    ``closed_windows``. Late rows go to ``amendments``, keyed also by the window in which they were ``booked``.
    """

    window: str
    delay: str
    by: Sequence[str]
    amounts: Sequence[str]

    def add(
        self,
        release: Release,
        df: DataFrame,
        event_ts_col: str,
        arrival_ts_col: str,
        max_timestamps: tuple[Column, Column],
    ) -> None:
        """Apply a batch. ``max_timestamps`` is the result of :func:`~.runner.advance_max_timestamp` for that batch.

        Lateness depends on each row's own arrival time, not on batch boundaries. An on-time row that is processed after
        its window closed also becomes an amendment, booked at the maximum arrival time seen before this batch.
        """
        prev_max_ts, max_ts = max_timestamps
        key = ["window_start", *self.by]
        closes_at = F.col("window_start") + F.expr(
            f"INTERVAL '{self.window}' + INTERVAL '{self.delay}'"
        )
        booked_at = F.when(
            F.col(arrival_ts_col) >= closes_at, F.col(arrival_ts_col)
        ).when(prev_max_ts >= closes_at, prev_max_ts)
        windowed_df = df.withColumn("window_start", self._start(F.col(event_ts_col)))
        batch_totals = materialize(
            self._summed(
                windowed_df.withColumn("booked", self._start(booked_at)),
                [*key, "booked"],
            )
        )
        running_totals = batch_totals.filter("booked IS NULL").drop("booked")
        if "open_windows" in release.tables:
            running_totals = self._summed(
                running_totals.unionByName(release.read("open_windows")), key
            )
        run_concurrently(
            release.spark,
            lambda: release.write(
                "open_windows", running_totals.filter(max_ts < closes_at)
            ),
            lambda: release.append(
                "closed_windows", running_totals.filter(max_ts >= closes_at)
            ),
            lambda: release.accumulate(
                "amendments",
                batch_totals.filter("booked IS NOT NULL"),
                [*key, "booked"],
                self._sums(),
            ),
        )

    def read(self, release: Release) -> DataFrame:
        """Union all three tables, returning ``window_start``, the group keys, ``booked``, ``status`` and the amounts."""
        booked_expr = "coalesce(booked, window_start) AS booked"
        return (
            release.read("amendments")
            .withColumn("status", F.lit("amendment"))
            .unionByName(
                release.read("closed_windows").withColumn("status", F.lit("closed")),
                allowMissingColumns=True,
            )
            .unionByName(
                release.read("open_windows").withColumn("status", F.lit("open")),
                allowMissingColumns=True,
            )
            .selectExpr("window_start", *self.by, booked_expr, "status", *self.amounts)
        )

    def _start(self, ts: Column) -> Column:
        window_seconds = _to_epoch_seconds(
            F.expr(f"{_EPOCH} + INTERVAL '{self.window}'")
        )
        return ts - F.pmod(_to_epoch_seconds(ts), window_seconds) * F.expr(
            "INTERVAL 1 SECOND"
        )

    def _sums(self) -> list[Column]:
        return [F.sum(amount).alias(amount) for amount in self.amounts]

    def _summed(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return df.groupBy(*key).agg(*self._sums())


def _to_epoch_seconds(ts: Column) -> Column:
    """Return seconds since the epoch. ``timestampdiff`` would shift timestamps in the session time zone's DST gap."""
    return (ts - F.expr(_EPOCH)).cast("decimal(24,6)")
