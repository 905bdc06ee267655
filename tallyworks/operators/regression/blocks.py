"""Pass numeric columns to Spark tasks as NumPy blocks of shape (columns, records)."""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.sizing import (
    count_partitions,
    underutilises_cluster,
    compute_task_count,
)
from tallyworks.session import get_task_slots
from tallyworks.workspace import materialize

Summary = TypeVar("Summary")

# Maximum number of values (256 MB) collected from the cluster in one reduction.
_MAX_COLLECTED_VALUES = 2**25
# Maximum number of summaries merged by a single process.
FAN_IN = 32


def vector(expressions: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'double({expression})' for expression in expressions)})"
    )


def to_block(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a batch of :func:`vector` values to a block. Nulls become NaN."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
    )


@dataclass(frozen=True)
class Blocks:
    """A dataset of records with ``width`` numeric values each. ``partitions`` is the partition count, if known.

    ``vectors`` has one row per record, or one row per block if ``is_packed`` is set.
    """

    vectors: DataFrame
    width: int
    partitions: int | None = None
    is_packed: bool = False

    @classmethod
    def of(cls, df: DataFrame, expressions: Sequence[str]) -> Blocks:
        return cls(df.select(vector(expressions).alias("vector")), len(expressions))

    def spread(self) -> Blocks:
        """Repartition a small input across all task slots before CPU-intensive work."""
        if not underutilises_cluster(self.vectors):
            return self
        slots = get_task_slots(self.vectors.sparkSession)
        return replace(self, vectors=self.vectors.repartition(slots), partitions=slots)

    def clustered(self, key_indices: Sequence[int], n_records: int) -> Blocks:
        """Like :meth:`spread`, but co-locate records with equal values at ``key_indices`` and pack them into blocks.

        Keys are run-length encoded within each block. A key with too many records for one task is split across
        partitions.
        """
        if not key_indices:
            return self.spread()
        key_indices, width = [int(index) for index in key_indices], self.width

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in complete_blocks(batches, width):
                yield pa.record_batch(
                    [pa.array([_pack_block(block, key_indices)])], names=["block"]
                )

        keyed_df = self.vectors.withColumn(
            "pattern", F.xxhash64(*(F.col("vector")[index] for index in key_indices))
        )
        partitioned_df = keyed_df.repartitionByRange(
            compute_task_count(keyed_df.sparkSession, n_records),
            "pattern",
            F.xxhash64("vector"),
        )
        packed_df = (
            partitioned_df.sortWithinPartitions("pattern")
            .select("vector")
            .mapInArrow(pack_partition, "block binary")
        )
        return Blocks(packed_df, width, is_packed=True)

    def materialized(self) -> Blocks:
        vectors = materialize(self.vectors)
        return replace(self, vectors=vectors, partitions=count_partitions(vectors))

    def reduce(
        self,
        summarise: Callable[[np.ndarray], Summary],
        merge: Callable[[Summary, Summary], Summary],
        size: int,
    ) -> Summary | None:
        """Aggregate the records with no missing values in one pass, or return None if there are none.

        ``size`` is the approximate number of values in a summary. Per-task summaries are merged by tree reduction,
        so neither a task's input nor the collected result grows with the table.
        """
        width = self.width
        read_blocks = _unpack_blocks if self.is_packed else complete_blocks

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _merge_summaries(map(summarise, read_blocks(batches, width)), merge)

        def merge_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _merge_summaries(
                (
                    pickle.loads(cell.as_py())
                    for batch in batches
                    for cell in batch.column(0)
                ),
                merge,
            )

        summaries_df = self.vectors.mapInArrow(summarise_partition, "summary binary")
        n_partitions = self.partitions or count_partitions(summaries_df)
        collect_limit = min(max(_MAX_COLLECTED_VALUES // size, 1), FAN_IN)
        if n_partitions > collect_limit and self.partitions is None:
            summaries_df = materialize(summaries_df)
        while n_partitions > collect_limit:
            n_partitions = -(-n_partitions // FAN_IN)
            keyed_df = summaries_df.withColumn(
                "merger", F.spark_partition_id() % n_partitions
            )
            summaries_df = keyed_df.repartitionById(n_partitions, "merger").mapInArrow(
                merge_partition, "summary binary"
            )
        collected = [
            pickle.loads(cell.as_buffer()) for cell in summaries_df.toArrow()["summary"]
        ]
        return functools.reduce(merge, collected) if collected else None


def complete_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield a task's records as non-empty blocks, dropping records with missing values."""
    for block in (to_block(batch.column(0), width) for batch in batches):
        missing = np.isnan(block).any(axis=0)
        if not missing.all():
            yield block[:, ~missing] if missing.any() else block


def _pack_block(block: np.ndarray, key_indices: list[int]) -> bytes:
    run_starts = np.flatnonzero(
        np.append(True, np.diff(block[key_indices]).any(axis=0))
    )
    run_lengths = np.diff(run_starts, append=block.shape[1])
    return pickle.dumps(
        (
            key_indices,
            block[np.ix_(key_indices, run_starts)],
            run_lengths,
            np.delete(block, key_indices, axis=0),
        )
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for cell in (cell for batch in batches for cell in batch.column(0)):
        key_indices, keys, run_lengths, values = pickle.loads(cell.as_buffer())
        block = np.empty((width, run_lengths.sum()))
        block[key_indices], block[np.delete(np.arange(width), key_indices)] = (
            keys.repeat(run_lengths, axis=1),
            values,
        )
        yield block


def _merge_summaries(
    summaries: Iterator[Summary], merge: Callable[[Summary, Summary], Summary]
) -> Iterator[pa.RecordBatch]:
    first = next(summaries, None)
    if first is not None:
        merged = functools.reduce(merge, summaries, first)
        yield pa.record_batch([pa.array([pickle.dumps(merged)])], names=["summary"])
