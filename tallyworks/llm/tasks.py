"""Helpers for processing text batches and sorted groups in Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import chunk_slices, run_offsets

# Intermediate arrays are about 20 times the size of their text. This chunk size keeps them near the CPU cache size.
CHUNK_BYTES = 2**19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks for the rest of the session, unless a limit is already configured.

    Spark's default batch is 10,000 documents. Both the JVM and the Python worker hold several off-heap copies of
    it, and their allocators retain that memory through subsequent stages.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``limit`` bytes without splitting any text. Nulls are replaced with empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    for row_slice in chunk_slices(pc.binary_length(texts).to_numpy(), limit):
        yield texts[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, in chunks from :func:`iter_text_chunks`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, limit)]
        )

    # Mark the UDF nondeterministic so the optimiser does not copy it into filters on its result and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(text_col)


def to_struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group is split, yielding each table with its group offsets."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
        pending_batches = table[offsets[-1] :].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])
