"""Store token ids in ORC shards, in ascending ``doc_id`` order or in input order.

ORC compresses the ids with integer run-length encoding. Each file consists of stripes that tasks read in
parallel. Each stripe has a row index and a Bloom filter on ``doc_id``, so document lookups can skip
irrelevant stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import RaggedArray, run_offsets
from tallyworks.llm.subwords import SubwordEncoder
from tallyworks.llm.tasks import iter_text_chunks
from tallyworks.session import broadcast_with_code

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard string, offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard string, shard_start long"
# Use the smallest stride that ORC allows, because each row is a whole document.
_ROW_INDEX_STRIDE = 1_000


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: SubwordEncoder,
    eos_id: int,
    stripe_bytes: int = 16 * 2**20,
    keep_order: bool = False,
) -> None:
    """Tokenize each row, append ``eos_id``, and write one file per ``doc_id`` range to a new ``path``.

    A null or empty text encodes to ``eos_id`` alone. Duplicate rows are kept, rows with the same id are ordered by
    text hash, and null ids sort last. The small table of shard offsets is written last, so the output of an
    interrupted write can't be read. Texts are never truncated, other columns are ignored, and empty input produces
    an empty export.

    With ``keep_order``, the documents are not sorted or shuffled. Rows stay in partition order or, for file
    sources, in file name order.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, token_offset = None, 0
        for batch in _split_by_shard(batches):
            shard, token_offset = batch["shard"][0], (
                token_offset if batch["shard"][0] == shard else 0
            )
            for texts in iter_text_chunks(batch["text"]):
                ids = broadcast_encoder.value.encode(texts, eos_id)
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                metadata = {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "offset": token_offset + ids.offsets[:-1],
                }
                yield pa.record_batch(
                    metadata | {"n_tokens": ids.lengths, "ids": ids.to_arrow()}
                )
                token_offset += len(ids.values)

    df = docs.select(F.col("doc_id").cast("long"), "text")
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = (
        _shard_by_input_split(df) if keep_order else _shard_by_id_range(df)
    ).mapInArrow(encode, _DOCUMENTS_SCHEMA)
    encoded.write.options(**orc_options).orc(f"{path}/documents")

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every exported row.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    # Small enough to broadcast: one row per file.
    shards = F.broadcast(spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"))
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read_documents(spark, path)
        .join(shards, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read back all token ids and return each document's offset, length and CRC-32 (of little-endian uint32 ids)."""
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", _crc32("ids").alias("ids_crc32")
    )


def _shard_by_id_range(df: DataFrame) -> DataFrame:
    # Duplicate rows are interchangeable, so the source partition id can act as a salt to spread them across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("shard", _zero_pad(F.spark_partition_id()))


def _shard_by_input_split(df: DataFrame) -> DataFrame:
    """Name shards by input file and block offset to preserve order, since Spark reads files in size order."""
    name_parts = (
        F.input_file_name(),
        _zero_pad(F.input_file_block_start()),
        _zero_pad(F.spark_partition_id()),
    )
    return df.withColumn("shard", F.concat_ws(" ", *name_parts))


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 15, "0")


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = run_offsets(batch["shard"].dictionary_encode().indices.to_numpy())
        yield from (batch[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")


def _crc32(column: str) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.from_arrow(id_lists)
        return pa.array(
            np.fromiter(
                (zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))),
                np.int64,
            )
        )

    return F.arrow_udf(compute_checksums, "long")(column)
