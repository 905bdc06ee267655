"""Corpus table readers and DataFrame utilities shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import find_hot_keys, salted_join
from tallyworks.session import session_settings
from tallyworks.workspace import get_shared_folder

# Non-null composite key shared by rows with the same id and text. See :func:`document_key`.
DOCUMENT_KEY_COLUMNS = ["key_id", "key_hash"]

_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch_folders")


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic) or ``benchmark``."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def read_corpus_stream(spark: SparkSession, source: str, n_batches: int) -> DataFrame:
    """Read ``documents`` as a stream, splitting the existing files into about ``n_batches`` micro-batches."""
    docs = read_corpus_table(spark, source)
    options = {
        "maxFilesPerTrigger": max(-(-len(docs.inputFiles()) // n_batches), 1),
        "maxFileAge": "36500d",
    }
    # Spark can only stream a single file through a glob; the braces turn the exact file name into one.
    return (
        spark.readStream.schema(docs.schema)
        .options(**options)
        .parquet(f"{source}/{{documents.parquet}}")
    )


def document_key() -> list[Column]:
    """Return key columns that identify a document even if ids are null or shared by different texts."""
    return [
        F.coalesce("doc_id", F.lit(0)).cast("long").alias(DOCUMENT_KEY_COLUMNS[0]),
        F.xxhash64("doc_id", "text").alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def stored(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet in the cluster's shared folder and read it back.

    Like a checkpoint, the result survives executor loss, but it is also compressed and supports column pruning.
    Spark cleans up the upstream shuffle files as soon as the write completes.
    """
    folder = (
        f"{get_shared_folder(df.sparkSession)}/tallyworks-scratch/{uuid.uuid4().hex}"
    )
    _SCRATCH_FOLDERS.get([]).append(folder)
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            folder, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`stored` wrote inside the block. They must not be read afterwards."""
    folders: list[str] = []
    reset_token = _SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(reset_token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), folders):
            path.getFileSystem(hadoop_conf).delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` with :func:`stored` and delete its intermediate tables."""
    outer_folders = _SCRATCH_FOLDERS.get([])
    with scratch_released(spark):
        result = stored(compute())
        outer_folders.append(_SCRATCH_FOLDERS.get().pop())
    return result


def balanced_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_key: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key, salting the hot keys found in ``key_source`` (default: ``df``)."""
    return salted_join(
        df,
        lookup_df,
        join_key,
        row_key,
        find_hot_keys(df if key_source is None else key_source, join_key),
        how,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for at most ``max_examples`` ids, sampled by id hash.

    Null labels and labels without a matching document are ignored. Conflicting labels for an id resolve to 1.
    """
    doc_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
