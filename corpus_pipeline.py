"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the session, the previous stage's output, and the source directory containing ``labels`` and
``benchmark``. All stages but the last preserve the input schema, so extra columns pass through. Null text is treated
as empty, text is never truncated, null and duplicate ids are allowed, and empty input produces empty output. Stages
that pass text to Python workers cap the session's Arrow batch size so that all five can run on the same small
executors; :func:`run` restores that setting.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.corpus import (
    read_corpus_table,
    scratch_released,
    materialize_with_cleanup,
)
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.quality import drop_low_quality, fit_quality_model
from tallyworks.llm.queries import END_OF_DOCUMENT
from tallyworks.llm.subwords import SubwordEncoder
from tallyworks.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from tallyworks.llm.token_shards import token_manifest, write_token_shards
from tallyworks.session import session_settings
from tallyworks.workspace import resolve_output_location


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if none are labelled."""
    use_small_batches(spark)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents sharing 80% of their five-word shingles and keep one row with the smallest id per cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source in proportion to the square root of its size. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs).select("document.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``output`` in mix order and return a manifest of locations and checksums."""
    use_small_batches(spark)
    location = resolve_output_location(spark, output)
    write_token_shards(
        docs, location, SubwordEncoder(), END_OF_DOCUMENT, keep_order=True
    )
    return token_manifest(spark, location)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read.

    A stage's intermediate tables are deleted when it finishes; stage outputs are deleted once token ids are written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, export_stage) = STAGES
    batch_conf = {
        BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    }
    with session_settings(spark, batch_conf), scratch_released(spark):
        for _, stage in filter_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return export_stage(spark, docs, sf_dir, output)
