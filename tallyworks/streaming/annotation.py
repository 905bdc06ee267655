"""Incrementally update the BIO-tagged dataset from newly crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.entities import add_bio_tags, find_entities
from tallyworks.plans.legal.annotation import (
    FETCH_ORDER,
    LEGAL_PATTERNS,
    clean_documents,
    get_latest_pages,
    read_gazetteer,
)
from tallyworks.sources.catalog import read_stream
from tallyworks.sources.store import Release
from tallyworks.streaming.runner import run_stream


def stream_legal_annotation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Annotate crawled pages that are new or newer than their stored version, and upsert them by URL.

    A page without text is stored as a tombstone with no tokens, so a late-arriving older fetch cannot overwrite it.
    Tombstones are excluded from the returned dataset.
    """
    gazetteer = read_gazetteer(spark, source)

    def annotate_batch(pages: DataFrame, release: Release) -> None:
        documents = clean_documents(
            _filter_new_or_updated_pages(pages, release), keep_empty=True
        )
        tagged_df = add_bio_tags(
            find_entities(documents, "page_id", LEGAL_PATTERNS, gazetteer)
        )
        records = tagged_df.select(
            "url", "page_id", "fetched_at", "tokens", "tags", "n_entities"
        )
        release.upsert("documents", records, ["url"])

    pages = read_stream(spark, source, "legal_pages", files_per_batch)
    return (
        run_stream(pages, output, annotate_batch)
        .read("documents")
        .filter("size(tokens) > 0")
    )


def _filter_new_or_updated_pages(pages: DataFrame, release: Release) -> DataFrame:
    if "documents" not in release.tables:
        return get_latest_pages(pages)
    stored_df = release.read(
        "documents", matching=pages.select("url"), without=["tokens", "tags"]
    )
    version = F.struct(*FETCH_ORDER)
    return (
        get_latest_pages(pages)
        .join(stored_df.select("url", version.alias("stored_version")), "url", "left")
        .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
        .drop("stored_version")
    )
