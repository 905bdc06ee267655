"""Text extraction, cleaning, tokenisation and entity tagging for legal documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.html import body_text
from tallyworks.operators.entities import (
    Gazetteer,
    add_bio_tags,
    build_entity_index,
    extract_entity_spans,
    find_entities,
    normalize_phrases,
)
from tallyworks.operators.revisions import build_revision_history
from tallyworks.operators.sizing import spread
from tallyworks.operators.snapshots import get_latest_per_key
from tallyworks.operators.text import html_to_text, normalize_text, tokenize
from tallyworks.sources.catalog import read_table
from tallyworks.sources.datasets import write_bio_dataset
from tallyworks.sources.store import publish

# Dates like 5/11/2020, document numbers like 15/2020/NĐ-CP, and articles like Điều 12.
LEGAL_PATTERNS = {
    "DATE": ("[0-9]{1,2}", "/", "[0-9]{1,2}", "/", "[0-9]{4}"),
    "DOCNO": ("[0-9]+", "/", "[0-9]{4}", "/", "[A-ZĐ]+", "-", "[A-ZĐ]+"),
    "ARTICLE": ("Điều", " [0-9]+"),
}

# Sort columns that determine the latest fetch of each URL.
FETCH_ORDER = ("fetched_at", "page_id")


def legal_page_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and plain text of every successfully fetched page."""
    pages = filter_successful_fetches(read_table(spark, source, "legal_pages"))
    return html_to_text(spread(pages.select("page_id", "url", "html")))


def legal_clean_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the normalised text of each URL's latest page, dropping documents that are empty after cleaning."""
    documents = clean_documents(
        get_latest_pages(read_table(spark, source, "legal_pages"))
    )
    return documents.selectExpr(
        "page_id", "url", "clean_text", "length(clean_text) AS n_chars"
    )


def legal_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokenise the cleaned documents into words and punctuation marks, with their offsets."""
    return tokenize(legal_clean_documents(spark, source), "page_id")


def legal_entity_spans(spark: SparkSession, source: str) -> DataFrame:
    """Extract dates, document numbers, articles and gazetteer organisations, places and laws from cleaned documents."""
    return extract_entity_spans(_annotate_documents(spark, source), "page_id")


def legal_entity_index(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct entity with its mention count, document count and most frequent spelling.

    Gazetteer phrases that were never tagged are also included.
    """
    gazetteer_phrases = normalize_phrases(
        read_table(spark, source, "legal_gazetteer"), "phrase", "entity_label"
    )
    return build_entity_index(
        legal_entity_spans(spark, source), "page_id", gazetteer_phrases
    )


def legal_bio_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each cleaned document's tokens and BIO tags as an NER training dataset."""
    return write_bio_dataset(
        add_bio_tags(_annotate_documents(spark, source)), output, file_format
    )


def legal_crawl_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the outcome of each fetch (failed, new, unchanged or amended) and how much the text changed."""
    pages = read_table(spark, source, "legal_pages")
    fetches = pages.withColumn(
        "html", F.expr("IF(http_status = 200, html, NULL)")
    ).drop("http_status")
    history = build_revision_history(
        clean_documents(fetches, keep_empty=True), "page_id", "url", FETCH_ORDER
    )
    with publish(spark, output) as release:
        return release.write("crawl_history", history)


def filter_successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter("http_status = 200 AND html IS NOT NULL").drop("http_status")


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch per URL. Deduplicating first avoids parsing superseded pages."""
    return get_latest_per_key(filter_successful_fetches(pages), ["url"], FETCH_ORDER)


def clean_documents(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    texts = spread(pages).withColumn("text", body_text("html")).drop("html")
    return normalize_text(texts, "text", keep_empty=keep_empty)


def read_gazetteer(spark: SparkSession, source: str) -> Gazetteer:
    return Gazetteer.of(
        read_table(spark, source, "legal_gazetteer"), "phrase", "entity_label"
    )


def _annotate_documents(spark: SparkSession, source: str) -> DataFrame:
    documents = legal_clean_documents(spark, source).drop("n_chars")
    return find_entities(
        documents, "page_id", LEGAL_PATTERNS, read_gazetteer(spark, source)
    )
