"""Test that Python worker memory does not grow with the number of documents per task."""

import datetime
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.functions import unicode
from tallyworks.operators.entities import extract_entity_spans, find_entities
from tallyworks.plans.legal import annotation
from tallyworks.session import session_settings
from tallyworks.streaming import annotation as annotation_stream
from tests.support.tables import write_source

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def crawl(spark, tmp_path):
    """Yield a source with one synthetic page, with the session's Arrow batch byte limit unset."""
    page = (
        1,
        "https://laws.example/1",
        datetime.datetime(2025, 10, 1, 12),
        200,
        "<p>Điều 1</p>",
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        spark.conf.unset(BATCH_BYTES_SETTING)
        yield write_source(tmp_path, {"legal_pages": [page]})


def largest_batch_mb(spark):
    """Return the largest Arrow batch size, in MB, when one task sends 10 MB of text to Python."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    return (
        texts_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        / 1e6
    )


def test_streaming_annotation_limits_arrow_batch_size(spark, crawl, monkeypatch):
    batch_sizes_mb = []

    def clean_and_measure(pages_df, **kwargs):
        documents_df = annotation.clean_documents(pages_df, **kwargs)
        batch_sizes_mb.append(largest_batch_mb(documents_df.sparkSession))
        return documents_df

    monkeypatch.setattr(annotation_stream, "clean_documents", clean_and_measure)
    assert annotation_stream.stream_legal_annotation(spark, crawl).first().tags == [
        "B-ARTICLE",
        "I-ARTICLE",
    ]
    assert max(batch_sizes_mb) < 2.5


def test_entity_extraction_limits_arrow_batch_size(spark, frame, crawl):
    documents_df = frame("id int, clean_text string", [(1, "Điều 1")])
    gazetteer = annotation.read_gazetteer(spark, crawl)
    spans_df = extract_entity_spans(
        find_entities(documents_df, "id", annotation.LEGAL_PATTERNS, gazetteer), "id"
    )
    assert [span.entity_text for span in spans_df.collect()] == ["Điều 1"]
    assert largest_batch_mb(spark) < 2.5


def test_normalize_nfc_does_not_materialize_whole_batch_as_python_strings(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: lambda func: func)
    texts = pa.array(["e\N{COMBINING ACUTE ACCENT} " * 500, None, ""] * 1_000)
    tracemalloc.start()
    try:
        normalized = unicode.normalize_nfc(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        normalized.to_pylist()
        == ["\N{LATIN SMALL LETTER E WITH ACUTE} " * 500, None, ""] * 1_000
    )
    assert peak_bytes < texts.nbytes / 4
    assert len(unicode.normalize_nfc(texts[:0])) == 0
