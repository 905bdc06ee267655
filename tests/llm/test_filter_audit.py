import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.llm.corpus import read_corpus_stream
from tallyworks.llm.filter_audit import audit_filters
from tallyworks.llm.queries import filter_interactions
from tallyworks.sources.store import Release
from tests.llm import plain
from tests.llm.texts import generate_text
from tests.support.compare import assert_rows

LABELS = [
    (9, 1, 0),
    (9, 1, None),
    (5, 0, 1),
    (3, 1, 1),
    (6, 1, 0),
    (None, 1, 1),
    (404, 1, 1),
]


@pytest.fixture
def arrive(frame, tmp_path):
    """Write the labels to a source directory and return a function that appends one file of documents to it."""
    frame("doc_id long, quality int, toxic int", LABELS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def append_documents(docs):
        docs = (
            frame("doc_id long, text string, source string", docs)
            if isinstance(docs, list)
            else docs
        )
        docs.coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")

    return append_documents


def test_duplicate_with_smaller_id_retracts_canonical_document_exactly_once_after_crash(
    spark, arrive, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped between the state and the counters")

    text = generate_text("shared", 60)
    first_batch = [
        (9, text, "web"),
        (9, text, "news"),
        (12, text, "web"),
        (4, "SHORT #", "web"),
    ]
    second_batch = [(5, text, "books"), (20, "SHORT #", "news"), (4, "SHORT #", None)]
    arrive(first_batch)
    assert_rows(
        filter_interactions(spark, str(tmp_path), f"{tmp_path}/audit"),
        plain.filter_report(first_batch, LABELS),
    )

    arrive(second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "write", fail_write)
        filter_interactions(spark, str(tmp_path), f"{tmp_path}/audit")
    report_df = filter_interactions(spark, str(tmp_path), f"{tmp_path}/audit")
    assert_rows(report_df, plain.filter_report(first_batch + second_batch, LABELS))


def test_handles_edge_case_rows_in_batches_with_descending_ids(
    spark, arrive, odd_documents, tmp_path, as_if_large
):
    arrive(odd_documents.filter("doc_id >= 1"))
    arrive(odd_documents.filter("doc_id < 1 OR doc_id IS NULL"))
    expected = plain.filter_report(
        odd_documents.select("doc_id", "text", "source").collect(), LABELS
    )
    assert_rows(filter_interactions(spark, str(tmp_path)), expected)


def test_empty_input_returns_empty_report(spark, arrive, no_documents, tmp_path):
    arrive(no_documents)
    assert filter_interactions(spark, str(tmp_path)).isEmpty()


def test_custom_filters_pass_on_null_and_cannot_change_within_audit(
    spark, arrive, tmp_path
):
    arrive([(1, "spam", "web"), (2, "spam", "web"), (3, None, "web")])
    inputs = read_corpus_stream(spark, str(tmp_path), 1), spark.read.parquet(
        f"{tmp_path}/labels.parquet"
    )
    report_df = audit_filters(
        *inputs, f"{tmp_path}/audit", {"S": F.col("text") == "spam"}, copies="C"
    )

    expected = [("SC", 1, 2, 3), ("SC", 2, 0, 1), ("CS", 1, 1, 1), ("CS", 2, 1, 3)]
    assert_rows(
        report_df.select("filter_order", "step", "removed", "shapley"), expected
    )
    with pytest.raises(ValueError, match="filters SC"):
        audit_filters(*inputs, f"{tmp_path}/audit")


def test_sample_corpus_matches_reference(spark, sample):
    docs = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    labels = pq.read_table(f"{sample}/labels.parquet")
    docs, labels = (list(zip(*table.to_pydict().values())) for table in (docs, labels))
    assert_rows(filter_interactions(spark, sample), plain.filter_report(docs, labels))
