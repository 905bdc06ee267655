import hashlib
import re

import pyarrow.parquet as pq

from tallyworks.llm.exact_duplicates import SORTED_SCAN_CONF, DigestIndex, text_digest
from tallyworks.llm.queries import exact_duplicate_groups
from tallyworks.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tallyworks.session import session_settings
from tests.llm import plain
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan


def test_digest_lowercases_only_ascii_letters(documents):
    normalized = {"ABC": "abc", "ÉTÉ İ 𠀧Z": "ÉtÉ İ 𠀧z", " a ": " a ", None: ""}
    expected = [
        (hashlib.sha256(text.encode()).hexdigest(),) for text in normalized.values()
    ]
    assert_rows(documents(enumerate(normalized)).select(text_digest()), expected)


def test_incremental_deduplication_prefers_indexed_documents_and_is_idempotent(
    spark, documents, tmp_path
):
    DigestIndex(spark, str(tmp_path), buckets=3).deduplicate(
        documents([(1, "Old"), (2, "old")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened = DigestIndex(spark, str(tmp_path), buckets=99)
    for _ in range(2):
        result_df = reopened.deduplicate(
            documents([(3, "OLD"), (4, "new"), (5, "New")])
        ).drop("text_sha256")
        assert_rows(result_df, [(3, 2, 1, False), (4, 5, 2, False), (5, 5, 2, True)])
    assert (reopened.buckets, reopened.entries().count()) == (3, 2)


def test_index_is_bucketed_sorted_and_joined_without_shuffle(spark, tmp_path):
    docs_df = spark.range(500).selectExpr("id AS doc_id", "string(id % 300) AS text")
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    result_df = index.deduplicate(docs_df)

    digests_per_file = [
        pq.read_table(file)["text_sha256"].to_pylist()
        for file in tmp_path.glob("run_*/*.parquet")
    ]
    assert [digests == sorted(digests) for digests in digests_per_file] == [True] * 3
    plan = physical_plan(
        index.unseen(docs_df.select(text_digest().alias("text_sha256")))
    )
    assert re.search("SortMergeJoin LeftAnti.*Bucketed: true", plan, re.DOTALL)
    assert plan.count(") Exchange") == 1
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_runs_use_tiered_compaction_and_only_new_data_is_sorted(spark, tmp_path):
    docs_df = spark.range(500).selectExpr("id AS doc_id", "string(id % 300) AS text")
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    assert_rows(
        index.deduplicate(docs_df, batches=5).filter("kept").select("doc_id"),
        zip(range(200, 500)),
    )
    with session_settings(spark, SORTED_SCAN_CONF):
        plan = physical_plan(
            index.unseen(docs_df.select(text_digest().alias("text_sha256")))
        )
    assert [
        len(re.findall(rf"\) {operator}\b", plan))
        for operator in ("SortMergeJoin", "Sort", "Exchange")
    ] == [2, 1, 1]

    index.compact(buckets=5)
    reopened = DigestIndex(spark, str(tmp_path))
    assert (reopened.buckets, reopened.entries().count()) == (5, 300)
    assert reopened.unseen(docs_df.select(text_digest().alias("text_sha256"))).isEmpty()


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, tmp_path, as_if_large
):
    index = DigestIndex(spark, str(tmp_path / "it's new"))
    assert index.deduplicate(no_documents).isEmpty()
    duplicates_df = (
        index.deduplicate(odd_documents)
        .filter("group_size > 1 OR NOT kept")
        .drop("text_sha256")
    )
    single_word_group = [(-5, 3, 2, False), (3, 3, 2, True)]
    empty_text_group = [(0, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False)]
    duplicate_row_group = [(6, 6, 3, True), (6, 6, 3, False), (None, 6, 3, False)]
    assert_rows(
        duplicates_df, single_word_group + empty_text_group + duplicate_row_group
    )


def test_sample_corpus_matches_sql_reference(spark, sample):
    assert_rows(
        exact_duplicate_groups(spark, sample),
        plain.query_documents(sample, EXACT_DUPLICATE_GROUPS),
    )
