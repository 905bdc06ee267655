from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tallyworks.llm.corpus import read_corpus_table, stored
from tallyworks.llm.exact_duplicates import DigestIndex
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from tallyworks.session import session_settings
from tallyworks.workspace import get_shared_folder
from tests.llm import plain
from tests.llm.texts import generate_text
from tests.support.compare import assert_rows


def test_each_stage_processes_output_of_previous_stage(spark, data_dir):
    source = str(data_dir / "sf0.001")
    docs = read_corpus_table(spark, source)
    outputs = {}
    dtypes, schema = docs.dtypes, docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = stored(stage(spark, docs, source))
        outputs[name] = docs.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    labels, items = (
        pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in ("labels", "benchmark")
    )
    assert [ids["quality"][label["doc_id"]] for label in labels] == [
        label["quality"] for label in labels
    ]
    groups = plain.near_duplicates(
        [(row.doc_id, row.text) for row in outputs["quality"]], 5
    )
    assert (
        ids["quality"]
        > ids["near_dedup"]
        == Counter(doc_id for doc_id, _, _, is_kept in groups if is_kept)
    )
    uncontaminated_ids = Counter(
        row.doc_id
        for row in outputs["near_dedup"]
        if not list(plain.find_leaked_items(row.text, items))
    )
    assert ids["near_dedup"] > ids["decontamination"] == uncontaminated_ids
    assert set(outputs["mixing"]) < set(outputs["decontamination"])
    assert ids["token_ids"] == ids["mixing"]
    shuffled = (
        mix_sources(spark.createDataFrame(outputs["decontamination"], schema))
        .select("document.doc_id")
        .collect()
    )
    assert [
        (row.doc_id,) for row in sorted(outputs["token_ids"], key=lambda row: row.start)
    ] == shuffled


@pytest.mark.parametrize("rows", ["odd_documents", "no_documents"])
def test_pipeline_completes_and_cleans_up_on_edge_case_and_empty_input(
    spark, frame, request, tmp_path, rows
):
    docs = request.getfixturevalue(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        "doc_id long, quality int", [(6, 1), (8, 1), (1, 0), (None, 0)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    frame("item_id long, text string", [(1, generate_text("twice", 30))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    scratch_dir = Path(
        get_shared_folder(spark).removeprefix("file:"), "tallyworks-scratch"
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    paths_before = set(scratch_dir.glob("*"))

    manifest = sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert (set(scratch_dir.glob("*")), spark.conf.get(BATCH_BYTES_SETTING, None)) == (
        paths_before,
        None,
    )
    assert bool(manifest) != docs.isEmpty() and 6 not in {
        row.doc_id for row in manifest
    }
    assert [row.start for row in manifest[1:]] == [
        row.start + row.n_tokens for row in manifest[:-1]
    ]


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts = spark.range(100, numPartitions=1).selectExpr("repeat('a', 100000) AS text")
    with session_settings(spark, {BATCH_BYTES_SETTING: "123456"}):
        use_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "123456"
        spark.conf.unset(BATCH_BYTES_SETTING)
        use_small_batches(spark)
        batch_sizes = [
            row.n for row in texts.mapInArrow(count_batch_rows, "n long").collect()
        ]
    assert sum(batch_sizes) == 100
    assert max(batch_sizes) <= BATCH_BYTES // 100_000 + 1


def test_results_are_unchanged_by_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def run_stages(docs, index_name):
        mixed = mix_sources(docs).select("document.*")
        exported = corpus_pipeline.write_token_ids(spark, mixed, str(tmp_path))
        return exported, DigestIndex(spark, str(tmp_path / index_name)).deduplicate(
            docs
        )

    docs = spark.range(200, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id % 70) AS text", "id % 3 AS source"
    )
    spark.sparkContext.setLogLevel("OFF")
    retried = run_stages(docs.mapInArrow(fail_first_attempt, docs.schema), "retried")
    spark.sparkContext.setLogLevel("ERROR")
    for actual, expected in zip(retried, run_stages(docs, "steady")):
        assert_rows(actual, expected.collect())
