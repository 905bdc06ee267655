import pytest

from tallyworks.sources import store
from tallyworks.sources.store import latest_release, publish
from tests.support.compare import assert_rows


def test_failed_job_preserves_previous_tables_and_state(spark, tmp_path):
    with publish(spark, tmp_path) as release:
        release.write("numbers", spark.range(2))
        release.state["run"] = 1
    with pytest.raises(RuntimeError), publish(spark, tmp_path) as release:
        release.write("numbers", spark.range(5))
        release.state["run"] = 2
        raise RuntimeError

    published = latest_release(spark, tmp_path)
    assert_rows(published.read("numbers"), [(0,), (1,)])
    assert published.state == {"run": 1}


def test_publish_does_not_modify_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with publish(spark, tmp_path) as release:
        first_df = release.write("numbers", spark.range(2))
    with publish(spark, tmp_path) as release:
        release.write("numbers", spark.range(3))

    assert (
        first_df.count(),
        latest_release(spark, tmp_path).read("numbers").count(),
    ) == (2, 3)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), publish(spark, tmp_path), publish(
        spark, tmp_path
    ) as inner_release:
        inner_release.state["winner"] = "quicker"
    assert latest_release(spark, tmp_path).state == {"winner": "quicker"}


def test_upserts_keep_latest_row_per_key_after_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    expected = {}
    for changes in ({1: "a", None: "b"}, {1: None, 2: "c"}, {None: "d"}, {}, {2: "e"}):
        with publish(spark, tmp_path) as release:
            release.upsert(
                "table", frame("key int, value string", changes.items()), ["key"]
            )
        expected |= changes
        assert_rows(latest_release(spark, tmp_path).read("table"), expected.items())
        assert len(release.tables["table"]["folders"]) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    oldest_folders = set()
    for batch_no, n_rows in enumerate((20_000, 1, 2, 3, 4)):
        with publish(spark, tmp_path) as release:
            release.upsert(
                "table",
                spark.range(n_rows).selectExpr("id", f"{batch_no} AS value"),
                ["id"],
            )
        oldest_folders.add(release.tables["table"]["folders"][0])
    assert (len(oldest_folders), len(release.tables["table"]["folders"])) == (1, 2)
    assert_rows(release.read("table").groupBy("value").count(), [(0, 19_996), (4, 4)])


def test_compaction_preserves_all_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    for batch_no, n_folders in enumerate((1, 1, 2, 1, 2)):
        with publish(spark, tmp_path) as release:
            assert_rows(
                release.append("log", spark.range(batch_no, batch_no + 1)),
                [(batch_no,)],
            )
        assert len(release.tables["log"]["folders"]) == n_folders
    assert_rows(latest_release(spark, tmp_path).read("log"), spark.range(5).collect())


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="numbers"):
        latest_release(spark, tmp_path).read("numbers")
