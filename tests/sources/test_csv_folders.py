"""Test loading folders of CSV exports. The files are synthetic, and some are intentionally malformed."""

import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyworks.operators.checks import DataQualityError
from tallyworks.session import session_settings
from tallyworks.sources import csv_scan
from tallyworks.sources.csv import load_folder, load_tables, read_csv
from tallyworks.sources.footers import SchemaError
from tallyworks.sources.store import latest_release
from tallyworks.workspace import pinned
from tests.support.compare import assert_rows
from tests.support.plans import largest_partition_share

SALES_SCHEMA = "quantity int, price int"


@pytest.fixture
def folder(tmp_path):
    def write_files(**files):
        (tmp_path / "sales.csv").mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / "sales.csv" / name).write_bytes(text.encode())
        return str(tmp_path / "sales.csv")

    return write_files


def test_resolves_columns_from_each_file_header(spark, folder, tmp_path):
    path = folder(
        a="quantity,price\n2,30000\n",
        b='\ufeffPrice,quantity,,quantity\r\n50000,1,x,5" disk\r\n',
    )
    combined_df = read_csv(spark, path)
    assert combined_df.columns == ["quantity", "price", "Unnamed: 2", "quantity.1"]
    assert_rows(combined_df, [(2, 30000, None, None), (1, 50000, "x", '5" disk')])

    with pytest.raises(
        SchemaError, match="sales.csv/b has no heading for quantity, or more than one"
    ):
        load_tables(spark, str(tmp_path), {"sales": SALES_SCHEMA})
    folder(b="price,quantity\n50000,1\n")
    assert_rows(
        load_tables(spark, str(tmp_path), {"sales": SALES_SCHEMA})["sales"],
        [(2, 30000), (1, 50000)],
    )
    with pytest.raises(SchemaError, match="sales.csv/c has no heading for price"):
        read_csv(spark, folder(c="quantity\n7\n"), SALES_SCHEMA)


def test_detects_extra_value_after_empty_extra_field(spark, folder, tmp_path):
    with pytest.raises(
        SparkRuntimeException,
        match="sales.csv/a: A row has a value beyond its last heading: ,99",
    ):
        read_csv(spark, folder(a="quantity,price\n1,2\n3,4,,99\n"))
    rejected_df = load_tables(spark, str(tmp_path), {"sales": SALES_SCHEMA})[
        "sales_rejected"
    ]
    assert_rows(
        rejected_df.select("reject_reason", "raw_record"),
        [("too many values", "3,4,,99")],
    )


def test_reads_multiline_file_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices('ab\n\n\r",é ', k=rng.choice([1, 5, 40]))))
        for i in range(600)
    ]
    rows[300] = (300, "longer than several splits\n" * 200)
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "the\nnote"), *rows])

    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        notes_df = read_csv(spark, str(tmp_path / "notes.csv"), multi_line=True)
    assert notes_df.columns == ["id", "the\nnote"]
    assert_rows(notes_df, rows)
    assert largest_partition_share(notes_df) < 0.2


def test_load_folder_publishes_quarantine_and_overwrites_on_rerun(
    spark, folder, tmp_path, monkeypatch
):
    mixed_csv = 'id,note\n1," NA\r\n"\n2,""\n3\n4,x,,\nfive,x\n6,"a"b"c"\n'
    path = folder(a=mixed_csv, b='note\n"x\ny"\n', c="note,id\n", d="")
    for _ in range(2):
        release = load_folder(
            spark, path, "id int, note string", f"{tmp_path}/loaded", key=["id"]
        )

    rejected = [
        (3, "bad_shape", "3"),
        (4, "bad_shape", "4,x,,"),
        (None, "bad_value", "five,x"),
    ]
    rejected += [(None, "bad_quotes", '6,"a"b"c"'), (None, "missing_column", '"x\ny"')]
    assert_rows(
        release.read("quarantine").select("id", "status", "raw_record"), rejected
    )
    assert_rows(
        release.read("refused_files").selectExpr(
            "right(file_name, 2)", "missing_columns"
        ),
        [("/b", ["id"])],
    )

    monkeypatch.setattr(csv_scan, "MAX_RECORD_BYTES", 100)
    with pytest.raises(DataQualityError, match="never closed.*sales.csv/e"):
        load_folder(
            spark,
            folder(e='id,note\n7,"x\n' + "8,y\n" * 50),
            "id int, note string",
            f"{tmp_path}/loaded",
        )
    assert_rows(
        latest_release(spark, f"{tmp_path}/loaded").read("records"),
        [(1, " NA\r\n"), (2, None)],
    )


@pytest.mark.parametrize("split_bytes", ["150", "1000000"])
def test_load_folder_scans_twice_regardless_of_split_size(
    spark, folder, monkeypatch, split_bytes
):
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        csv_scan, "pinned", lambda df: pinned(df.mapInArrow(count_lines, df.schema))
    )
    rows = [(i, "two\r\n\nparagraphs" * (i % 4) or None) for i in range(30)] + [
        (30, "\n" * 400)
    ]
    text = "id,note\r\n" + "".join(f'{i},"{note or ""}"\r\n' for i, note in rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        release = load_folder(
            spark, folder(a=text, b="note,id\n"), "id int, note string", None
        )

    assert_rows(release.read("records"), rows)
    assert release.read("quarantine").isEmpty()
    assert lines_read.value == 2 * (text.count("\n") + 1)


@pytest.mark.parametrize(
    "heading", ["note", '"no' + "\n" * 60 + 'te"'], ids=["on one line", "across splits"]
)
def test_handles_blank_duplicate_and_truncated_lines_with_any_header(
    spark, folder, tmp_path, at_any_size, heading
):
    path = folder(
        a=f'\n \r\n\r\nid,{heading}\r\n1,x\n\n1,x\n,\n2,"cut\r\n\noff\r\n',
        b=" \n\r\n",
        c="",
    )
    (tmp_path / "sales.csv" / "d").write_bytes(
        "id,café,note\r\n3,,y\r\n".encode("latin-1")
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "32",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, settings):
        release = load_folder(spark, path, "id int, note string", None)

    assert_rows(release.read("records"), [(1, "x"), (1, "x"), (None, None), (3, "y")])
    assert_rows(
        release.read("quarantine").select("status", "raw_record"),
        [("bad_quotes", '2,"cut\r\n\noff')],
    )
    assert release.read("refused_files").isEmpty()
