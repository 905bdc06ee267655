from decimal import Decimal
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tallyworks import workspace
from tallyworks.session import session_settings
from tallyworks.sources.catalog import SCHEMAS, read_table
from tallyworks.sources.csv import load_tables, read_csv, read_lines
from tallyworks.sources.footers import SchemaError
from tests.support.compare import assert_rows

CSV = 'whole,real,the text,empty\n1,6.5,"a, ""b""",NA\nN/A,2,85%,\n-3,null,None,""\n'


def test_csv_type_inference_ignores_missing_values(spark, tmp_path):
    (tmp_path / "answers.csv").write_text(CSV)
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("real", "double"),
        ("the text", "string"),
        ("empty", "double"),
    ]
    assert_rows(
        df, [(1, 6.5, 'a, "b"', None), (None, 2.0, "85%", None), (-3, None, None, None)]
    )


def test_read_csv_matches_pandas_on_messy_input(spark, tmp_path):
    lines = [
        "id,passed,score,note",
        "1234567890123456789,True,NaN,NULL",
        "1234567890123456788,false,2.5,x",
        "7,TRUE",
    ]
    (tmp_path / "marks.csv").write_text("\n".join(lines))
    pandas_df = pd.read_csv(tmp_path / "marks.csv")
    spark_df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in spark_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "string",
    ]
    assert_rows(
        spark_df,
        pandas_df.astype(object).where(pandas_df.notna(), None).to_numpy().tolist(),
    )


def test_read_csv_preserves_oversized_integers_and_raises_on_extra_values(
    spark, tmp_path
):
    (tmp_path / "long_ids.csv").write_text("id\n9223372036854775808\n1\n")
    (tmp_path / "long_row.csv").write_text("a,b\n1,2\n3,4,5\n")
    assert_rows(
        read_csv(spark, str(tmp_path / "long_ids.csv")),
        [("9223372036854775808",), ("1",)],
    )
    with pytest.raises(SparkRuntimeException, match="beyond its last heading: 5"):
        read_csv(spark, str(tmp_path / "long_row.csv"))


def test_rows_violating_schema_are_rejected_with_reason(spark, tmp_path):
    (tmp_path / "marks.csv").write_text(
        "id,attendance\n1, NA\n2,85%\n3, 85 \n4\n5,1,2\n"
    )
    tables = load_tables(spark, str(tmp_path), {"marks": "id bigint, attendance int"})
    assert_rows(tables["marks"], [(1, None), (3, 85), (4, None)])
    rejected = [
        ("2", "85%", "attendance is not a valid int", "2,85%"),
        ("5", "1", "too many values", "5,1,2"),
    ]
    assert_rows(tables["marks_rejected"].drop("file_name"), rejected)


def test_csv_schema_selects_columns_by_name(spark, tmp_path):
    (tmp_path / "answers.csv").write_text(CSV)
    assert_rows(
        read_csv(spark, str(tmp_path), "real string, whole int"),
        [("6.5", 1), ("2", None), (None, -3)],
    )


def test_load_tables_renames_trims_and_casts_columns(spark, tmp_path):
    (tmp_path / "cafe_products.csv").write_text(
        "Unit Cost,Extra,ProductID,Product_Name\n 1.5,x,1, Sen \nNA,x,2, \n"
    )
    tables = load_tables(
        spark, str(tmp_path), {"cafe_products": SCHEMAS["cafe_products"]}
    )
    assert_rows(tables["cafe_products"], [(1, "Sen", Decimal("1.50")), (2, None, None)])
    with pytest.raises(SchemaError, match="no heading for store_id, store_name, city"):
        load_tables(spark, str(tmp_path), {"cafe_products": SCHEMAS["cafe_stores"]})


def test_read_lines_preserves_line_numbers_across_partitions(
    spark, tmp_path, as_if_large
):
    files = {
        "long.csv": [f"{-n},x" for n in range(300)],
        "short.csv": ["a,b", "", '"cut'],
    }
    (tmp_path / "uploads").mkdir()
    for name, lines in files.items():
        (tmp_path / "uploads" / name).write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        read_lines(spark, str(tmp_path / "uploads")).write.parquet(
            str(tmp_path / "student_csv_lines.parquet")
        )

    lines_df = read_table(spark, str(tmp_path), "student_csv_lines")
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(
        lines_df.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "raw_line"
        ),
        expected,
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT '1' AS store_id, 'Lake' AS store_name").write.parquet(
        str(tmp_path / "cafe_stores.parquet")
    )
    error_pattern = "store_id should be bigint but is string in .*parquet; city should be string but is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        read_table(spark, str(tmp_path), "cafe_stores")


def test_output_location_defaults_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            assert workspace.resolve_output_location(spark, None).startswith(
                str(tmp_path)
            )


def test_cluster_session_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_spark)
