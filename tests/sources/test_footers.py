import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyworks.operators.checks import DataQualityError
from tallyworks.plans.cafe.customers import rfm_segmentation
from tallyworks.sources import footers
from tallyworks.sources.deliveries import publish_delivery, read_published_rows
from tallyworks.sources.store import latest_release
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan

SCHEMA = "id bigint, name string"


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=1)


@pytest.mark.parametrize("without_job", [32, 0])
def test_footer_validation_matches_on_driver_and_executors(
    spark, tmp_path, monkeypatch, without_job
):
    monkeypatch.setattr(footers, "FOOTERS_WITHOUT_JOB", without_job)
    write(
        tmp_path / "long footer 100%",
        extra=[1.5] * 300,
        name=["a"] * 300,
        id=range(300),
    )
    write(tmp_path / "short", id=[1])
    write(tmp_path / "mistyped", id=pa.array([1], pa.uint64()), name=[2])
    (tmp_path / "cut").write_bytes((tmp_path / "short").read_bytes()[:-9])
    files = footers.input_files(spark.read.schema(SCHEMA).parquet(str(tmp_path)))

    errors_df = footers.find_schema_errors(spark, files, StructType.fromDDL(SCHEMA))

    expected = [("short", "name", "missing", None), ("cut", None, "unreadable", None)]
    expected += [
        ("mistyped", "id", "type", "uint64"),
        ("mistyped", "name", "type", "bigint"),
    ]
    assert_rows(
        errors_df.selectExpr(
            "substring_index(file_name, '/', -1)", "column_name", "fault", "stored"
        ),
        expected,
    )
    assert ("MapInArrow" in physical_plan(errors_df)) == (without_job == 0)


def test_schema_drift_reports_file_and_preserves_latest_release(
    spark, awkward_source, tmp_path
):
    source = shutil.copytree(awkward_source, tmp_path / "source")
    published_rows = rfm_segmentation(
        spark, str(source), tmp_path / "segments"
    ).collect()
    drifted_path = source / "cafe_order_details.parquet" / "001.parquet"
    pq.write_table(pq.read_table(drifted_path).drop_columns("unit_price"), drifted_path)

    with pytest.raises(
        footers.SchemaError,
        match=r"unit_price should be decimal\(12,2\) but is missing in .*/001",
    ):
        rfm_segmentation(spark, str(source), tmp_path / "segments")
    assert_rows(
        latest_release(spark, tmp_path / "segments").read("customer_segments"),
        published_rows,
    )


def test_publish_delivery_is_atomic_and_idempotent(spark, tmp_path):
    def try_publish(name):
        return publish_delivery(
            spark, str(tmp_path / name), SCHEMA, f"{tmp_path}/release"
        ).status

    write(tmp_path / "monday" / "a", id=[1], name=["one"])
    write(tmp_path / "tuesday" / "a", id=[2], name=["two"])
    write(tmp_path / "tuesday" / "late" / "b", id=[3])
    assert [try_publish(name) for name in ("monday", "tuesday", "monday")] == [
        "published",
        "refused",
        "published",
    ]
    assert_rows(read_published_rows(spark, f"{tmp_path}/release", SCHEMA), [(1, "one")])

    write(tmp_path / "tuesday" / "late" / "b", name=["three"], id=[3])
    assert try_publish("tuesday") == "published"
    write(tmp_path / "monday" / "b", id=[4], name=["four"])
    with pytest.raises(DataQualityError, match="has 2 files, but was published with 1"):
        try_publish("monday")
    assert_rows(
        read_published_rows(spark, f"{tmp_path}/release", SCHEMA),
        [(1, "one"), (2, "two"), (3, "three")],
    )
