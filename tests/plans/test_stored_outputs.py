"""Tests for stored job outputs, reruns and handling of invalid input."""

import datetime
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tallyworks.operators.checks import DataQualityError
from tallyworks.operators.preparation import FittedPreprocessor
from tallyworks.plans.cafe import (
    customers,
    customers_sql,
    loading,
    loading_sql,
    sales,
    sales_sql,
)
from tallyworks.plans.gold import catalogue
from tallyworks.plans.students import features, intake
from tallyworks.sources.catalog import SCHEMAS, read_table
from tallyworks.sources.footers import SchemaError
from tallyworks.sources.store import latest_release
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import add_file, read_rows, run_sql, write_source

NOON = datetime.datetime(2025, 11, 1, 12)


def make_backup_row(item_id, backup_no, level, item_name):
    return (
        item_id,
        backup_no,
        level,
        NOON,
        item_name is None,
        item_name,
        None,
        None,
        None,
        None,
    )


def test_each_line_is_loaded_or_quarantined_once_after_rerun(
    spark, awkward_source, tmp_path
):
    for _ in range(2):
        results = intake.student_csv_ingest(spark, awkward_source, tmp_path).collect()
    release = latest_release(spark, tmp_path)
    lines = {
        line["line_id"]: line for line in read_rows(awkward_source, "student_csv_lines")
    }

    assert_rows(
        release.read("new_students"),
        [(row.line_id, *row[2:]) for row in results if row.status == "ok"],
    )
    rejected = [
        (lines[row.line_id], row.status) for row in results if row.status != "ok"
    ]
    expected = [
        (line["line_id"], line["file_name"], line["line_no"], line["raw_line"], reason)
        for line, reason in rejected
    ]
    assert_rows(release.read("quarantine"), expected)


def test_feature_table_is_stored_with_fitted_preprocessor(
    spark, awkward_source, tmp_path
):
    features_df = features.student_feature_table(spark, awkward_source, tmp_path)
    preprocessor = FittedPreprocessor.from_json(
        latest_release(spark, tmp_path).state["preparation"]
    )

    assert preprocessor.imputer.modes["access_to_resources"] == ""
    assert preprocessor.scaler.deviations["sleep_hours"] == 1
    assert len(preprocessor.feature_names) == 9 + len(features_df.first().dummies)


def test_load_normalizes_labels_and_records_reject_reasons(spark, tmp_path):
    price = Decimal(5)
    details = [
        (1, 1, 1, " Tea", 1, price),
        (2, 1, 1, "", None, price),
        (3, 1, 1, "", 1, None),
        (4, 9, 1, "", 1, price),
    ]
    orders = [(1, None, None, NOON, " ", "Cash ", NOON, None)]
    source = write_source(
        tmp_path / "source",
        {"cafe_orders": orders * 2, "cafe_order_details": details * 3},
    )

    loading.retail_tables_load(spark, source, tmp_path / "loaded")

    release = latest_release(spark, tmp_path / "loaded")
    assert release.tables.keys() == {
        *loading.PRIMARY_KEYS,
        "rejected_lines",
        "load_audit",
    }
    assert_rows(
        release.read("cafe_orders"),
        [(1, None, None, NOON, None, "Cash", NOON, None, 2, True)],
    )
    assert_rows(
        release.read("cafe_order_details"), [(1, 1, 1, "Tea", 1, price, 3, True)]
    )
    reasons = [(2, "no_quantity"), (3, "no_price"), (4, "unknown_order")]
    assert_rows(
        release.read("rejected_lines").select("detail_id", "reject_reason"), reasons
    )


@pytest.mark.parametrize("job", [loading.retail_tables_load, loading.sales_fact_build])
def test_duplicate_store_id_fails_job_before_publishing(spark, tmp_path, job):
    source = write_source(
        tmp_path / "source", {"cafe_stores": [(1, "Lake", None), (1, "Centre", None)]}
    )
    with pytest.raises(DataQualityError, match="store_id"):
        job(spark, source, tmp_path / "output")
    assert not latest_release(spark, tmp_path / "output").tables


def test_daily_summary_counts_each_order_once_across_runs(spark, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = datetime.datetime(2025, 9, 1)
    early, late = (
        [order for order in tables["cafe_orders"] if (order[6] < cutoff) == is_early]
        for is_early in (True, False)
    )
    source = write_source(tmp_path / "source", tables | {"cafe_orders": early})
    loading.sales_incremental_refresh(spark, source, tmp_path / "summary", batches=1)

    add_file(source, "cafe_orders", late)
    for _ in range(2):
        summary_df = loading.sales_incremental_refresh(
            spark, source, tmp_path / "summary", batches=2
        )
        assert_matches_sql(summary_df, source, loading_sql.DAILY_STORE_SALES)
    assert latest_release(spark, tmp_path / "summary").number == 3


def test_order_loaded_at_watermark_is_counted_once(spark, tmp_path):
    add_file(
        tmp_path,
        "cafe_order_details",
        [(i, i, 1, "Tea", 1, Decimal(5)) for i in range(3)],
    )
    for order_ids, expected in (((0, 1), 2), ((1, 2), 3), ((2,), 3)):
        add_file(
            tmp_path,
            "cafe_orders",
            [(i, None, 1, NOON, None, None, NOON, None) for i in order_ids],
        )
        assert (
            loading.sales_incremental_refresh(spark, str(tmp_path), tmp_path / "daily")
            .first()
            .n_orders
            == expected
        )


def copy_source_without_column(spark, source, target_dir, table, column):
    read_table(spark, source, table).drop(column).write.parquet(
        f"{target_dir}/{table}.parquet"
    )
    for other_table in SCHEMAS.keys() - {table}:
        (target_dir / f"{other_table}.parquet").symlink_to(
            Path(source, f"{other_table}.parquet")
        )
    return str(target_dir)


def test_cap_outliers_warns_on_missing_column(spark, awkward_source, tmp_path, caplog):
    source = copy_source_without_column(
        spark, awkward_source, tmp_path, "students", "tutoring_sessions"
    )
    assert features.cap_outliers(spark, source).columns == [
        "student_id",
        "hours_studied",
        "exam_score",
        "n_capped",
    ]
    assert "Skipping column tutoring_sessions" in caplog.text


@pytest.mark.parametrize(
    "job, table, column",
    [
        (features.student_feature_table, "students", "tutoring_sessions"),
        (customers.rfm_segmentation, "cafe_order_details", "unit_price"),
    ],
)
def test_missing_column_leaves_latest_release_unchanged(
    spark, awkward_source, tmp_path, job, table, column
):
    job(spark, awkward_source, tmp_path / "output")
    with pytest.raises(SchemaError, match=column):
        job(
            spark,
            copy_source_without_column(spark, awkward_source, tmp_path, table, column),
            tmp_path / "output",
        )
    assert latest_release(spark, tmp_path / "output").number == 1


@pytest.fixture(scope="module")
def stored_fact(spark, awkward_source, tmp_path_factory):
    fact_path = str(tmp_path_factory.mktemp("fact"))
    loading.sales_fact_build(spark, awkward_source, fact_path)
    return fact_path


def add_line_filter(sql, condition):
    return sql.replace(
        "WHERE quantity IS NOT NULL", f"WHERE {condition} AND quantity IS NOT NULL"
    )


@pytest.mark.parametrize(
    "report, sql",
    [
        (sales.sales_dashboard_refresh, sales_sql.OVERVIEW_PANELS),
        (sales.sales_decomposition_tree, sales_sql.DECOMPOSITION_TREE),
        (sales.channel_category_crosstab, sales_sql.CHANNEL_CATEGORY_CROSSTAB),
        (sales.monthly_sales_change, sales_sql.MONTHLY_CHANGE),
        (sales.city_sales_kpis, sales_sql.CITY_KPIS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_filtered_reports_from_raw_tables_and_stored_fact(
    spark, awkward_source, stored_fact, report, sql
):
    filters = {
        "order_date": {"low": "2025-03-05", "high": "2025-10-20"},
        "tier": ["Silver", "Gold"],
    }
    sql = add_line_filter(
        sql,
        "order_date BETWEEN '2025-03-05' AND '2025-10-20' AND trim(c.tier) IN ('Silver', 'Gold')",
    )
    assert len(run_sql(awkward_source, sql)) > 1
    for fact in (None, stored_fact):
        assert_matches_sql(
            report(spark, awkward_source, filters=filters, fact=fact),
            awkward_source,
            sql,
        )


def test_rfm_segmentation_filters_by_date_range(spark, awkward_source):
    sql = add_line_filter(
        customers_sql.CUSTOMER_SEGMENTS,
        "order_date BETWEEN '2025-03-05' AND '2025-10-20'",
    )
    sql = sql.replace("(SELECT max(order_date) FROM lines) + 1", "DATE '2025-10-21'")
    segments_df = customers.rfm_segmentation(
        spark, awkward_source, since="2025-03-05", as_of="2025-10-21"
    )
    assert_matches_sql(segments_df, awkward_source, sql)


def test_restores_from_incremental_backups_without_full_backup(spark, tmp_path):
    backups = [
        make_backup_row(*row)
        for row in (
            (1, 1, 1, "Ring"),
            (1, 2, 1, None),
            (2, 2, 1, "Bar"),
            (3, 2, 1, None),
        )
    ]
    source = write_source(tmp_path, {"gold_backups": backups})
    assert_rows(
        catalogue.gold_backup_restore(spark, source).select("item_id", "item_name"),
        [(2, "Bar")],
    )
    assert catalogue.gold_backup_increment(spark, source).isEmpty()


def test_first_full_backup_produces_only_inserts(spark, tmp_path):
    source = write_source(
        tmp_path,
        {
            "gold_backups": [
                make_backup_row(1, 1, 0, "Ring"),
                make_backup_row(2, 1, 0, "Bar"),
            ]
        },
    )
    assert Counter(
        row.change_type
        for row in catalogue.gold_backup_increment(spark, source).collect()
    ) == {"insert": 2}


def test_backup_increment_fails_on_duplicate_item_id(spark, tmp_path):
    source = write_source(
        tmp_path,
        {
            "gold_backups": [
                make_backup_row(1, 1, 0, "Ring"),
                make_backup_row(1, 1, 0, "Bar"),
            ]
        },
    )
    with pytest.raises(DataQualityError, match="item_id"):
        catalogue.gold_backup_increment(spark, source)
