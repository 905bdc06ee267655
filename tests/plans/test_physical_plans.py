"""Tests for physical plan properties that do not affect results but determine performance at scale."""

import re

import pytest

from tallyworks.operators import rfm
from tallyworks.operators.backups import restore
from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.entities import add_bio_tags, find_entities
from tallyworks.plans.cafe import app, customers, sales
from tallyworks.plans.cafe.inputs import read_order_totals, read_sales_fact
from tallyworks.plans.cafe.sales_sql import OVERVIEW_PANELS
from tallyworks.plans.legal import annotation
from tallyworks.plans.students.inputs import read_prepared
from tallyworks.sources.catalog import read_table
from tallyworks.workspace import materialize
from tests.support.compare import assert_matches_sql
from tests.support.plans import physical_plan


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.001")


def steps(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def extract_scan_details(plan, field):
    return " ".join(re.findall(rf"^{field}: .*", plan, re.MULTILINE))


def test_dashboard_pushes_down_filters_and_prunes_columns(spark, tables):
    plan = physical_plan(sales.sales_slice(spark, tables))
    assert "GreaterThanOrEqual(ordered_at" in extract_scan_details(
        plan, "PushedFilters"
    )
    assert not re.search(
        "note|customer_name|loaded_at|category",
        extract_scan_details(plan, "ReadSchema"),
    )


def test_order_totals_join_adds_no_extra_shuffle(spark, tables, as_if_large):
    plan = physical_plan(read_order_totals(spark, tables))
    assert (steps(plan, "SortMergeJoin"), steps(plan, "Exchange")) == (1, 3)


def test_unskewed_order_lines_are_shuffled_once(spark, tables, as_if_large):
    assert steps(physical_plan(read_sales_fact(spark, tables)), "Exchange") == 2
    assert_matches_sql(
        sales.sales_dashboard_refresh(spark, tables), tables, OVERVIEW_PANELS
    )


@pytest.mark.parametrize("ends", [None, ["2025-10-31", "2025-11-30"]])
def test_purchases_are_not_shuffled_after_exploding_periods(
    spark, tables, monkeypatch, ends
):
    plans = []
    monkeypatch.setattr(
        rfm,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    customers.rfm_period_history(spark, tables, ends=ends)
    (plan,) = plans
    assert steps(plan[plan.index("explode") :], "Exchange") == 0


def test_batch_pushes_down_key_range_to_order_lines_scan(spark, tables):
    batch = BatchKeys(spark.range(100, 200).toDF("order_id"))
    plan = physical_plan(batch.near(read_table(spark, tables, "cafe_order_details")))
    assert (
        "GreaterThanOrEqual(order_id,100),LessThanOrEqual(order_id,199)"
        in extract_scan_details(plan, "PushedFilters")
    )


def test_restore_skips_backups_before_latest_full_backup(spark, tables):
    plan = physical_plan(restore(read_table(spark, tables, "gold_backups"), "item_id"))
    assert "GreaterThan(backup_no," in extract_scan_details(plan, "PushedFilters")


def test_feature_table_uses_single_scan_without_shuffle_or_python_udf(spark, tables):
    plan = physical_plan(read_prepared(spark, tables)[1])
    assert steps(plan, "Scan") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_pages_are_parsed_once_and_tokens_are_not_shuffled(spark, tables):
    plan = physical_plan(annotation.legal_tokens(spark, tables))
    assert (steps(plan, "Scan"), steps(plan, "ArrowEvalPython")) == (1, 1)
    assert steps(plan[plan.index("posexplode") :], "Exchange") == 0


def test_entity_tagging_tokenizes_and_shuffles_documents_once(spark, tables):
    documents_df = annotation.legal_clean_documents(spark, tables)
    gazetteer = annotation.read_gazetteer(spark, tables)
    plan = physical_plan(
        add_bio_tags(
            find_entities(documents_df, "page_id", annotation.LEGAL_PATTERNS, gazetteer)
        )
    )
    assert plan.count("regexp_extract_all(clean_text") == 1
    assert (steps(plan, "SortMergeJoin"), plan.count("hashpartitioning(page_id")) == (
        0,
        1,
    )


def test_span_offsets_add_no_extra_shuffle_or_python_udf(spark, tables):
    plan = physical_plan(annotation.legal_entity_spans(spark, tables))
    assert (
        plan.count("hashpartitioning(page_id"),
        steps(plan, "Window"),
        steps(plan, "ArrowEvalPython"),
    ) == (1, 0, 2)


@pytest.mark.parametrize("job", [app.buyers_by_tier, app.ordered_funnel])
def test_event_name_filter_is_pushed_down(spark, tables, job):
    assert re.search(
        r"(EqualTo|In)\(event_name",
        extract_scan_details(physical_plan(job(spark, tables)), "PushedFilters"),
    )


def test_store_and_order_counts_avoid_expand(spark, tables):
    assert steps(physical_plan(sales.city_sales_kpis(spark, tables)), "Expand") == 0
