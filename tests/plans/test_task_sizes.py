"""Test that the task count scales with the number of order lines while task size stays bounded."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import measures, rfm
from tallyworks.operators import sales as facts
from tallyworks.plans.cafe import baskets, customers, loading, sales
from tallyworks.session import session_settings
from tests.support.tables import write_source

N_ORDERS, LINES_PER_ORDER, TASK_ROWS = 800, 3, 200


@pytest.fixture(scope="module")
def cafe(tmp_path_factory):
    noon = datetime.datetime(2025, 10, 1, 12)
    price = Decimal("2.50")
    tables = {
        "cafe_orders": [
            (i, i % 50, 1, noon, "In-store", "Cash", noon, None)
            for i in range(N_ORDERS)
        ],
        "cafe_order_details": [
            (i, i % N_ORDERS, i % 7, "Tea", 1, price)
            for i in range(N_ORDERS * LINES_PER_ORDER)
        ],
        "cafe_stores": [(1, "Store 1", "Huế")],
    }
    return write_source(tmp_path_factory.mktemp("cafe"), tables)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        "spark.tallyworks.rowsPerTask": str(TASK_ROWS),
        "spark.tallyworks.broadcastBytes": "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def input_of(monkeypatch):
    """Return a helper that patches a module's operator to capture its input DataFrames."""

    def capture_inputs(module, name):
        dfs, operator = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args, **kwargs: dfs.append(df) or operator(df, *args, **kwargs),
        )
        return dfs

    return capture_inputs


def assert_task_size_bounded(lines_df, task_id_fn=F.spark_partition_id):
    sizes = [
        size
        for _, size in lines_df.select(task_id_fn().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == N_ORDERS * LINES_PER_ORDER
    assert max(sizes) < 1.5 * TASK_ROWS


def test_dashboard_refresh_task_size_is_bounded(spark, cafe, input_of):
    input_dfs = input_of(sales, "order_parts")
    sales.sales_dashboard_refresh(spark, cafe)
    assert_task_size_bounded(*input_dfs)


def test_category_mix_task_size_is_bounded(spark, cafe, input_of):
    input_dfs = input_of(customers, "order_parts")
    customers.rfm_segment_category_mix(spark, cafe)
    assert_task_size_bounded(*input_dfs)


def test_filtered_dashboard_task_size_is_bounded(spark, cafe, input_of):
    input_dfs = input_of(sales, "kpi_panels")
    sales.filtered_sales_dashboard(spark, cafe)
    assert_task_size_bounded(*input_dfs)


def test_fact_table_write_task_size_is_bounded(spark, cafe):
    assert_task_size_bounded(loading.sales_fact_build(spark, cafe), F.input_file_name)


def test_large_customer_table_join_task_size_is_bounded(spark, monkeypatch):
    joined, join = [], facts.star_join
    monkeypatch.setattr(
        facts,
        "star_join",
        lambda *args, **kwargs: joined.append(join(*args, **kwargs)) or joined[-1],
    )
    ids_df = spark.range(N_ORDERS * LINES_PER_ORDER)
    orders_df = ids_df.selectExpr(
        "id AS order_id",
        "id % 1200 AS customer_id",
        "timestamp_ntz'2025-10-01' AS ordered_at",
    )
    details_df = ids_df.selectExpr(
        "id AS detail_id", "id AS order_id", "1 AS quantity", "2 AS unit_price"
    )
    facts.sales_fact(
        orders_df,
        details_df,
        customers=ids_df.selectExpr("-id AS customer_id", "'Gold' AS tier"),
    )
    assert_task_size_bounded(joined[0])


def test_order_line_join_task_size_is_bounded_with_skewed_key(spark):
    orders_df = spark.range(N_ORDERS).selectExpr(
        "id AS order_id", "timestamp_ntz'2025-10-01' AS ordered_at"
    )
    details_df = spark.range(20 * TASK_ROWS).selectExpr(
        "id AS detail_id",
        f"IF(id % 10 = 0, 0, id % {N_ORDERS}) AS order_id",
        "1 AS quantity",
        "2 AS unit_price",
    )
    task_ids_df = facts.sales_fact(orders_df, details_df).select(
        F.spark_partition_id().alias("task")
    )
    sizes = [size for _, size in task_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 20 * TASK_ROWS
    assert max(sizes) < 3 * TASK_ROWS


def test_basket_aggregation_task_size_is_bounded(spark, cafe, input_of):
    input_dfs = input_of(baskets, "item_pairs")
    baskets.products_bought_together(spark, cafe)
    assert_task_size_bounded(*input_dfs)


def test_rfm_period_history_task_size_is_bounded(spark, tmp_path, input_of):
    days = [datetime.datetime(2025, month, 1) for month in range(1, 7)]
    orders = [
        (i, i if i % 5 else -1, 1, days[i % 6], "In-store", "Cash", days[-1], None)
        for i in range(N_ORDERS)
    ]
    lines = [(i, i, 1, "Tea", 1, Decimal(i)) for i in range(N_ORDERS)]
    input_dfs = input_of(rfm, "_scores_per_period")
    customers.rfm_period_history(
        spark,
        write_source(tmp_path, {"cafe_orders": orders, "cafe_order_details": lines}),
    )
    sizes = [
        size
        for _, size in input_dfs[0]
        .groupBy(F.spark_partition_id().alias("task"))
        .count()
        .collect()
    ]
    assert sum(sizes) > 10 * TASK_ROWS
    assert max(sizes) < 1.5 * TASK_ROWS


def test_city_kpis_task_size_is_bounded(spark, cafe, input_of):
    input_dfs = input_of(measures, "sales_kpis")
    sales.city_sales_kpis(spark, cafe)
    assert_task_size_bounded(*input_dfs)
