"""Test the operators on a wholesale schema that no job uses, against expected values from DuckDB and pandas."""

from collections import Counter
from decimal import Decimal

import pytest

from tallyworks.operators import measures, profiling, rfm
from tallyworks.operators.outliers import cap_report
from tallyworks.operators.regression.models import fit_ols
from tallyworks.operators.splitting import split_dataset
from tests.support.compare import assert_rows


@pytest.fixture
def lines(spark, data_dir):
    items_df, orders_df = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("lineitem", "orders")
    )
    return items_df.join(
        orders_df, items_df.l_orderkey == orders_df.o_orderkey
    ).selectExpr(
        "o_orderkey AS order_id",
        "l_linenumber AS line_no",
        "date(o_orderdate) AS order_date",
        "o_custkey AS customer_id",
        "l_suppkey AS store_id",
        "bigint(l_quantity) AS quantity",
        "CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))) AS sales",
    )


@pytest.fixture
def orders(lines):
    custom_measures = [
        measures.Measure("n_lines", "count(*)"),
        measures.Measure("revenue", "double(sum(sales)) / 1000"),
    ]
    return measures.aggregate_measures(
        lines, ["order_id"], [measures.QUANTITY, *custom_measures]
    )


def test_measures_and_segments(lines):
    totals_df = measures.aggregate_measures(
        lines, [], [measures.STORES, measures.ORDERS, measures.QUANTITY, measures.SALES]
    )
    assert_rows(totals_df, [(100, 14_743, 1_524_135, Decimal("3024008727.89"))])
    segment_counts = Counter(
        row.segment for row in rfm.segment_customers(lines).collect()
    )
    assert segment_counts == {
        "vip": 293,
        "potential": 254,
        "hibernating": 237,
        "at_risk": 274,
        "other": 442,
    }


def test_duplicates_and_outliers(lines, orders):
    assert (
        profiling.count_duplicates(lines, ["order_id", "line_no"]).first().n_duplicates
        == 14_168
    )
    outlier_counts_df = cap_report(orders, ["n_lines", "quantity", "revenue"]).select(
        "column_name", "n_before"
    )
    assert_rows(
        outlier_counts_df, [("n_lines", 300), ("quantity", 170), ("revenue", 191)]
    )


def test_splitting_and_fitting(orders):
    split_counts = Counter(
        row.split for row in split_dataset(orders, "order_id").collect()
    )
    assert split_counts == {"train": 10_325, "valid": 2_176, "test": 2_242}
    model = fit_ols(orders, ["n_lines"], "revenue")
    assert (model.intercept, *model.slopes) == pytest.approx(
        (-0.470353, 50.515719), abs=1e-6
    )
