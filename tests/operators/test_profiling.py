import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.operators import profiling
from tallyworks.operators.columns import (
    cast_to_int,
    select_existing,
    select_numeric,
    split_target,
)
from tallyworks.operators.correlation import corr_lower_triangle
from tallyworks.operators.histograms import histogram, kde
from tallyworks.operators.outliers import (
    cap_outliers,
    cap_report,
    iqr_bounds,
    find_outlier_rows,
)
from tallyworks.operators.quantiles import quantiles
from tests.support.compare import assert_rows


@pytest.fixture
def table(frame):
    rows = [
        (1, 2.0, "b", None),
        (2, math.nan, "a", None),
        (3, 2.0, "b", None),
        (4, None, "a", None),
    ]
    return frame("whole int, real double, text string, empty bigint", rows)


def test_column_selection(table, caplog):
    assert select_numeric(table).columns == ["whole", "real", "empty"]
    assert select_existing(table, ["text", "absent", "whole"]).columns == [
        "text",
        "whole",
    ]
    assert "absent" in caplog.text
    assert split_target(table, "real", ["text"]).columns == [
        "text",
        "label",
        "whole",
        "empty",
    ]


def test_cast_to_int_truncates_toward_zero(frame):
    assert_rows(
        cast_to_int(frame("a double, b boolean", [(8.5, True), (-3.5, False)])),
        [(8, 1), (-3, 0)],
    )


def test_shape_and_counts_treat_nan_as_missing(table):
    assert_rows(profiling.table_shape(table), [(4, 4)])
    assert_rows(
        profiling.null_counts(table),
        [("whole", 0), ("real", 2), ("text", 0), ("empty", 4)],
    )
    for approx in (False, True):
        distinct_counts_df = profiling.distinct_counts(table, table.columns, approx)
        assert_rows(
            distinct_counts_df, [("whole", 4), ("real", 1), ("text", 2), ("empty", 0)]
        )


def test_profile_of_mixed_types(table):
    assert_rows(
        profiling.profile(table),
        [
            (
                "whole",
                1,
                "int",
                4,
                4,
                0,
                4,
                "1",
                2.5,
                math.sqrt(5 / 3),
                1.0,
                1.75,
                2.5,
                3.25,
                4.0,
            ),
            ("real", 2, "double", 4, 2, 2, 1, "2.0", 2.0, 0.0, 2.0, 2.0, 2.0, 2.0, 2.0),
            ("text", 3, "string", 4, 4, 0, 2, "a", *[None] * 7),
            ("empty", 4, "bigint", 4, 0, 4, 0, None, *[None] * 7),
        ],
    )


def test_describe_preserves_precision_for_large_values(frame):
    summary = profiling.describe(
        frame("x bigint", [10**15 + 1, 10**15 + 2, 10**15 + 3]), ["x"]
    ).first()
    assert (summary.mean, summary.std) == (10**15 + 2, 1)


@pytest.mark.parametrize("distinct_values", [5_000, 30_000])
def test_describe_scans_input_once(spark, distinct_values):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    summary_df = profiling.describe(
        spark.range(distinct_values).mapInArrow(count_rows, "id long"), ["id"]
    )
    assert summary_df.first()["median"] == (distinct_values - 1) / 2
    assert rows_read.value == distinct_values


def test_null_percent_rounds_half_to_even(spark):
    n_nulls = {"a": 1, "b": 3, "c": 25, "d": 340, "e": 20_000}
    df = spark.range(20_000).selectExpr(
        *(f"IF(id < {n}, NULL, id) AS {name}" for name, n in n_nulls.items()), "id"
    )
    expected = [
        ("a", "0.0 %"),
        ("b", "0.02 %"),
        ("c", "0.12 %"),
        ("d", "1.7 %"),
        ("e", "100.0 %"),
    ]
    assert_rows(profiling.null_percent(df).select("column_name", "pct_label"), expected)


def test_count_duplicates_treats_nulls_as_equal(frame):
    assert_rows(
        profiling.count_duplicates(
            frame("a int, b int", [(1, None), (1, None), (1, 2)])
        ),
        [(3, 2, 2, 1)],
    )


def test_preview_has_no_duplicates_when_head_and_tail_overlap(frame):
    assert_rows(
        profiling.preview(frame("id int", [30, 10, 20]), "id", n=2),
        [(10, 0), (20, 1), (30, 2)],
    )


@given(
    st.lists(
        st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=60
    )
)
def test_quantiles_match_numpy(frame, at_any_size, values):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = quantiles(frame("x double", [*values, None]), ["x"], probabilities)
    assert actual["x"] == pytest.approx(np.quantile(values, probabilities), abs=1e-6)


def test_iqr_bounds_and_outlier_capping(frame, caplog):
    df = frame("x int, empty int", [(x, None) for x in (1, 2, 3, 4, 5, 100, None)])
    assert_rows(
        iqr_bounds(df, ["x", "empty"]), [("x", 2.25, 3.5, 4.75, 2.5, -1.5, 8.5)]
    )
    assert_rows(find_outlier_rows(df, "x"), [(100, None)])
    capped_df = cap_outliers(df, ["x", "empty", "absent"])
    assert_rows(
        capped_df.filter("n_capped > 0 OR x IS NULL"), [(8.5, None, 1), (None, None, 0)]
    )
    assert "absent" in caplog.text
    expected_report = [
        ("x", -1.5, 8.5, 1, 100 / 7, 0, 0.0),
        ("empty", None, None, 0, 0.0, 0, 0.0),
    ]
    assert_rows(cap_report(df, ["x", "empty"]), expected_report)


def test_histogram_edges(frame):
    df = frame("x int, constant int, empty int", [(x, 7, None) for x in range(5)])
    assert_rows(
        histogram(df, ["x"], bins=2), [("x", 1, 0.0, 2.0, 2), ("x", 2, 2.0, 4.0, 3)]
    )
    assert_rows(histogram(df, ["constant", "empty"]), [("constant", 1, 6.5, 7.5, 5)])
    assert kde(df, ["constant", "empty"]).isEmpty()


def test_histogram_bins_integers_exactly_across_bigint_range(frame):
    df = frame("x bigint", [-(2**63) + 1, -1, 0, 2**63 - 1])
    assert_rows(
        histogram(df, ["x"], bins=2).select("bin_no", "n_values"), [(1, 2), (2, 2)]
    )


def test_correlation_uses_pairwise_complete_rows(frame):
    df = frame(
        "a int, b int, c int", [(1, 3, 5), (2, 1, 5), (3, 2, None), (9, None, 6)]
    )
    expected = [
        ("B", "A", Decimal("-0.50")),
        ("C", "A", Decimal("0.99")),
        ("C", "B", None),
    ]
    assert_rows(corr_lower_triangle(df, ["a", "b", "c"]), expected)
