import re

import pytest

from tallyworks.operators.joins import (
    estimate_frequent_keys,
    find_hot_keys,
    lookup_join,
    star_join,
    with_salt_buckets,
)
from tallyworks.session import session_settings
from tests.support.compare import assert_rows
from tests.support.plans import largest_partition_share, physical_plan


@pytest.fixture
def fact(spark):
    """Return a skewed fact table where a third of the join keys are 1 and another third are null."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(2000).selectExpr("nullif(id, 0) AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(fact, dimension, at_any_size, how):
    assert_rows(
        lookup_join(fact, dimension, "key", ["id"], how),
        fact.join(dimension, "key", how).collect(),
    )


def test_only_small_dimensions_are_broadcast(spark, fact, dimension):
    large_dimension_df = spark.range(10**10).selectExpr("id AS key")
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(fact, dimension, "key", ["id"])
    )
    assert "SortMergeJoin" in physical_plan(
        lookup_join(fact, large_dimension_df, "key", ["id"])
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, fact, dimension, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(fact.join(dimension, "key", "left")) > 0.33
        assert (
            largest_partition_share(lookup_join(fact, dimension, "key", ["id"])) < 0.16
        )


def test_only_frequent_keys_are_hot(fact):
    hot_keys_df = with_salt_buckets(fact, "key", find_hot_keys(fact, "key")).filter(
        "_pieces > 1"
    )
    assert {row.key for row in hot_keys_df.collect()} == {1, None}
    assert find_hot_keys(fact, "id") is None
    assert find_hot_keys(fact.filter("id < 0"), "key") is None


def test_hot_key_detection_shuffles_sketches_instead_of_keys(fact):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#\d+L?, \d+\)",
        physical_plan(estimate_frequent_keys(fact, "key", 16)),
    )
    assert shuffle_keys == ["_merge", "_groupingexpression"]


def test_hot_keys_match_across_integer_types(fact, dimension, as_if_large):
    fact = fact.withColumn("key", fact.key.cast("int"))
    assert_rows(
        lookup_join(fact, dimension, "key", ["id"], "inner"),
        fact.join(dimension, "key").collect(),
    )


def test_star_join_preserves_fact_rows(frame):
    fact_df = frame(
        "line int, store int, product int", [(1, 1, 1), (2, 9, 1), (3, None, None)]
    )
    dimensions = {
        "store": frame("store int, city string", [(1, "Huế")]),
        "product": None,
    }
    joined_df = star_join(fact_df, dimensions, ["line"])
    assert_rows(
        joined_df.select("line", "store", "city"),
        [(1, 1, "Huế"), (2, 9, None), (3, None, None)],
    )
