import pytest

from tallyworks.operators.batches import BatchKeys
from tallyworks.operators.key_filter import KeyBloomFilter
from tallyworks.operators.sizing import BROADCAST_BYTES_SETTING
from tallyworks.session import session_settings
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan


@pytest.mark.parametrize(
    "limit, most_passing", [(-1, 20_000), (16, 20_000), (4_096, 2_800), (2**20, 2_010)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, limit, most_passing
):
    df = spark.range(20_000)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        bloom = KeyBloomFilter(df.filter("id % 10 = 0"))
    passing_ids, rejected_ids = (
        [row.id for row in method(df).collect()]
        for method in (bloom.passing, bloom.rejected)
    )

    assert (
        set(range(0, 20_000, 10)) <= set(passing_ids)
        and len(passing_ids) <= most_passing
    )
    assert sorted(passing_ids + rejected_ids) == list(range(20_000))
    assert " Exchange" not in physical_plan(bloom.passing(df))


def test_null_and_duplicate_keys_match_across_integer_types(frame):
    bloom = KeyBloomFilter(
        frame("a int, b string", [(1, "x"), (1, "x"), (None, "y"), (2, None)])
    )
    matched = [(1, "x", 1), (1, "x", 1), (None, "y", 2), (2, None, 3)]
    unmatched = [(1, "y", 4), (2**40, "x", 5)]
    df = frame("a long, b string, _block int", matched + unmatched)
    assert_rows(bloom.passing(df), matched)
    assert_rows(bloom.rejected(df), unmatched)


def test_empty_bloom_filter_rejects_all_rows(spark):
    bloom = KeyBloomFilter(spark.range(0))
    assert (
        bloom.passing(spark.range(5)).isEmpty()
        and bloom.rejected(spark.range(5)).count() == 5
    )


def test_batch_over_broadcast_limit_prunes_history_despite_one_old_key(spark):
    history_df = spark.range(200_000)
    batch_df = history_df.filter("id = 0 OR id >= 190000")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "65536"}):
        batch_keys = BatchKeys(batch_df)
        assert batch_keys.near(history_df).count() < 12_000
        assert sorted(batch_keys.matching(history_df).collect()) == batch_df.collect()
