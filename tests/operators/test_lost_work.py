"""Results must not change when failed tasks are retried."""

import pytest
from pyspark import TaskContext

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_running_total
from tallyworks.operators.regression.models import Design
from tallyworks.sources.store import publish
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

N = 300


@pytest.fixture
def flaky(spark):
    """Yield a DataFrame whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    spark.sparkContext.setLogLevel("OFF")
    df = spark.range(N, numPartitions=2).selectExpr("id", "id % 2 AS key")
    yield df.mapInArrow(fail_first_attempt, df.schema)
    spark.sparkContext.setLogLevel("ERROR")


def test_running_total_is_unaffected_by_retries(flaky):
    expected = [(i, i % 2, sum(range(i % 2, i + 1, 2))) for i in range(N)]
    assert_rows(add_running_total(flaky, "id", ["id"], ["key"], "total"), expected)


def test_moments_count_each_row_once(flaky):
    moments = Design(flaky, ["key"], "id").total
    assert (moments.n, *moments.mean) == (N, 0.5, (N - 1) / 2)


def test_salted_join_writes_each_row_exactly_once(spark, flaky, tmp_path):
    dimension_df = spark.range(2).selectExpr("id AS key", "-id AS attribute")
    with publish(spark, tmp_path) as release:
        stored_df = release.write(
            "joined", lookup_join(flaky, dimension_df, "key", ["id"])
        )
    assert_rows(stored_df, [(i % 2, i, -(i % 2)) for i in range(N)])
