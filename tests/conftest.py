"""Shared fixtures: the Spark session and the source directories that jobs are tested against."""

import os
from pathlib import Path

import hypothesis
import pytest

from tallyworks.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    SMALL_ROWS_SETTING,
    create_local_df,
)
from tallyworks.session import build_session, session_settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_source

# Force small inputs through the code paths used for tables too large to broadcast or collect.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    SMALL_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Every example is a Spark job, and the fixtures hold no state between examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--source",
        action="append",
        help="check the jobs on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "source" in metafunc.fixturenames:
        source_dirs = metafunc.config.getoption("source", None) or ["sf0.01", "awkward"]
        metafunc.parametrize("source", source_dirs, indirect=True)


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving time exposes jobs that treat wall-clock times as instants.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def source(request):
    """Return a source directory: the sample data, or edge-case tables with the large-data settings applied."""
    if request.param != "awkward":
        return str(request.getfixturevalue("data_dir") / request.param)
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_source")


@pytest.fixture
def frame(spark):
    """Return a factory for multi-partition DataFrames, given a DDL schema and tuples (or scalars for one column)."""
    return lambda schema, rows: create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
