"""Shared fixtures: a local Spark session and the test data directories."""

import os

import pytest

from riskframe import build_session
from riskframe.operators.lookup import BROADCAST_LIMIT_SETTING
from riskframe.operators.slices import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING
from riskframe.session import session_settings
from tests.tables import write_edge_case_copy

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with a small slice size, so the test data exercises the code paths for large tables."""
    settings = {
        MIN_ROWS_SETTING: "32",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("riskframe-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained_spark(spark):
    """Session with tiny slices, broadcast joins disabled and a time zone with a DST transition in the test data."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "0",
        MIN_ROWS_SETTING: "8",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture
def default_spark(spark):
    """Session with the default slice size, at which no group in the test data is split."""
    with session_settings(spark, {MIN_ROWS_SETTING: str(DEFAULT_MIN_ROWS)}):
        yield spark


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_copy(tiny_dir, tmp_path_factory.mktemp("hostile"))
