"""Shared fixtures for the Spark session, sample datasets and configuration overrides."""

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from milepost.scale.timeline import MIN_SLICE_ROWS_SETTING
from milepost.session import build_session, settings
from tests.odd_fleet import write_edge_case_fleet
from tests.sites import JobEnvironment

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def fleet() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_fleet(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_fleet")
    write_edge_case_fleet(data_dir)
    return str(data_dir)


@pytest.fixture
def split_keys(spark) -> Iterator[None]:
    """Treat even tiny keys as hot keys to exercise the key-splitting code path."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield


@pytest.fixture
def late_broadcasts(spark) -> Iterator[None]:
    """Plan tiny joins like larger ones: shuffle both sides before AQE broadcasts one."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield JobEnvironment(spark, tmp_path, monkeypatch)
