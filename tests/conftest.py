"""Shared fixtures for local Spark sessions and the sample tables under TEST_DATA_DIR."""

import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorgrid.runtime import BROADCAST_SETTING, build_session
from tests.support import ReferenceSql


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled to mimic large inputs, and an unusual time zone."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_sql(tiny_dir: str) -> ReferenceSql:
    return ReferenceSql(tiny_dir)


@pytest.fixture(scope="session")
def small_sql(small_dir: str) -> ReferenceSql:
    return ReferenceSql(small_dir)


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[str], dict]:
    """Return a function that looks up the latest metrics logged for a subject."""
    caplog.set_level(logging.INFO, "sensorgrid")

    def get_latest_metrics(subject: str) -> dict:
        return [
            r.figures for r in caplog.records if getattr(r, "subject", None) == subject
        ][-1]

    return get_latest_metrics
