from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assaylake import StudyStore, build_session, settings
from tests.made_up import write_edge_case_tables, write_degenerate_tables, write_tables

# Disable broadcasts and treat even small groups as skewed.
LARGE_SCALE_CONF = {
    settings.TASK_ROWS_KEY: "12",
    settings.BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    overrides = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("local[8]", overrides)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def featureless_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_degenerate_tables(tmp_path_factory.mktemp("featureless"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> StudyStore:
    return StudyStore.create(spark, str(tmp_path / "study"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for a single test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force large-scale query plans for a single test."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def spark_as_if_huge(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both small-scale and large-scale query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
