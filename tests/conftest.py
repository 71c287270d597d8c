"""Shared pytest fixtures for the Spark session and source data."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from airtally.plans.load import LoadSummary, load_exports
from airtally.session import build_session
from airtally.sources.star_store import open_star
from airtally.sources.warehouse import Warehouse
from airtally.star import Star
from tests import awkward, golden
from tests.builders import write_export, write_source_folder

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large dimensions."""
    setting(BROADCAST_THRESHOLD_KEY, -1)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, setting) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        setting(BROADCAST_THRESHOLD_KEY, -1)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_source_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_source_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_file(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("golden") / "returns.csv", *golden.LINES
    )


@pytest.fixture(scope="session")
def golden_load(spark, golden_file, tmp_path_factory) -> LoadSummary:
    return load_exports(spark, golden_file, str(tmp_path_factory.mktemp("golden_star")))


@pytest.fixture(scope="session")
def golden_star(spark, golden_load) -> Star:
    return open_star(spark, golden_load.target_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
