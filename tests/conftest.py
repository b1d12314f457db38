import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import make_edge_case_tables
from tests.support import write_tables
from tripledger.operators.joins import BROADCAST_SETTING
from tripledger.operators.skew import HOT_ROWS_SETTING
from tripledger.session import settings
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def silver(workspace) -> Table:
    return workspace.table("daily_trips")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(spark, request) -> Iterator[None]:
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input code paths on small data: disable broadcasts and split hot keys."""
    overrides = {
        BROADCAST_SETTING: "-1",
        HOT_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_trips(spark, awkward_dir) -> DataFrame:
    return load(spark, awkward_dir, "trips_raw")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
