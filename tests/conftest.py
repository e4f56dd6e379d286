import os

import pytest
from pyspark.sql import SparkSession

from stationflow.operators.copies import MIN_SKEWED_BLOCK_ROWS
from stationflow.session import DEFAULT_SETTINGS
from stationflow.storage.workspace import Workspace
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Tests run thousands of tiny jobs, for which the overhead of the JVM's optimizing JIT compiler outweighs the speedup.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with data skew: most lake rows are conflicting duplicates of a single poll."""
    tables = generate_edge_case_tables()
    base_row = tables["rent_history"][0]
    duplicates = [
        (*base_row[:2], i % 3, i % 5, i % 7 or None, *base_row[5:])
        for i in range(MIN_SKEWED_BLOCK_ROWS * 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        **tables | {"rent_history": tables["rent_history"] + duplicates}
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"), database=tmp_path.name.lower())
