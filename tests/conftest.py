"""Shared test fixtures: a Spark session, the sample tables and the edge-case tables."""

import os

import pytest

from tableferry import Destination
from tableferry.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Compilation dominates thousands of tiny queries, so limit JIT optimization and cache the compiled code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


@pytest.fixture
def target(spark, tmp_path):
    return Destination(spark, str(tmp_path / "destination"))


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate execution on large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
