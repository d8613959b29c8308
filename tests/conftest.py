"""Shared fixtures for Spark sessions and test data."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from loadloom import build_session
from tests import parallel
from tests.awkward import write_edge_case_tables
from tests.support import LOW_LIMIT_SETTINGS, discover_queries

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
BACKGROUND_QUERIES = 4


def pytest_configure(config: pytest.Config) -> None:
    """Register the plugin that distributes test modules across processes."""
    config.pluginmanager.register(parallel)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that wait for :func:`results` last."""
    items.sort(key=lambda item: item.get_closest_marker("runs") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with a half-hour UTC offset and DST; results must not depend on the time zone."""
    session = build_session(
        "loadloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with thresholds low enough that small inputs exercise the large-data code paths."""
    session = spark.newSession()
    for name, value in LOW_LIMIT_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to the tables for a sample fleet of 30 meters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    """Path to the tables for a sample fleet of 3 meters."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to small edge-case tables with as much skew and dirty data as the schemas allow."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables with the expected schemas and no rows."""
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(folder, empty=True)
    return str(folder)


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession, cramped: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the standard queries named in the selected tests' ``runs(dataset, query)`` markers.

    On small inputs a query spends most of its time waiting on many short jobs, so queries run in
    the background, concurrently with each other and with other tests. Queries for the tests with
    the most markers are submitted first.
    """
    markers_per_test = [
        list(item.iter_markers("runs")) for item in request.session.items
    ]
    markers_per_test.sort(key=len, reverse=True)
    cases = dict.fromkeys(
        marker.args for markers in markers_per_test for marker in markers
    )
    folders = {
        dataset: request.getfixturevalue(f"{dataset}_folder") for dataset, _ in cases
    }
    queries = discover_queries()

    def run_query(dataset: str, name: str) -> pa.Table:
        return queries[name](
            cramped if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    pool = ThreadPoolExecutor(BACKGROUND_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
