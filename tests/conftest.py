from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.helpers import Collected, discover_plans, write_tables

DATA_DIRS = ["small_dir", "awkward_dir", "no_knowns_dir", "no_samples_dir"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a non-UTC zone to expose accidental dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES)


@pytest.fixture(scope="session")
def no_knowns_dir(tmp_path_factory):
    tables = {
        name: rows
        for name, rows in awkward_tables.TABLES.items()
        if "known" not in name
    }
    return write_tables(tmp_path_factory.mktemp("no_knowns"), tables)


@pytest.fixture(scope="session")
def no_samples_dir(tmp_path_factory):
    tables = {
        name: rows for name, rows in awkward_tables.TABLES.items() if "known" in name
    }
    return write_tables(tmp_path_factory.mktemp("no_samples"), tables)


@pytest.fixture(params=DATA_DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(spark, request):
    """Return a function that maps a query to its cached result futures, keyed by data directory.

    Small queries mostly wait on Spark's scheduler, so they run concurrently. When most tests
    are selected, all queries are submitted up front."""
    data_dirs = [request.getfixturevalue(name) for name in DATA_DIRS]
    futures = {}

    def collect_result(query, path):
        df = query(spark, path)
        return Collected(df.columns, df.collect())

    def get_futures(*queries):
        with ThreadPoolExecutor(8) as pool:
            for query in (query for query in queries if query not in futures):
                futures[query] = {
                    path: pool.submit(collect_result, query, path) for path in data_dirs
                }
        return futures[queries[0]]

    if sum("run" in item.fixturenames for item in request.session.items) > 3 * len(
        discover_plans()
    ):
        get_futures(*discover_plans())
    return get_futures


@pytest.fixture
def run(results, data_dir):
    """Return a function that gets a query's collected result for ``data_dir``."""
    return lambda query: results(query)[data_dir].result()
