"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from credit_signals.queries import streams
from credit_signals.queries.catalogue import all_queries
from credit_signals.session import build_local_session, overridden
from credit_signals.settings import (
    BAND_ROWS,
    BROADCAST_IDS,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
)
from credit_signals.sources.small_tables import create_small_df
from tests.support.datasets import write_edge_case_dataset, write_dataset

# Thresholds low enough for a few hundred rows to exercise the code paths for hot keys and very large groups.
LOW_THRESHOLD_CONF = {
    HOT_KEY_ROWS.key: "9",
    BAND_ROWS.key: "16",
    BROADCAST_ROWS.key: "4",
    BROADCAST_IDS.key: "10",
}


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a half-hour offset and DST, to catch results that depend on the time zone."""
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session(cores=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark configuration for one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(overridden(spark, conf))


@pytest.fixture
def tight_limits(configure: Callable[[dict[str, str]], None]) -> None:
    """Apply ``LOW_THRESHOLD_CONF`` for one test."""
    configure(LOW_THRESHOLD_CONF)


@pytest.fixture
def table(spark: SparkSession) -> Callable:
    """Build a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the bank dataset at a small scale factor."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to the bank dataset at a scale factor with enough defaults to evaluate model accuracy."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a handcrafted dataset of edge cases."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Parametrize over the three datasets, applying ``LOW_THRESHOLD_CONF`` to the edge-case one."""
    with overridden(spark, LOW_THRESHOLD_CONF if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Futures of Arrow query results, keyed by the ``name`` parameter of the module's selected tests.

    On small tables a query uses only one core, so batch queries run in parallel. Streaming queries
    modify the session configuration on startup, so they run serially.
    """
    queries = all_queries()
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        pools = {
            name: serial_pool if hasattr(streams, name) else parallel_pool
            for name in query_names
        }
        yield {name: pool.submit(run_query, name) for name, pool in pools.items()}
