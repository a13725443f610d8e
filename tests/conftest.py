"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from termwise import Workspace, build_session
from tests.messy_tables import write_messy_tables

JVM_OPTIONS = "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # The tests run thousands of tiny jobs, for which large buffers cost more than they save.
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "128k",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample tables with a few hundred students."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with enough students to train a model."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample tables with over 10,000 training rows."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small synthetic tables in which every kind of edge case occurs frequently."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"), date(2023, 2, 3))


class QueryRun(NamedTuple):
    """A completed query's result, input directory and output workspace."""

    result: DataFrame
    data_dir: str
    workspace: Workspace


@pytest.fixture(scope="module")
def started_runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future[QueryRun]]]:
    """Run the queries for the module's selected tests concurrently. Running them serially would leave most cores idle."""

    def execute_query(query: Callable[..., DataFrame], data_dir: str) -> QueryRun:
        workspace = Workspace(spark)
        kwargs = (
            {"workspace": workspace}
            if "workspace" in inspect.signature(query).parameters
            else {}
        )
        return QueryRun(
            spark.createDataFrame(query(spark, data_dir, **kwargs).toArrow()),
            data_dir,
            workspace,
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            test.nodeid: pool.submit(
                execute_query,
                marker.kwargs["query"],
                request.getfixturevalue(marker.kwargs["on"]),
            )
            for test in request.session.items
            if test.module is request.module
            and (marker := test.get_closest_marker("runs"))
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(
    request: pytest.FixtureRequest, started_runs: dict[str, Future[QueryRun]]
) -> QueryRun:
    """The completed run of the query declared by the test's ``mark_query`` decorator."""
    return started_runs[request.node.nodeid].result()
