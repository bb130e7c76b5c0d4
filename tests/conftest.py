"""Fixtures for Spark sessions, shared input tables and concurrent execution of slow test cases."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import generate_dirty_rows
from tests.support import data_dir, write_tables
from trovemark.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def large(spark) -> SparkSession:
    """Create a session that plans small tables as if they were large and prints plans in full."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "rough"])
def folder(request) -> str:
    """Parametrize a test over the sample dataset and the dirty (``rough``) dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Provide a factory that writes input rows keyed by table name and returns the directory."""
    return lambda **rows: write_tables(tmp_path / "in", **rows)


@pytest.fixture(scope="module")
def started(request, run_case) -> Iterator[dict[str, Future]]:
    """Submit the module's ``run_case`` with the parameters of each test that uses ``outcome``.

    Query planning dominates run time on small tables, so concurrent cases improve CPU utilization.
    """
    cases = [
        test
        for test in request.session.items
        if test.path == request.path and "outcome" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {test.nodeid: pool.submit(run_case, **test.callspec.params) for test in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started) -> Any:
    return started[request.node.nodeid].result()
