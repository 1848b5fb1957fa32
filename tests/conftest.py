from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallygate import build_session
from tallygate.sources import stored
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    PublishFaultInjector,
    settings,
    write_tables,
)

# Reduce compilation and allocation overhead, which dominates when running thousands of tiny jobs.
SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "4",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "tallygate-tests", "local[*]", SESSION_SETTINGS | checkpoint_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Yield the Spark session configured so that small tables exercise the large-table code paths."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(params=["plain", "cluster_like"])
def any_route(request, spark):
    """Yield the Spark session once with default settings and once with all skew-handling code paths enabled."""
    with settings(
        spark, CLUSTER_LIKE_SETTINGS if request.param == "cluster_like" else {}
    ):
        yield spark


def get_sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stopper(monkeypatch) -> PublishFaultInjector:
    """Return a fault injector that can interrupt a job during a write to a stored table."""
    injector = PublishFaultInjector()
    monkeypatch.setattr(stored, "publish", injector.publish)
    return injector


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
