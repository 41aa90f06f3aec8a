"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from farmgate.plans.lake import Lake
from farmgate.session import build_session
from tests.awkward import write_with_edge_cases

# The tests run many short jobs, where the optimising JIT compiler only adds overhead.
# Hadoop also spawns a process per local file, and vfork is the cheapest launch mechanism.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR, such as sf0.01, "
        "instead of on sf0.001 with awkward rows added",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow two attempts per task, since some tests deliberately fail the first.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with DST transitions.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if subdir := request.config.getoption("--tables", None):
        return str(data_root / subdir)
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "the lake"))
