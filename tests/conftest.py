"""Shared fixtures: the Spark session, the sample tables, and a small fleet of edge cases."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from fleetblend.plans.scenario import DEFAULT
from fleetblend.session import build_session, configure
from fleetblend.sources import tables
from tests import odd_fleet
from tests.brute_force import Farm, ready_farms

# Both time zones are non-UTC and observe daylight saving, to expose any time zone dependence. A failed
# task is retried once, as on a cluster. The other options are tuned for many short jobs on small data.
_SPARK_CONFIG = {
    "spark.master": "local[*,2]",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -Xmn400m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.driver.memory": "2g",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("fleetblend tests", _SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("odd_fleet"), **odd_fleet.tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_farms(odd_dir) -> dict[int, Farm]:
    return ready_farms(odd_dir)


@pytest.fixture
def no_broadcast(spark):
    """A session with automatic broadcast joins disabled and low AQE partition size and skew thresholds."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture
def scenario(tmp_path):
    """The default scenario with a fixed output directory, so that a second run resumes from the first."""
    return replace(DEFAULT, output=str(tmp_path / "output"))


@pytest.fixture
def stop_writing(monkeypatch):
    """Make the next commit to a table fail after its data files are written but before it completes."""
    original_write = tables.write_parquet

    def inject_failure(table: str) -> None:
        def write_then_fail(rows, path, **options):
            original_write(rows, path, **options)
            if f"/{table}/" in path:
                monkeypatch.setattr(tables, "write_parquet", original_write)
                raise InterruptedError(f"stopped while writing {table}")

        monkeypatch.setattr(tables, "write_parquet", write_then_fail)

    return inject_failure
