"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from modelyard.operators import joins, slicing
from modelyard.session import get_session, setting
from tests.support import Tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = get_session(
        "modelyard tests",
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of sample tables with a few hundred rows."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of sample tables large enough to evaluate a model."""
    return _sample_folder("sf0.01")


@pytest.fixture
def tables(tmp_path: Path, small_dir: str) -> Tables:
    """Provide an empty data directory for the test to populate."""
    return Tables(tmp_path / "data", small_dir)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths on small inputs: slicing, salting and no auto-broadcast."""
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 7)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
