"""Shared pytest fixtures for the Spark session and sample data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from acequia.operators.skew import MIN_SLICE_ROWS_SETTING
from acequia.session import LOCAL_MODE_CONF, build_session
from tests.tables import settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Both day and hour boundaries differ from UTC here, which exposes any dependence on the session time zone.
    session = build_session(
        "local[*]", {**LOCAL_MODE_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing realistic sample data for all standard tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield
