"""Shared fixtures: a local Spark session, an empty lakehouse and the query test dataset."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from siltline import storage
from siltline.lake.lakehouse import Lakehouse
from siltline.session import RECOMMENDED_SETTINGS, create_local_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    return (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the ``TEST_DATA_SET`` dataset under ``TEST_DATA_DIR``."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""
    return lambda ddl, *rows: create_local_df(spark, rows, ddl)


@pytest.fixture
def put(lake):
    """Return a helper that writes text or bytes to a lakehouse file and returns its local path."""

    def write_file(relative_path: str, content: str | bytes) -> Path:
        path = Path(storage.split_uri(lake.path(relative_path))[2])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return path

    return write_file
