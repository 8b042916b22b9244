"""Shared fixtures: a local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marginkit.schemas import FEED_NAMES
from tests import line_model


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marginkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEED_NAMES:
        con.execute(
            f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{directory}/{feed}.parquet')"
        )
    return con


def feed_rows(directory: str) -> dict[str, list[dict]]:
    return {feed: pq.read_table(f"{directory}/{feed}.parquet").to_pylist() for feed in FEED_NAMES}


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def modelled(request, data_root):
    """A folder of feeds and every relation that they must give."""
    folder = str(data_root / request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, line_model.relations(feed_rows(folder))
