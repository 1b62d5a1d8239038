"""Shared fixtures: one local Spark session and DuckDB views over the input tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tidewater.session import configure

TABLES = ["line_feed", "line_drops", "topic_records", "receiver_chunks", "queue_datasets", "sensor", "job_controls"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    configure(session)
    yield session
    session.stop()


def _utf8_replace(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _utf8_valid(b: bytes | None) -> bool | None:
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the input tables as views, plus UTF-8 helpers the reference SQL uses."""
    con = duckdb.connect()
    con.create_function("utf8_replace", _utf8_replace, ["BLOB"], "VARCHAR", null_handling="special")
    con.create_function("utf8_valid", _utf8_valid, ["BLOB"], "BOOLEAN", null_handling="special")
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def small():
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_folder("odd")
