"""Shared fixtures: a local Spark session, the test-data folders and a
DuckDB connection over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from dockpulse.schema import RAW_SCHEMA
from tests.panel import panel_rows

TABLES = ["station_snapshots", "live_readings", "delivered_files", "landing_manifest"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dockpulse-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("dockpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def panel(spark):
    """Four stations over three bins, see ``tests/panel.py``."""
    return spark.createDataFrame(panel_rows(), RAW_SCHEMA)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small dirty copy of the tables (NULLs, repeats, odd values); the
    sf0.01 tables stand in where that copy is not present."""
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
