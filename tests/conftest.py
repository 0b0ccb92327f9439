"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import collections
import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Spark's Python workers

TABLES = ["sales_txn", "cust_dim", "sales_updates", "stage_runs", "task_runs"]


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemill-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-tests-"))
    yield session


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 4)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same_rows(df, expected_rows) -> None:
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected_rows)
    assert got == want, f"only in Spark: {list((got - want).items())[:3]}; only expected: {list((want - got).items())[:3]}"
