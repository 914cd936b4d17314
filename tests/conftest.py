"""Shared fixtures: one local Spark session, the test data folders, and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from linewright.session import build_session

TABLES = ("flow_lines", "hotel_lines", "text_lines", "pair_lines", "documents")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="linewright-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__driver__memory="4g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="linewright-out-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if hasattr(v, "as_tuple"):
        return ("f", float(f"{float(v):.12g}"))
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalize(spark_rows), normalize(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert x == y, f"{label}: first difference {x} != {y}"
