"""Shared fixtures: one local Spark session, the test-data folder, DuckDB checks."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from salescast.session import build_session

TABLES = ("raw_sales", "make_translations", "raw_csv_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salescast-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB statement, same columns and rows."""
    con = duck(base_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in expected]
    else:
        assert normalise_rows(got) == normalise_rows(expected)
