"""Shared fixtures: one local session for the whole run, the data folders and
a comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

from martlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", 4, "martlens-tests",
                            {"spark.checkpoint.dir": checkpoint,
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def _sort_key(row):
    def part(v):
        if v is None:
            return (0, "", 0)
        if isinstance(v, float):
            return (1, "num", 0.0 if math.isnan(v) else round(v, 6))
        if isinstance(v, (int, Decimal)):
            return (1, "num", float(v))
        return (1, type(v).__name__, v)
    return tuple(part(v) for v in row)


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)), f"{x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
