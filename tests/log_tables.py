"""Shared helpers: DuckDB views over the test tables and comparison of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

from accesslens.plans.jobs import over_warehouse_views, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]

LOG_TABLES = ("access_log", "archive_requests", "cleaned_export")


def warehouse(name: str) -> str:
    """Folder of one test data set: sf0.001, sf0.01, sf0.1 or odd."""
    return str(Path(DATA_DIR) / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the log tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return duck(folder).execute(over_warehouse_views(sql)).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), repr(x)) for x in row)


def _same(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_equal(got, expected, ordered: bool = False, rel: float = 1e-9):
    """Compare Spark rows with expected tuples as bags (or lists when ``ordered``)."""
    g = [_norm(tuple(r)) for r in got]
    e = [_norm(tuple(r)) for r in expected]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _same(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
