"""Shared fixtures: one local Spark session and DuckDB over the panel folders.

The panel folders (sf0.001, sf0.01, sf0.1 and a dirty copy, odd) sit in the
folder named by the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

PANEL_TABLES = (
    "bar_feed",
    "ticker_universe",
    "prices_daily",
    "daily_signals",
    "backtest_equity",
    "screen_rules",
    "watchlist_items",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def panel(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelspark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


def duck(sql: str, root: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with each panel table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PANEL_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal) and tol == 0:
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=max(tol, 1e-12))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 0.0, ordered: bool = False):
    """Compare two row lists as multisets (or in order), numbers within ``tol``."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(
        same_value(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
