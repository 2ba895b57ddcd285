"""The nightly refresh and the CSV export against plain loops over the tables they end with."""

from __future__ import annotations

import os

import duckdb
import pytest

from panelspark.operators import ingest
from panelspark.plans import jobs
from panelspark.plans import panel_queries as q
from panelspark.schemas import SIGNAL_COLUMNS
from tests.conftest import PANEL_TABLES, assert_same_rows, panel


def tables(root: str, refreshed: bool) -> duckdb.DuckDBPyConnection:
    """DuckDB with the panel's tables, prices and signals as the nightly run leaves them if ``refreshed``."""
    con = duckdb.connect()
    for t in PANEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    if refreshed:
        for name, sql in (("prices_daily", ingest.INGEST_PRICES_SQL), ("daily_signals", jobs.REFRESH_SIGNALS_SQL)):
            con.execute(f"CREATE TABLE new_{name} AS {sql}")
            con.execute(f"DROP VIEW {name}")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM new_{name}")
    return con


def newest(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    """Each ticker's last signal row with its price between date and measures, in ticker order."""
    price = {r[:2]: r[2] for r in con.execute("SELECT ticker, trade_date, adj_close FROM prices_daily").fetchall()}
    last: dict[str, tuple] = {}
    for r in con.execute(f"SELECT {', '.join(SIGNAL_COLUMNS)} FROM daily_signals").fetchall():
        if r[0] not in last or last[r[0]][1] < r[1]:
            last[r[0]] = r
    return [(*r[:2], price[r[:2]], *r[2:]) for _, r in sorted(last.items()) if r[:2] in price]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_refresh(spark, folder):
    root = panel(folder)
    got = [tuple(r) for r in q.daily_refresh(spark, root).collect()]
    assert_same_rows(got, newest(tables(root, refreshed=True)), ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_signals_and_their_export(spark, folder):
    root = panel(folder)
    want = newest(tables(root, refreshed=False))
    latest = q.v_latest_signals(spark, root)
    assert_same_rows([tuple(r) for r in latest.collect()], want, ordered=True)
    text = lambda v: "" if v is None else {True: "t", False: "f"}[v] if isinstance(v, bool) else str(v)
    lines = [",".join(latest.columns), *(",".join(map(text, r)) for r in want)]
    assert [tuple(r) for r in q.export_latest_signals_csv(spark, root).orderBy("line_no").collect()] == list(enumerate(lines, 1))
