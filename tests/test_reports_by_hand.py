"""Reports, export and scan on a few rows worked out by hand. All values are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelspark.operators.reports import equity_drift, screen_latest, signal_history_range
from panelspark.schemas import BACKTEST_EQUITY, DAILY_SIGNALS, PRICES_DAILY
from panelspark.sources.export import export_csv

D = dt.date(2024, 1, 1)


def curve(spark, edited=None):
    rows, value = [], 1.0
    for i in range(400):
        r = (i * 37 % 41 - 20) / 1700
        value *= 1 + r
        rows.append(("s", D + dt.timedelta(days=i), Decimal(f"{value + (0.001 if i == edited else 0):.6f}"), Decimal(f"{r:.6f}")))
    return spark.createDataFrame(rows, BACKTEST_EQUITY)


def test_equity_drift_names_the_edited_row(spark):
    assert equity_drift(curve(spark)).count() == 0
    assert [(r.trade_date - D).days for r in equity_drift(curve(spark, 200)).orderBy("trade_date").collect()] == [200, 201]


def test_screen(spark):
    latest = spark.createDataFrame(
        [("A", D, 1.0, 0.5, True, 50.0, "neutral"), ("B", D, 1.0, 0.5, True, 20.0, "oversold"), ("C", D, 1.0, None, False, None, None), ("E", D, 1.0, 0.9, False, 50.0, "neutral")],
        "ticker string, trade_date date, price double, momentum_12_1 double, sma_stack_flag boolean, rsi_14 double, rsi_band string")
    rules = spark.createDataFrame([(1, None, None, None), (2, True, None, 0.4), (3, None, "neutral", 0.5)], "rule_id long, require_flag boolean, band string, min_momentum double")
    got = sorted((r.rule_id, r.rank_in_rule, r.ticker) for r in screen_latest(latest, rules).collect())
    assert got == [(1, 1, "E"), (1, 2, "A"), (1, 3, "B"), (1, 4, "C"), (2, 1, "A"), (2, 2, "B"), (3, 1, "E")]


def test_signal_history_range_includes_both_ends(spark):
    days = [D + dt.timedelta(days=i) for i in range(5)]
    prices = spark.createDataFrame([(t, d, *[Decimal(i)] * 5, 1) for t in ("A", "a", "B") for i, d in enumerate(days)], PRICES_DAILY)
    # B has no signals on the third day.
    signals = spark.createDataFrame([(t, d, None, Decimal(i), None, None, False, None, None) for t in ("A", "a", "B") for i, d in enumerate(days) if (t, i) != ("B", 2)], DAILY_SIGNALS)
    chosen = spark.createDataFrame([("B",), ("A",), ("A",), ("none",), (None,)], "ticker string")
    got = signal_history_range(chosen, signals, prices, days[1], days[3])
    assert [(r.ticker, (r.trade_date - D).days, int(r.price), int(r.sma_20)) for r in got.collect()] == [
        ("A", 1, 1, 1), ("A", 2, 2, 2), ("A", 3, 3, 3), ("B", 1, 1, 1), ("B", 3, 3, 3)]
    assert signal_history_range(chosen, signals, prices, days[3], days[1]).count() == 0


def test_export_leaves_text_as_it_is(spark, tmp_path):
    rows = [("b, \"x\" ", True), ("a", None), (" A", False)]
    path = export_csv(spark.createDataFrame(rows, "ticker string, flag boolean").repartition(3), f"{tmp_path}/out", ["ticker"])
    assert [r.value for r in spark.read.text(path).collect()] == ["ticker,flag", " A,f", "a,", 'b, "x" ,t']


HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
