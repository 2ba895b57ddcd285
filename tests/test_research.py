"""The studies of signals and backtest on hand-made rows, and price restatements against two full computations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelspark.operators import ingest, research
from panelspark.operators.indicators import compute_signals
from panelspark.plans import jobs
from panelspark.plans import panel_queries as q
from panelspark.schemas import BAR_FEED, SCREEN_RULES
from panelspark.sources.tables import read_table
from tests.conftest import panel

HISTORY = "ticker string, trade_date date, price decimal(18,6), momentum_12_1 decimal(18,6), sma_stack_flag boolean, rsi_band string"


def day(i: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(days=i)


def history(spark, rows):
    return spark.createDataFrame([(t, day(i), None if p is None else Decimal(p), None if m is None else Decimal(m), f, b) for t, i, p, m, f, b in rows], HISTORY)


def test_forward_returns_and_fifths(spark):
    rows = [(f"T{i}", 0, 10, 7 - i if i < 6 else None, i < 2, None) for i in range(7)]
    rows += [("T0", 3, 11, None, None, "neutral"), ("T1", 1, 5, None, None, None), ("T5", 1, None, None, None, None), ("T6", 9, 20, None, None, None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in research.signal_forward_returns(history(spark, rows), (1, 2)).collect()}
    # Six ranked names: the first two make up fifth 1; T5 has no later price and T6 no momentum.
    assert got == {
        ("sma_stack_flag", "true", 1): (2, pytest.approx(-0.2), 0.5), ("sma_stack_flag", "false", 1): (1, pytest.approx(1.0), 1.0),
        ("momentum_fifth", "1", 1): (2, pytest.approx(-0.2), 0.5)}


def test_episodes_end_with_a_failing_row_not_with_a_missing_date(spark):
    rows = [("A", 0, 10, 1, True, "neutral"), ("A", 5, 12, 1, True, "neutral"), ("A", 6, 1, 1, False, "neutral"), ("A", 7, 0, 1, True, None), ("A", 8, 3, 1, True, "neutral"),
            ("B", 0, 1, None, None, None), ("B", 1, None, 0, True, "oversold")]
    rules = spark.createDataFrame([(1, "flag", True, None, None), (2, "any", None, None, None), (3, "all", True, "neutral", Decimal("0.5"))], SCREEN_RULES)
    got = {tuple(r) for r in research.screen_episodes(history(spark, rows), rules).collect()}
    assert got == {
        (1, "A", day(0), day(5), 2, 12 / 10 - 1, False), (1, "A", day(7), day(8), 2, None, True), (1, "B", day(1), day(1), 1, None, True),
        (2, "A", day(0), day(8), 5, 3 / 10 - 1, True), (2, "B", day(0), day(1), 2, None, True),
        (3, "A", day(0), day(5), 2, 12 / 10 - 1, False), (3, "A", day(8), day(8), 1, 0.0, True)}


def test_turnover_counts_weights_that_rose(spark):
    held = {0: "AB", 1: "AB", 4: "ABCD", 5: "A", 6: "XY"}
    picks = spark.createDataFrame([(day(i), t) for i, names in held.items() for t in names], "trade_date date, ticker string")
    got = [tuple(r) for r in research.backtest_turnover(picks).orderBy("trade_date").collect()]
    assert got == [(day(0), 2, 2, 0, 1.0), (day(1), 2, 0, 0, 0.0), (day(4), 4, 2, 0, 0.5), (day(5), 1, 0, 3, 0.75), (day(6), 2, 2, 1, 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_equal_two_full_computations(spark, folder):
    root = panel(folder)
    bars, stored = read_table(spark, root, "bar_feed"), read_table(spark, root, "prices_daily")
    kept = stored.unionByName(ingest.absent_from(jobs.load_candidates(bars, read_table(spark, root, "ticker_universe"), end=None), stored))

    def version(prices):
        closes = {(r["ticker"], r["trade_date"]): r["adj_close"] for r in prices.collect()}
        return {(r["ticker"], r["trade_date"]): (closes[r["ticker"], r["trade_date"]], r["sma_stack_flag"], r["rsi_band"]) for r in compute_signals(prices).collect()}

    old, new = version(kept), version(ingest.with_newest_closes(kept, ingest.newest_closes(bars)))
    expected = {(*k, old[k][0], new[k][0], old[k][1], new[k][1], old[k][2], new[k][2]) for k in old if old[k][1:] != new[k][1:]}
    assert expected and {tuple(r) for r in q.restatement_impact(spark, root).collect()} == expected


def test_a_load_reads_the_feed_twice(spark):
    """Once for the checks and the report, once for the rows; the stored table is read on the dates of the load only."""
    root = panel("sf0.01")
    bars, universe, stored = (read_table(spark, root, n) for n in ("bar_feed", "ticker_universe", "prices_daily"))
    plans = [ingest.ticker_coverage(bars), ingest.absent_from(jobs.load_candidates(bars, universe), stored.where("trade_date between date'2021-01-01' and date'2021-02-01'"))]
    texts = [p._jdf.queryExecution().executedPlan().toString() for p in plans]
    assert [t.count("bar_feed.parquet") for t in texts] == [1, 1]
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2021-01-01)" in texts[1]


def test_ties_go_to_the_smaller_close(spark):
    at = dt.datetime(2021, 6, 5)
    bars = spark.createDataFrame([("X", day(0), None, None, None, None, c, 1.0, 1, "f", at) for c in (3.0, None, 2.0, float("nan"))], BAR_FEED)
    assert [r["adj_close"] for r in ingest.first_arrivals(ingest.coerce_price_rows(bars)).collect()] == [Decimal("2.000000")]
