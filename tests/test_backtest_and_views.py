"""Backtest and view cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelspark.operators import backtest, reports, views
from panelspark.schemas import BACKTEST_EQUITY, DAILY_SIGNALS, PRICES_DAILY, SCREEN_RULES

D = dt.date(2021, 3, 1)
VALID = "ticker string, trade_date date, momentum_12_1 decimal(18,6), daily_return double"


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


def test_top_ten_mean(spark):
    rows = [(f"N{j:02d}", D, dec(j / 100), j / 1000) for j in range(1, 13)]
    picks = backtest.top_n_momentum(spark.createDataFrame(rows, VALID))
    out = backtest.equal_weight_return(picks).collect()
    assert len(out) == 1 and out[0]["n_names"] == 10
    assert out[0]["daily_return"] == pytest.approx(0.0075)
    assert sorted(r["rank"] for r in picks.collect()) == list(range(1, 11))


def test_thin_date_takes_all_names_with_negative_momentum(spark):
    rows = [("A", D, dec(-0.3), 0.01), ("B", D, dec(-0.2), 0.02), ("C", D, dec(-0.1), 0.06)]
    out = backtest.equal_weight_return(backtest.top_n_momentum(spark.createDataFrame(rows, VALID))).collect()
    assert out[0]["daily_return"] == pytest.approx(0.03) and out[0]["n_names"] == 3


def test_tie_for_tenth_goes_to_smaller_ticker(spark):
    rows = [(f"H{j}", D, dec(1 + j), 0.0) for j in range(9)]
    rows += [("B", D, dec(0.1000004), 0.0), ("A", D, dec(0.1000001), 0.0)]
    picks = backtest.top_n_momentum(spark.createDataFrame(rows, VALID)).collect()
    names = {r["ticker"] for r in picks}
    assert "A" in names and "B" not in names


def test_compounding_without_seed_row(spark):
    rows = [("s", D + dt.timedelta(days=i), None, dec(r)) for i, r in enumerate([0.1, -0.5, -1, 1])]
    equity = spark.createDataFrame(rows, BACKTEST_EQUITY)
    values = [r["portfolio_value"] for r in backtest.portfolio_value(equity).orderBy("trade_date").collect()]
    assert values == pytest.approx([1.1, 0.55, 0.0, 0.0])


def test_null_return_keeps_value(spark):
    rows = [("s", D + dt.timedelta(days=i), None, dec(r)) for i, r in enumerate([None, 0.1, None])]
    equity = spark.createDataFrame(rows, BACKTEST_EQUITY)
    values = [r["portfolio_value"] for r in backtest.portfolio_value(equity).orderBy("trade_date").collect()]
    assert values == pytest.approx([1.0, 1.1, 1.1])


def test_zero_price_returns(spark):
    joined = spark.createDataFrame(
        [("Z", D + dt.timedelta(days=i), dec(p), dec(0.1)) for i, p in enumerate([10, 0, 5])],
        "ticker string, trade_date date, price decimal(18,6), momentum_12_1 decimal(18,6)",
    )
    ret = [r["daily_return"] for r in backtest.with_daily_return(joined).orderBy("trade_date").collect()]
    assert ret == [None, -1.0, None]


def _prices(spark, rows):
    return spark.createDataFrame(
        [(t, d, None, None, None, None, dec(p), None) for t, d, p in rows], PRICES_DAILY
    )


def _signals(spark, rows):
    return spark.createDataFrame(
        [(t, d, dec(m), None, None, None, False, None, None) for t, d, m in rows], DAILY_SIGNALS
    )


def test_short_history_has_no_equity(spark):
    from panelspark.operators import indicators

    prices = _prices(spark, [("S", D + dt.timedelta(days=i), 100 + i) for i in range(252)])
    signals = indicators.compute_signals(prices)
    assert signals.count() == 252
    assert backtest.backtest_top_momentum(prices, signals).count() == 0


def test_latest_view_stale_and_orphan_tickers(spark):
    d1, d2 = D, D + dt.timedelta(days=30)
    prices = _prices(spark, [("A", d1, 1), ("A", d2, 2), ("B", d1, 3), ("C", d1, 4)])
    signals = _signals(spark, [("A", d1, 0.1), ("A", d2, 0.2), ("B", d1, 0.3), ("C", d1, 0.4), ("C", d2, 0.5)])
    latest = views.v_latest_signals(signals, prices).collect()
    assert [(r["ticker"], r["trade_date"], r["price"]) for r in latest] == [
        ("A", d2, dec(2)),
        ("B", d1, dec(3)),
    ]
    universe = spark.createDataFrame([("A",), ("C",), ("D",)], "ticker string")
    gaps = {r["ticker"]: r for r in reports.tickers_missing_from_latest(universe, signals, prices).collect()}
    assert set(gaps) == {"C", "D"}
    assert gaps["C"]["reason"] == "no_price_on_latest" and gaps["C"]["has_prices"]
    assert gaps["D"]["reason"] == "no_signals" and gaps["D"]["latest_signal_date"] is None


def test_screen_rules_match_without_pairing_everything(spark):
    latest = spark.createDataFrame(
        [
            ("A", D, dec(1), dec(0.3), True, dec(50), "neutral"),
            ("B", D, dec(1), dec(0.6), False, dec(80), "overbought"),
            ("C", D, dec(1), None, None, None, None),
        ],
        "ticker string, trade_date date, price decimal(18,6), momentum_12_1 decimal(18,6), "
        "sma_stack_flag boolean, rsi_14 decimal(18,6), rsi_band string",
    )
    rules = spark.createDataFrame(
        [
            (1, "flag neutral", True, "neutral", dec(0.25)),
            (2, "all", None, None, None),
            (3, "not stacked", False, None, dec(0.5)),
            (4, "overbought", None, "overbought", dec(0)),
        ],
        SCREEN_RULES,
    )
    got = {(r["rule_id"], r["ticker"], r["rank_in_rule"]) for r in reports.screen_latest(latest, rules).collect()}
    assert got == {(1, "A", 1), (2, "B", 1), (2, "A", 2), (2, "C", 3), (3, "B", 1), (4, "B", 1)}


def test_performance_summary_drawdown_and_sharpe(spark):
    rows = [("s", D + dt.timedelta(days=i), dec(v), dec(r)) for i, (v, r) in enumerate(
        [(0.9, -0.1), (1.2, 0.333333), (0.6, -0.5)])]
    out = reports.performance_summary(spark.createDataFrame(rows, BACKTEST_EQUITY)).collect()[0]
    assert out["n_days"] == 3 and out["final_value"] == pytest.approx(0.6)
    assert out["max_drawdown"] == pytest.approx(-0.5)
    assert out["total_return"] == pytest.approx(-0.4)
    flat = [("f", D + dt.timedelta(days=i), dec(1), dec(0)) for i in range(3)]
    assert reports.performance_summary(spark.createDataFrame(flat, BACKTEST_EQUITY)).collect()[0]["sharpe"] is None


def test_ranked_slices_equal_one_task_ranking(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelspark.operators.ranking import rank_within

    rows = [(g, f"T{i:04d}", None if i % 7 == 0 else float((i * 37) % 50)) for g in (1, 2) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, ticker string, m double")
    order = [F.col("m").desc_nulls_last(), F.col("ticker").asc()]
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    ranged = rank_within(df, "g", order, partitions=7)
    assert plain.exceptAll(ranged).count() == 0 and ranged.exceptAll(plain).count() == 0
    assert sorted(r["rank"] for r in ranged.where("g = 1").collect()) == list(range(1, 401))
