"""Closed-form signal series: values worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.operators import backtest, indicators
from panelspark.schemas import PRICES_DAILY

DAY0 = dt.date(2020, 1, 1)


def prices_frame(spark, series: dict[str, list]):
    """A prices_daily frame: one row per price, rows on consecutive days from DAY0."""
    rows = []
    for ticker, values in series.items():
        for i, p in enumerate(values):
            price = None if p is None else Decimal(str(p)).quantize(Decimal("0.000001"))
            rows.append((ticker, DAY0 + dt.timedelta(days=i), None, None, None, None, price, None))
    return spark.createDataFrame(rows, PRICES_DAILY)


def by_row(df, ticker: str, column: str) -> list:
    """Column values of one ticker in date order, index 0 = row 1."""
    return [r[column] for r in df.where(df.ticker == ticker).orderBy("trade_date").collect()]


RISING = [100 + i for i in range(1, 301)]
FALLING = [400 - i for i in range(1, 301)]
FLAT = [100.1] * 300
GAP = [None if i == 30 else 100 + i for i in range(1, 301)]


@pytest.fixture(scope="module")
def signals(spark):
    frame = prices_frame(
        spark,
        {
            "RISE": RISING,
            "FALL": FALLING,
            "FLAT": FLAT,
            "GAP": GAP,
            "UPPER": [100, 107] + [104] * 12,
            "LOWER": [100, 103] + [96] * 12,
        },
    )
    return indicators.compute_signals(frame).cache()


def test_rising_series(signals):
    s20, s50, s200 = (by_row(signals, "RISE", c) for c in ("sma_20", "sma_50", "sma_200"))
    assert s20[18] is None and s20[19] == Decimal("110.500000")
    assert s50[48] is None and s50[49] == Decimal("125.500000")
    assert s200[198] is None and s200[199] == Decimal("200.500000")
    flag = by_row(signals, "RISE", "sma_stack_flag")
    assert not any(flag[:199]) and all(flag[199:])
    rsi = by_row(signals, "RISE", "rsi_14")
    assert rsi[12] is None and rsi[13] == Decimal("100.000000")
    mom = by_row(signals, "RISE", "momentum_12_1")
    assert mom[251] is None and mom[252] == Decimal("2.287129")


def test_falling_series(signals):
    assert by_row(signals, "FALL", "rsi_14")[13] == Decimal("0.000000")
    assert by_row(signals, "FALL", "rsi_band")[13] == "oversold"
    assert not any(by_row(signals, "FALL", "sma_stack_flag"))
    assert by_row(signals, "FALL", "momentum_12_1")[252] == Decimal("-0.578947")


def test_flat_series(signals):
    assert all(v is None for v in by_row(signals, "FLAT", "rsi_14"))
    assert all(v is None for v in by_row(signals, "FLAT", "rsi_band"))
    assert by_row(signals, "FLAT", "sma_stack_flag") == [False] * 300
    assert by_row(signals, "FLAT", "momentum_12_1")[252] == Decimal("0.000000")


def test_gap_blanks_moving_averages(signals):
    s20 = by_row(signals, "GAP", "sma_20")
    assert s20[28] is not None
    assert all(v is None for v in s20[29:49]) and s20[49] is not None
    s50 = by_row(signals, "GAP", "sma_50")
    assert s50[78] is None and s50[79] is not None
    s200 = by_row(signals, "GAP", "sma_200")
    assert s200[228] is None and s200[229] is not None
    assert all(v == Decimal("100.000000") for v in by_row(signals, "GAP", "rsi_14")[13:])
    mom = by_row(signals, "GAP", "momentum_12_1")
    assert mom[281] is None and mom[280] is not None and mom[282] is not None


def test_band_edges_are_neutral(signals):
    assert by_row(signals, "UPPER", "rsi_14")[13] == Decimal("70.000000")
    assert by_row(signals, "UPPER", "rsi_band")[13] == "neutral"
    assert by_row(signals, "LOWER", "rsi_14")[13] == Decimal("30.000000")
    assert by_row(signals, "LOWER", "rsi_band")[13] == "neutral"


def test_rsi_stays_in_range(signals):
    values = [r["rsi_14"] for r in signals.where("rsi_14 IS NOT NULL").collect()]
    assert values and all(Decimal(0) <= v <= Decimal(100) for v in values)


def test_avg_gain_loss_is_plain_mean(spark):
    frame = prices_frame(spark, {"U": [100, 107] + [104] * 12})
    out = by_row(indicators.avg_gain_loss(frame), "U", "avg_gain")
    assert out[12] is None
    assert out[13] == Decimal("0.500000")


def test_gap_returns_fill_forward(spark):
    frame = prices_frame(spark, {"GAP": GAP})
    joined = indicators.price_history(frame).withColumn("momentum_12_1", F.lit(None).cast("decimal(18,6)"))
    ret = by_row(backtest.with_daily_return(joined), "GAP", "daily_return")
    assert ret[0] is None
    assert ret[29] == 0.0
    assert round(ret[30], 6) == 0.015504


def test_later_rows_do_not_change_earlier_signals(spark):
    short = indicators.compute_signals(prices_frame(spark, {"R": RISING[:260]}))
    full = indicators.compute_signals(prices_frame(spark, {"R": RISING}))
    head = full.where(full.trade_date < DAY0 + dt.timedelta(days=260))
    assert short.exceptAll(head).count() == 0 and head.exceptAll(short).count() == 0


def test_tickers_do_not_affect_each_other(spark, signals):
    alone = indicators.compute_signals(prices_frame(spark, {"GAP": GAP}))
    together = signals.where(signals.ticker == "GAP")
    assert alone.exceptAll(together).count() == 0


def test_partitioning_and_order_change_nothing(spark, signals):
    frame = prices_frame(spark, {"RISE": RISING, "FALL": FALLING, "GAP": GAP})
    shuffled = frame.repartition(7).orderBy(frame.adj_close.desc())
    a = indicators.compute_signals(shuffled)
    b = signals.where(signals.ticker.isin("RISE", "FALL", "GAP"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
