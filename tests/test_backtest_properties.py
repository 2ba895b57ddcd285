"""Backtest and first-arrival loading on generated panels against direct Python versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from panelspark.operators import backtest, ingest
from panelspark.schemas import BAR_FEED, DAILY_SIGNALS, PRICES_DAILY

MICRO = Decimal("0.000001")
DAY0 = dt.date(2020, 1, 1)


def q6(x) -> Decimal:
    return Decimal(repr(x)).quantize(MICRO, rounding=ROUND_HALF_UP)


def random_panel(seed: int):
    """A made-up panel: gaps, NULL and zero prices, NULL and tied momentum, orphan signals."""
    rnd = random.Random(seed)
    prices, signals = [], []
    for t in range(14):
        ticker = f"T{t:02d}"
        for d in range(40):
            day = DAY0 + dt.timedelta(days=d)
            if rnd.random() < 0.15:
                continue
            p = None if rnd.random() < 0.1 else (Decimal(0) if rnd.random() < 0.03 else q6(rnd.uniform(1, 50)))
            prices.append((ticker, day, p))
            if rnd.random() < 0.9:
                m = None if rnd.random() < 0.1 else q6(rnd.choice([0.1, 0.2, rnd.uniform(-1, 1)]))
                signals.append((ticker, day, m))
        if rnd.random() < 0.5:
            signals.append((ticker, DAY0 + dt.timedelta(days=45), q6(0.5)))
    return prices, signals


def direct_backtest(prices, signals):
    """The backtest written as plain loops over the definitions."""
    momentum = {(t, d): m for t, d, m in signals}
    joined = sorted((t, d, p, momentum[(t, d)]) for t, d, p in prices if (t, d) in momentum)
    valid = []
    last_ticker, filled, prev = None, None, None
    for t, d, p, m in joined:
        if t != last_ticker:
            last_ticker, filled, prev = t, None, None
        if p is not None:
            filled = float(p)
        ret = filled / prev - 1 if prev not in (None, 0.0) and filled is not None else None
        prev = filled
        if m is not None and ret is not None:
            valid.append((d, t, m, ret))
    by_date = {}
    for d, t, m, r in valid:
        by_date.setdefault(d, []).append((m, t, r))
    curve, value = [], 1.0
    for d in sorted(by_date):
        picks = sorted(by_date[d], key=lambda x: (-x[0], x[1]))[:10]
        r = sum(x[2] for x in picks) / len(picks)
        value *= 1 + r
        curve.append((d, value, r))
    return curve


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backtest_matches_direct_loops(spark, seed):
    prices, signals = random_panel(seed)
    p = spark.createDataFrame([(t, d, None, None, None, None, v, None) for t, d, v in prices], PRICES_DAILY)
    s = spark.createDataFrame([(t, d, m, None, None, None, False, None, None) for t, d, m in signals], DAILY_SIGNALS)
    got = [(r["trade_date"], float(r["portfolio_value"]), float(r["daily_return"]))
           for r in backtest.backtest_top_momentum(p, s).orderBy("trade_date").collect()]
    want = direct_backtest(prices, signals)
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1], rel=1e-9, abs=1.5e-6)
        assert g[2] == pytest.approx(w[2], rel=1e-9, abs=1.5e-6)


def random_feed(seed: int):
    """Made-up feed lines: repeated keys, NaN and NULL values, ties on arrival and delivery."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2021, 1, 1)
    lines = []
    for i in range(300):
        ticker = rnd.choice(["A", "B", "C"])
        day = DAY0 + dt.timedelta(days=rnd.randrange(20))
        adj = rnd.choice([None, float("nan"), 0.0, round(rnd.uniform(1, 9), 7)])
        received = t0 + dt.timedelta(seconds=rnd.randrange(50))
        delivery = rnd.randrange(1, 6)
        vol = rnd.choice([None, float("nan"), 12.9, 100.0])
        lines.append((ticker, day, adj, adj, adj, adj, adj, vol, delivery, f"f{delivery}.csv", received))
    stored = [("A", DAY0 + dt.timedelta(days=d), None, None, None, None, Decimal(d), 1) for d in range(0, 20, 3)]
    return lines, stored


def direct_merge(lines, stored):
    """First-write-wins loading as plain loops: stored keys kept, else the earliest line."""
    out = {(t, d): v for t, d, _, _, _, _, v, _ in stored}

    def dec(x):
        return None if x is None or x != x else Decimal(repr(x)).quantize(MICRO, rounding=ROUND_HALF_UP)

    def completeness(line):
        vals = [dec(x) for x in line[2:7]] + [None if line[7] is None or line[7] != line[7] else int(line[7])]
        return sum(v is None for v in vals), [(v is not None, v) for v in vals]

    best = {}
    for line in lines:
        key = (line[0], line[1])
        rank = (line[10], line[8], completeness(line))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, line)
    for key, (_, line) in best.items():
        out.setdefault(key, dec(line[6]))
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_first_write_wins_matches_direct_loops(spark, seed):
    lines, stored = random_feed(seed)
    bars = ingest.coerce_price_rows(spark.createDataFrame(lines, BAR_FEED))
    merged = ingest.insert_prices_if_absent(bars, spark.createDataFrame(stored, PRICES_DAILY))
    got = {(r["ticker"], r["trade_date"]): r["adj_close"] for r in merged.collect()}
    assert got == direct_merge(lines, stored)


@pytest.mark.parametrize("seed", [21, 22])
@pytest.mark.parametrize("ordered", [False, True])
def test_pairing_equals_a_join(spark, seed, ordered):
    from panelspark.operators.pairing import pair_by_key

    rnd = random.Random(seed)
    # Made-up tables with unique keys and gaps on both sides.
    left = [(t, DAY0 + dt.timedelta(days=d), rnd.choice([None, rnd.random()]))
            for t in ("A", "B", "C") for d in range(60) if rnd.random() < 0.7]
    right = [(t, DAY0 + dt.timedelta(days=d), rnd.choice([None, "x", "y"]))
             for t in ("A", "B", "D") for d in range(60) if rnd.random() < 0.6]
    lf = spark.createDataFrame(left, "ticker string, trade_date date, a double")
    rf = spark.createDataFrame(right, "ticker string, trade_date date, b string")
    paired = pair_by_key(lf, rf, ordered=ordered)
    joined = lf.join(rf, ["ticker", "trade_date"], "inner")
    assert sorted(map(tuple, paired.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    if ordered:
        keys = [(r["ticker"], r["trade_date"]) for r in paired.collect()]
        assert keys == sorted(keys)
