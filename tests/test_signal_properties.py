"""Signals on generated series against a row-by-row computation with exact decimals."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators import indicators
from panelspark.schemas import PRICES_DAILY

MICRO = Decimal("0.000001")
DAY0 = dt.date(2019, 1, 1)


def q6(x: Decimal | None) -> Decimal | None:
    return None if x is None else x.quantize(MICRO, rounding=ROUND_HALF_UP)


def brute_force(prices: list[Decimal | None]) -> list[dict]:
    """Every signal of one ticker, row by row, straight from the definitions."""
    out = []
    for i in range(len(prices)):
        row = {}
        p = prices[i]
        means = {}
        for n in (20, 50, 200):
            win = prices[i - n + 1 : i + 1] if i + 1 >= n else None
            means[n] = sum(win) / n if win is not None and all(v is not None for v in win) else None
            row[f"sma_{n}"] = q6(means[n])
        a, b = (prices[i - 21], prices[i - 252]) if i >= 252 else (None, None)
        if a is not None and b is not None and b != 0:
            mom = float(a) / float(b) - 1
            row["momentum_12_1"] = Decimal(repr(mom)).quantize(MICRO, rounding=ROUND_HALF_UP)
        else:
            row["momentum_12_1"] = None
        row["sma_stack_flag"] = bool(
            p is not None and all(means[n] is not None for n in means)
            and p > means[20] > means[50] > means[200]
        )
        if i >= 13:
            gains = losses = Decimal(0)
            for j in range(i - 13, i + 1):
                d = None if j == 0 or prices[j] is None or prices[j - 1] is None else prices[j] - prices[j - 1]
                if d is not None:
                    gains += max(d, Decimal(0))
                    losses += max(-d, Decimal(0))
            if gains + losses > 0:
                rsi = Decimal(100) * gains / (gains + losses)
                row["rsi_14"] = q6(rsi)
                row["rsi_band"] = "oversold" if rsi < 30 else "overbought" if rsi > 70 else "neutral"
            else:
                row["rsi_14"], row["rsi_band"] = None, None
        else:
            row["rsi_14"], row["rsi_band"] = None, None
        out.append(row)
    return out


price_values = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=3_000_000).map(lambda n: Decimal(n) * MICRO),
    st.sampled_from([Decimal("1.000000"), Decimal("1.000005"), Decimal("2.500000")]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(price_values, min_size=200, max_size=300))
def test_signals_match_row_by_row_definition(spark, prices):
    rows = [("T", DAY0 + dt.timedelta(days=i), None, None, None, None, p, None) for i, p in enumerate(prices)]
    got = indicators.compute_signals(spark.createDataFrame(rows, PRICES_DAILY)).orderBy("trade_date").collect()
    want = brute_force(prices)
    for i, (g, w) in enumerate(zip(got, want)):
        for col, value in w.items():
            assert g[col] == value, (i + 1, col, g[col], value)
