"""Declared schemas and fixed vocabulary of the stored tables.

Prices and signal measures are stored as ``decimal(18,6)``; computations that
the semantics define in doubles (momentum, returns, equity) cast back to that
type last, which rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEC = DecimalType(18, 6)
DEC_SQL = "decimal(18,6)"

# Key of every per-ticker daily panel.
PANEL_KEY = ["ticker", "trade_date"]
EQUITY_KEY = ["strategy_name", "trade_date"]

# Name under which the momentum backtest stores its equity curve.
STRATEGY_NAME = "top10_momentum_daily"

# RSI band labels, lower case, as stored in daily_signals.rsi_band.
BAND_OVERSOLD = "oversold"
BAND_NEUTRAL = "neutral"
BAND_OVERBOUGHT = "overbought"

# Signal defaults: momentum lags, moving-average lengths, RSI length and bands,
# portfolio size, and the first day a load keeps.
MOMENTUM_SKIP = 21
MOMENTUM_LOOKBACK = 252
SMA_LENGTHS = (20, 50, 200)
RSI_LENGTH = 14
RSI_LOW = 30
RSI_HIGH = 70
TOP_N = 10
DEFAULT_START = "2015-01-01"
TRADING_DAYS_PER_YEAR = 252


def _fields(*spec: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in spec])


BAR_FEED = _fields(
    ("ticker", StringType(), True),
    ("bar_date", DateType(), True),
    ("open", DoubleType(), True),
    ("high", DoubleType(), True),
    ("low", DoubleType(), True),
    ("close", DoubleType(), True),
    ("adj_close", DoubleType(), True),
    ("volume", DoubleType(), True),
    ("delivery_id", LongType(), True),
    ("file_name", StringType(), True),
    ("received_at", TimestampType(), True),
)

TICKER_UNIVERSE = _fields(
    ("ticker", StringType(), False),
    ("company_name", StringType(), True),
    ("sector", StringType(), True),
    ("exchange", StringType(), True),
    ("added_on", DateType(), True),
)

PRICES_DAILY = _fields(
    ("ticker", StringType(), False),
    ("trade_date", DateType(), False),
    ("open", DEC, True),
    ("high", DEC, True),
    ("low", DEC, True),
    ("close", DEC, True),
    ("adj_close", DEC, True),
    ("volume", LongType(), True),
)

DAILY_SIGNALS = _fields(
    ("ticker", StringType(), False),
    ("trade_date", DateType(), False),
    ("momentum_12_1", DEC, True),
    ("sma_20", DEC, True),
    ("sma_50", DEC, True),
    ("sma_200", DEC, True),
    ("sma_stack_flag", BooleanType(), True),
    ("rsi_14", DEC, True),
    ("rsi_band", StringType(), True),
)

BACKTEST_EQUITY = _fields(
    ("strategy_name", StringType(), False),
    ("trade_date", DateType(), False),
    ("portfolio_value", DEC, True),
    ("daily_return", DEC, True),
)

SCREEN_RULES = _fields(
    ("rule_id", LongType(), False),
    ("rule_name", StringType(), False),
    ("require_flag", BooleanType(), True),
    ("band", StringType(), True),
    ("min_momentum", DEC, True),
)

WATCHLIST_ITEMS = _fields(
    ("watchlist_id", LongType(), False),
    ("ticker", StringType(), False),
    ("added_at", TimestampType(), False),
    ("note", StringType(), True),
)

MISSING_TICKERS = _fields(
    ("ticker", StringType(), False),
    ("lines_before_window", LongType(), False),
)

# Tables of a panel store, with their schemas and keys.
TABLES: dict[str, StructType] = {
    "bar_feed": BAR_FEED,
    "ticker_universe": TICKER_UNIVERSE,
    "prices_daily": PRICES_DAILY,
    "daily_signals": DAILY_SIGNALS,
    "backtest_equity": BACKTEST_EQUITY,
    "screen_rules": SCREEN_RULES,
    "watchlist_items": WATCHLIST_ITEMS,
    "missing_tickers": MISSING_TICKERS,
}

KEYS: dict[str, list[str]] = {
    "prices_daily": PANEL_KEY,
    "daily_signals": PANEL_KEY,
    "backtest_equity": EQUITY_KEY,
}

SIGNAL_COLUMNS = [f.name for f in DAILY_SIGNALS.fields]
SIGNAL_VALUES = SIGNAL_COLUMNS[2:]
PRICE_COLUMNS = [f.name for f in PRICES_DAILY.fields]
EQUITY_COLUMNS = [f.name for f in BACKTEST_EQUITY.fields]
# Columns of the latest-signal and signal-history views.
VIEW_COLUMNS = ["ticker", "trade_date", "price"] + SIGNAL_VALUES
