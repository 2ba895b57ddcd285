"""The serving views: latest signals, signal history and stored equity curves.

The newest signal row of each ticker is found by its date: a hash aggregate of
two columns gives one small row per ticker, and both signals and prices are
joined with those keys, so neither history is sorted or, while the keys are
small enough to broadcast, shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.pairing import pair_by_key
from panelspark.schemas import SIGNAL_VALUES, VIEW_COLUMNS


def latest_date_per_ticker(signals: DataFrame) -> DataFrame:
    """(ticker, latest_date): the newest signal date of each ticker."""
    return signals.groupBy("ticker").agg(F.max("trade_date").alias("latest_date"))


def v_latest_signals(signals: DataFrame, prices: DataFrame, ordered: bool = True) -> DataFrame:
    """Newest signals of each ticker with that day's price; absent if that day has no price."""
    newest = latest_date_per_ticker(signals).withColumnRenamed("latest_date", "trade_date")
    price = prices.select("ticker", "trade_date", F.col("adj_close").alias("price"))
    key = ["ticker", "trade_date"]
    out = price.join(newest, key).join(signals, key).select(*VIEW_COLUMNS)
    return out.orderBy("ticker") if ordered else out


def v_signal_history(signals: DataFrame, prices: DataFrame, ordered: bool = True) -> DataFrame:
    """Price and stored signals for every key present in both tables, by ticker and date.

    The two tables are paired inside one range exchange on ticker
    (:func:`pair_by_key`), so the history comes out in (ticker, trade_date)
    order without a join exchange or a separate global sort.
    """
    out = pair_by_key(
        prices.select("ticker", "trade_date", F.col("adj_close").alias("price")),
        signals.select("ticker", "trade_date", *SIGNAL_VALUES),
        ordered=ordered,
    ).select("ticker", "trade_date", "price", *SIGNAL_VALUES)
    return out.orderBy("ticker", "trade_date") if ordered else out


def v_backtest_equity(equity: DataFrame) -> DataFrame:
    """Every stored equity row, ordered by strategy and date."""
    return equity.select(
        "strategy_name", "trade_date", "portfolio_value", "daily_return"
    ).orderBy("strategy_name", "trade_date")


LATEST_DATE_PER_TICKER_SQL = """
SELECT ticker, max(trade_date) AS latest_date FROM daily_signals GROUP BY ticker
"""
