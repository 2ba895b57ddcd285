"""Every panel query as a function of (session, panel folder).

A panel folder holds the stored tables as ``<table>.parquet`` (bar_feed,
ticker_universe, prices_daily, daily_signals, backtest_equity, screen_rules,
watchlist_items). Read-only queries return a lazy DataFrame over those
tables. Writing jobs never touch the folder: they start from copies of its
tables in a new :class:`PanelStore` under the session's shared work folder, run,
and return what they read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import backtest as bt
from panelspark.operators import feed_audit, indicators, ingest, reports, research, strategy_studies, views
from panelspark.plans import jobs
from panelspark.session import scratch_dir
from panelspark.sources.export import export_csv, read_lines
from panelspark.sources.catalog import describe_catalog
from panelspark.sources.catalog import init_catalog as create_objects
from panelspark.sources.store import STORED, PanelStore
from panelspark.sources.tables import read_table

# The fixed window of the date-range query: start inclusive, end exclusive.
DATE_RANGE_START = "2015-01-01"
DATE_RANGE_END = "2025-07-01"

# The day up to which the download plan looks for missing bars, not included.
DOWNLOAD_END = "2026-01-01"

# The dates of the signal-history query, both included.
HISTORY_START = "2020-01-01"
HISTORY_END = "2020-12-31"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def new_store(spark: SparkSession, root: str, label: str, *names: str) -> PanelStore:
    """A new store under the work folder that holds the panel folder's tables ``names``."""
    store = PanelStore(spark, scratch_dir(spark, label))
    for name in names:
        store.append(name, _t(spark, root, name))
    return store


# Signals over stored prices.


def scan_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel as (ticker, trade_date, price), price being the adjusted close."""
    return indicators.price_history(_t(spark, root, "prices_daily"))


def momentum_12_1(spark: SparkSession, root: str) -> DataFrame:
    """12-1 momentum of every stored price row: price 21 rows back over price 252 rows back, minus one."""
    return indicators.momentum_12_1(_t(spark, root, "prices_daily"))


def sma_20(spark: SparkSession, root: str) -> DataFrame:
    """20-row simple moving average of the adjusted close for every stored price row."""
    return indicators.sma(_t(spark, root, "prices_daily"), 20)


def sma_50(spark: SparkSession, root: str) -> DataFrame:
    """50-row simple moving average of the adjusted close for every stored price row."""
    return indicators.sma(_t(spark, root, "prices_daily"), 50)


def sma_200(spark: SparkSession, root: str) -> DataFrame:
    """200-row simple moving average of the adjusted close for every stored price row."""
    return indicators.sma(_t(spark, root, "prices_daily"), 200)


def sma_stack_flag(spark: SparkSession, root: str) -> DataFrame:
    """Bullish stack flag (price > SMA20 > SMA50 > SMA200) for every stored price row."""
    return indicators.sma_stack_flag(_t(spark, root, "prices_daily"))


def price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change of the adjusted close from the ticker's previous row."""
    return indicators.price_delta(_t(spark, root, "prices_daily"))


def gain_loss_split(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative gain and loss parts of each price change, the inputs of the RSI."""
    return indicators.gain_loss_split(_t(spark, root, "prices_daily"))


def avg_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Plain 14-row means of gains and losses, as the RSI uses them."""
    return indicators.avg_gain_loss(_t(spark, root, "prices_daily"))


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """14-row RSI from simple means of gains and losses for every stored price row."""
    return indicators.rsi_14(_t(spark, root, "prices_daily"))


def rsi_band(spark: SparkSession, root: str) -> DataFrame:
    """Band (oversold, neutral, overbought) of every stored RSI value."""
    return indicators.classify_rsi(_t(spark, root, "daily_signals"))


def compute_signals(spark: SparkSession, root: str) -> DataFrame:
    """All nine signal columns recomputed from the stored prices."""
    return indicators.compute_signals(_t(spark, root, "prices_daily"))


# Backtest over stored prices and signals.


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return bt.paired_prices_signals(_t(spark, root, "prices_daily"), _t(spark, root, "daily_signals"))


def join_prices_signals(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices paired with stored momentum on the same ticker and date."""
    return bt.join_prices_signals(_t(spark, root, "prices_daily"), _t(spark, root, "daily_signals"))


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    """Daily return per ticker over the paired price and signal rows, missing prices filled forward."""
    return bt.with_daily_return(_joined(spark, root)).select("ticker", "trade_date", "daily_return")


def filter_valid_signals(spark: SparkSession, root: str) -> DataFrame:
    """Paired rows with both momentum and a daily return, the backtest's candidates."""
    return bt.filter_valid_signals(bt.with_daily_return(_joined(spark, root)))


def top_n_momentum(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-momentum candidates of each date with their ranks."""
    return bt.top_n_momentum(bt.filter_valid_signals(bt.with_daily_return(_joined(spark, root))))


def equal_weight_return(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean return of each date's top-ten picks."""
    return bt.equal_weight_return(top_n_momentum(spark, root))


def backtest_top_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Equity curve of the daily top-ten momentum portfolio from stored prices and signals."""
    return bt.backtest_top_momentum(_t(spark, root, "prices_daily"), _t(spark, root, "daily_signals"))


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Each stored curve recompounded from its stored daily returns."""
    return bt.portfolio_value(_t(spark, root, "backtest_equity"))


# Views and dashboard tables.


def latest_date_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Newest signal date of each ticker."""
    return views.latest_date_per_ticker(_t(spark, root, "daily_signals"))


def v_latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's newest signals with that day's price, for the screener."""
    return views.v_latest_signals(_t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"))


def v_signal_history(spark: SparkSession, root: str) -> DataFrame:
    """Price and signals of every ticker and date that has both, for history charts."""
    return views.v_signal_history(_t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"))


def v_backtest_equity(spark: SparkSession, root: str) -> DataFrame:
    """All stored equity curves in strategy and date order."""
    return views.v_backtest_equity(_t(spark, root, "backtest_equity"))


def screen_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every screener rule applied to the latest signals, with ranks within each rule."""
    latest = views.v_latest_signals(
        _t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"), ordered=False
    )
    return reports.screen_latest(latest, _t(spark, root, "screen_rules"))


def price_sma_series(spark: SparkSession, root: str) -> DataFrame:
    """Price and moving-average history of each watchlist's tickers."""
    return reports.price_sma_series(
        _t(spark, root, "watchlist_items"), _t(spark, root, "daily_signals"), _t(spark, root, "prices_daily")
    )


def latest_signals_for_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Latest signals of each watchlist's tickers."""
    return reports.latest_signals_for_watchlist(
        _t(spark, root, "watchlist_items"), _t(spark, root, "daily_signals"), _t(spark, root, "prices_daily")
    )


def signal_history_range(spark: SparkSession, root: str) -> DataFrame:
    """Signal history of all watched tickers over one year, as the history chart's date filter asks for it."""
    return reports.signal_history_range(
        _t(spark, root, "watchlist_items"), _t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"),
        HISTORY_START, HISTORY_END,
    )


def tickers_missing_from_latest(spark: SparkSession, root: str) -> DataFrame:
    """Why universe tickers are absent from the latest-signals view."""
    return reports.tickers_missing_from_latest(
        _t(spark, root, "ticker_universe"), _t(spark, root, "daily_signals"), _t(spark, root, "prices_daily")
    )


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Span, returns, volatility, Sharpe and drawdown of each stored equity curve."""
    return reports.performance_summary(_t(spark, root, "backtest_equity"))


def equity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored equity rows that disagree with their recompounded value."""
    return reports.equity_drift(_t(spark, root, "backtest_equity"))


def drawdown_periods(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown episodes of each stored equity curve."""
    return reports.drawdown_periods(_t(spark, root, "backtest_equity"))


def signal_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, how far stored signals are from a fresh computation."""
    return reports.signal_drift(_t(spark, root, "prices_daily"), _t(spark, root, "daily_signals"))


# Studies of signals and backtest.


def _history(spark: SparkSession, root: str) -> DataFrame:
    return views.v_signal_history(_t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"), ordered=False)


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Later returns by RSI band, stack flag and momentum fifth, after a day, a month and a year."""
    return research.signal_forward_returns(_history(spark, root))


def screen_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken stretch in which a ticker passed a screener rule."""
    return research.screen_episodes(_history(spark, root), _t(spark, root, "screen_rules"))


def backtest_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How much the momentum backtest trades on each date."""
    return research.backtest_turnover(top_n_momentum(spark, root))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Flags and bands that would change if the feed's newest closes replaced the first-loaded ones."""
    bars, stored = _t(spark, root, "bar_feed"), _t(spark, root, "prices_daily")
    loaded = ingest.absent_from(jobs.load_candidates(bars, _t(spark, root, "ticker_universe"), end=None), stored)
    return research.restatement_impact(stored.unionByName(loaded), ingest.newest_closes(bars))


def momentum_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The momentum backtest with other look-backs and portfolio sizes, over the same dates."""
    return strategy_studies.momentum_sweep(_t(spark, root, "prices_daily"))


def backtest_attribution(spark: SparkSession, root: str) -> DataFrame:
    """What each held ticker added to the momentum backtest's gain."""
    return strategy_studies.backtest_attribution(top_n_momentum(spark, root), _t(spark, root, "ticker_universe"))


def backtest_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each stored equity curve against the benchmark index, year by year."""
    is_index = F.col("ticker") == strategy_studies.BENCHMARK
    stored = _t(spark, root, "prices_daily").where(is_index)
    loaded = ingest.absent_from(jobs.load_candidates(_t(spark, root, "bar_feed").where(is_index), _t(spark, root, "ticker_universe"), end=None), stored)
    return strategy_studies.backtest_vs_benchmark(_t(spark, root, "backtest_equity"), stored.unionByName(loaded))


# Bar feed.


def coerce_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines converted to stored price types, one row per line."""
    return ingest.coerce_price_rows(_t(spark, root, "bar_feed"))


def filter_universe(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines of universe tickers."""
    return ingest.filter_universe(_t(spark, root, "bar_feed"), _t(spark, root, "ticker_universe"))


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines dated from 2015-01-01 up to, not including, 2025-07-01."""
    return ingest.filter_date_range(_t(spark, root, "bar_feed"), DATE_RANGE_START, DATE_RANGE_END)


def validate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Feed keys that are NULL or repeated, with their distinct adjusted closes."""
    return ingest.validate_keys(_t(spark, root, "bar_feed"))


def missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers without feed lines from 2015-01-01; fails when none has any."""
    universe, bars = _t(spark, root, "ticker_universe"), _t(spark, root, "bar_feed")
    ingest.assert_any_covered(universe, bars)
    return ingest.missing_tickers(universe, bars)


def restated_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed keys whose lines or stored row disagree on the adjusted close."""
    return ingest.restated_bars(_t(spark, root, "bar_feed"), _t(spark, root, "prices_daily"))


def preview_prices(spark: SparkSession, root: str) -> DataFrame:
    """The first five feed lines by ticker, date and arrival."""
    return ingest.preview_prices(_t(spark, root, "bar_feed"))


def audit_load(spark: SparkSession, root: str) -> DataFrame:
    """What a load does with the lines of each delivery: loaded, or ignored and why."""
    return feed_audit.audit_load(_t(spark, root, "bar_feed"), _t(spark, root, "ticker_universe"), _t(spark, root, "prices_daily"))


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The date ranges that each universe ticker still lacks in stored prices."""
    return feed_audit.plan_downloads(_t(spark, root, "ticker_universe"), _t(spark, root, "prices_daily"), DATE_RANGE_START, DOWNLOAD_END)


# Writing jobs, each on copies of the panel folder's tables.


def insert_prices_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The price table after merging every feed line first-write-wins."""
    store = new_store(spark, root, "insert_prices_if_absent", "prices_daily")
    return jobs.insert_prices_if_absent(store, _t(spark, root, "bar_feed"))


def ingest_prices(spark: SparkSession, root: str, end: str | dt.date | None = ingest.RUN_DAY) -> DataFrame:
    """The price table after loading universe tickers' lines in the load window."""
    store = new_store(spark, root, "ingest_prices", "prices_daily")
    return jobs.ingest_prices(
        store, _t(spark, root, "bar_feed"), _t(spark, root, "ticker_universe"), end=end
    )


def refresh_signals(spark: SparkSession, root: str) -> DataFrame:
    """The signal table after recomputing all signals and upserting them."""
    return jobs.refresh_signals(new_store(spark, root, "refresh_signals", "prices_daily", "daily_signals"))


def refresh_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The equity table after running the backtest and upserting its rows."""
    return jobs.refresh_backtest(new_store(spark, root, "refresh_backtest", *STORED))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run (load, signals, backtest, CSV export); returns the latest signals."""
    store = new_store(spark, root, "daily_refresh", *STORED)
    result = jobs.daily_refresh(store, _t(spark, root, "bar_feed"), _t(spark, root, "ticker_universe"))
    return result.latest


def init_catalog(spark: SparkSession, root: str) -> DataFrame:
    """What the catalog holds after it was set up, filled with the stored tables and set up again."""
    store = new_store(spark, root, "init_catalog")
    create_objects(store)
    for name in STORED:
        store.append(name, _t(spark, root, name))
    create_objects(store)
    return describe_catalog(store)


def reload_restated_prices(spark: SparkSession, root: str) -> DataFrame:
    """The signal history after loading the feed and correcting prices to its newest adjusted closes."""
    store = new_store(spark, root, "reload_restated_prices", *STORED)
    bars = _t(spark, root, "bar_feed")
    jobs.ingest_prices(store, bars, _t(spark, root, "ticker_universe"), end=None)
    jobs.reload_restated_prices(store, bars)
    return views.v_signal_history(store.read("daily_signals"), store.read("prices_daily"))


def withdraw_price_files(spark: SparkSession, root: str) -> DataFrame:
    """The signal history after loading the feed and taking the backfill files out again."""
    store = new_store(spark, root, "withdraw_price_files", *STORED)
    bars, universe = _t(spark, root, "bar_feed"), _t(spark, root, "ticker_universe")
    jobs.ingest_prices(store, bars, universe, end=None)
    jobs.refresh_signals(store)
    jobs.refresh_backtest(store)
    jobs.withdraw_price_files(store, bars, universe, F.col("file_name").contains("/backfill/"), _t(spark, root, "prices_daily"))
    return views.v_signal_history(store.read("daily_signals"), store.read("prices_daily"))


def backtest_screens(spark: SparkSession, root: str) -> DataFrame:
    """The equity table after backtesting every screener rule."""
    return jobs.refresh_screens(new_store(spark, root, "backtest_screens", *STORED), _t(spark, root, "screen_rules"))


def export_latest_signals_csv(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the latest-signals CSV export, numbered from 1."""
    latest = views.v_latest_signals(_t(spark, root, "daily_signals"), _t(spark, root, "prices_daily"))
    path = export_csv(latest, scratch_dir(spark, "export_latest_signals_csv"), ["ticker"])
    return read_lines(spark, path)
