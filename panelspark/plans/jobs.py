"""The writing jobs: load and correct prices, refresh signals and backtest, nightly refresh.

Each job reads the current tables of a :class:`PanelStore`, computes with the
operators and writes by key. Every job is idempotent on its inputs: a load
appends only keys not yet stored, and a refresh recomputes from the stored
prices and replaces rows by key. So starting a run again, wherever it was stopped,
reaches the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators import backtest as bt
from panelspark.operators import indicators, ingest, views
from panelspark.operators.strategy_studies import backtest_screens
from panelspark.schemas import DEFAULT_START, STRATEGY_NAME, TOP_N
from panelspark.session import task_count
from panelspark.sources.export import export_csv
from panelspark.sources.store import PanelStore, bucket_of
from panelspark.sources.tables import written

log = logging.getLogger(__name__)


def load_candidates(
    bars: DataFrame,
    universe: DataFrame,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = ingest.RUN_DAY,
) -> DataFrame:
    """The first-arrived line of each key of a universe ticker inside [start, end), in stored types.

    Copies collapse before the join with the universe, so a ticker resent in many files brings it one
    line a date.
    """
    coerced = ingest.coerce_price_rows(ingest.filter_date_range(bars, start, end))
    return ingest.filter_universe(ingest.first_arrivals(coerced), universe)


def ingest_prices(
    store: PanelStore,
    bars: DataFrame,
    universe: DataFrame,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = ingest.RUN_DAY,
) -> DataFrame:
    """Loads landed bars of universe tickers into ``prices_daily``; returns the table after the load.

    Stored rows always win; a new key takes its first-arrived line. Universe
    tickers without bars are written to the ``missing_tickers`` report. Fails
    without writing when a feed line has a NULL key or there is no candidate. The
    feed is read twice: once for the checks and the report, once for the rows.
    """
    coverage = ingest.ticker_coverage(bars, start, end).cache()
    try:
        check = ingest.feed_check(coverage, universe)
        if check.null_keys:
            raise ValueError("bar feed holds a NULL key (ticker, bar_date); nothing was written")
        if not check.candidates:
            raise RuntimeError("no bars of universe tickers in the load window; nothing was written")
        stored = store.read("prices_daily").where(F.col("trade_date").between(check.first_date, check.last_date))
        store.append("prices_daily", ingest.absent_from(load_candidates(bars, universe, start, end), stored))
        store.overwrite("missing_tickers", ingest.missing_from_coverage(universe, coverage))
    finally:
        coverage.unpersist()
    return store.read("prices_daily")


def insert_prices_if_absent(store: PanelStore, bars: DataFrame) -> DataFrame:
    """Merges every feed line into ``prices_daily`` first-write-wins, with no universe or date filter."""
    coerced = ingest.coerce_price_rows(bars)
    ingest.assert_keys_present(coerced, "bar feed")
    store.append("prices_daily", ingest.new_price_rows(coerced, store.read("prices_daily")))
    return store.read("prices_daily")


def reload_restated_prices(store: PanelStore, bars: DataFrame) -> None:
    """Corrects stored adjusted closes to the newest ones of the feed, then rebuilds signals and backtest.

    Loading keeps the first close of each key, so after a split old and new rows can stand on different bases. Only
    buckets with a changed close are written, none if the feed brings nothing new; keys and other columns stay.
    """
    changes = store.read("prices_daily").join(ingest.newest_closes(bars), ["ticker", "trade_date"]).where("not newest_close <=> adj_close and newest_close is not null")
    changes = written(changes.select("ticker", "trade_date", "newest_close"), "restated-closes")
    buckets = [r[0] for r in changes.select(bucket_of()).distinct().collect()]
    if buckets:
        store.overwrite("prices_daily", ingest.with_newest_closes(store.read("prices_daily", buckets), changes))
    refresh_signals(store)
    refresh_backtest(store)


def withdraw_price_files(store: PanelStore, bars: DataFrame, universe: DataFrame, withdrawn: Column, before: DataFrame) -> None:
    """Takes the bars of corrupt files out of stored prices, then rebuilds signals and backtest.

    ``withdrawn`` says which lines of ``bars`` are corrupt, and ``before`` holds the prices that did not come from ``bars``, which stay.
    A key that a corrupt line may have filled gets the line that a load would take from the other files; without one, its
    price and signals are deleted. Doing it again changes nothing.
    """
    key, corrupt = ["ticker", "trade_date"], F.coalesce(withdrawn, F.lit(False))
    touched = written(ingest.absent_from(load_candidates(bars.where(corrupt), universe, end=None), before).select(*key), "withdrawn-keys")
    others = written(load_candidates(bars.where(~corrupt), universe, end=None).join(touched, key, "left_semi"), "other-files-bars")
    store.replace("prices_daily", touched, others)
    store.replace("daily_signals", written(ingest.absent_from(touched, others), "deleted-keys"))
    refresh_signals(store)
    refresh_backtest(store)


def refresh_screens(store: PanelStore, rules: DataFrame) -> DataFrame:
    """Backtests every screener rule on stored prices and signals and upserts its equity rows beside the other strategies'."""
    history = views.v_signal_history(store.read("daily_signals"), store.read("prices_daily"), ordered=False)
    store.upsert("backtest_equity", written(backtest_screens(history, rules), "screen-equity"))
    return store.read("backtest_equity")


def refresh_signals(store: PanelStore, tickers: DataFrame | None = None) -> DataFrame:
    """Recomputes the signals of every ticker, or of those in ``tickers``, from stored prices and upserts them whole.

    ``tickers`` is read twice, so it should be a stored frame.
    """
    buckets = None if tickers is None else [r[0] for r in tickers.select(bucket_of()).distinct().collect()]
    prices = store.read("prices_daily", buckets)
    if tickers is not None:
        prices = prices.join(tickers.select("ticker"), "ticker", "left_semi")
    if buckets is None or buckets:
        # Signals take long for few bytes, so tasks made by size would keep few cores busy.
        spread = prices.repartition(task_count(store.spark), "ticker")
        # One signal row per price row, so the price keys are the recomputed keys.
        # A NULL or repeated key fails the write, which then never commits.
        store.upsert("daily_signals", indicators.compute_signals(spread, reject_bad_keys=True), prices, buckets)
    return store.read("daily_signals")


def refresh_backtest(store: PanelStore, n: int = TOP_N, strategy_name: str = STRATEGY_NAME) -> DataFrame:
    """Runs the momentum backtest on stored prices and signals and upserts its equity rows."""
    rows = bt.backtest_top_momentum(
        store.read("prices_daily"), store.read("daily_signals"), n, strategy_name
    )
    store.upsert("backtest_equity", rows)
    return store.read("backtest_equity")


@dataclass
class RefreshResult:
    """What a nightly refresh returns: the latest-signals view and the exported CSV file."""

    latest: DataFrame
    csv_path: str


def daily_refresh(
    store: PanelStore,
    bars: DataFrame,
    universe: DataFrame,
    export_folder: str | None = None,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = ingest.RUN_DAY,
) -> RefreshResult:
    """Nightly entry point: load bars, refresh signals and backtest, export and serve latest signals.

    Safe to start again after a stop: each step recomputes from the stored
    tables and writes by key, so a repeated step changes nothing. The CSV goes
    to ``export_folder``, by default a new numbered folder of the store.
    """
    ingest_prices(store, bars, universe, start, end)
    refresh_signals(store)
    refresh_backtest(store)
    latest = views.v_latest_signals(store.read("daily_signals"), store.read("prices_daily"))
    folder = export_folder or store.new_folder("exports/v_latest_signals")
    csv_path = export_csv(latest, folder, ["ticker"])
    log.info("latest signals exported to %s", csv_path)
    return RefreshResult(latest, csv_path)


# DuckDB statements of the tables the refresh jobs leave behind, used by the
# tests: computed rows replace stored rows of the same key, others stay.
REFRESH_SIGNALS_SQL = f"""
WITH computed AS ({indicators.COMPUTE_SIGNALS_SQL})
SELECT * FROM computed
UNION ALL
SELECT * FROM daily_signals s
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.ticker = s.ticker AND c.trade_date = s.trade_date)
"""

REFRESH_BACKTEST_SQL = f"""
WITH computed AS ({bt.BACKTEST_TOP_MOMENTUM_SQL})
SELECT * FROM computed
UNION ALL
SELECT * FROM backtest_equity b
WHERE NOT EXISTS (SELECT 1 FROM computed c
                  WHERE c.strategy_name = b.strategy_name AND c.trade_date = b.trade_date)
"""
