"""Each query against an independent DuckDB statement of the same result.

Runs on the sf0.01 panel and on the dirty copy (nulls, NaN, zero prices,
resent and restated bars, stale and orphan rows).
"""

from __future__ import annotations

import pytest

from panelspark.operators import backtest, feed_audit, indicators, ingest, reports, research_sql, strategy_studies_sql, views
from panelspark.plans import jobs
from panelspark.plans import panel_queries as q
from tests.conftest import assert_same_rows, duck, panel

# (query, DuckDB statement of the same result, numeric tolerance, compare in order)
CASES = [
    (q.scan_price_history, indicators.SCAN_PRICE_HISTORY_SQL, 0, False),
    (q.momentum_12_1, indicators.MOMENTUM_12_1_SQL, 0, False),
    (q.sma_20, indicators.SMA_20_SQL, 0, False),
    (q.sma_50, indicators.SMA_50_SQL, 0, False),
    (q.sma_200, indicators.SMA_200_SQL, 0, False),
    (q.sma_stack_flag, indicators.SMA_STACK_FLAG_SQL, 0, False),
    (q.price_delta, indicators.PRICE_DELTA_SQL, 0, False),
    (q.gain_loss_split, indicators.GAIN_LOSS_SPLIT_SQL, 0, False),
    (q.avg_gain_loss, indicators.AVG_GAIN_LOSS_SQL, 0, False),
    (q.rsi_14, indicators.RSI_14_SQL, 0, False),
    (q.rsi_band, indicators.RSI_BAND_SQL, 0, False),
    (q.compute_signals, indicators.COMPUTE_SIGNALS_SQL, 0, False),
    (q.join_prices_signals, backtest.JOIN_PRICES_SIGNALS_SQL, 0, False),
    (q.daily_return, backtest.DAILY_RETURN_SQL, 0, False),
    (q.filter_valid_signals, backtest.FILTER_VALID_SIGNALS_SQL, 0, False),
    (q.top_n_momentum, backtest.TOP_N_MOMENTUM_SQL, 0, False),
    (q.equal_weight_return, backtest.EQUAL_WEIGHT_RETURN_SQL, 0, False),
    (q.backtest_top_momentum, backtest.BACKTEST_TOP_MOMENTUM_SQL, 1e-6, False),
    (q.portfolio_value, backtest.PORTFOLIO_VALUE_SQL, 0, False),
    (q.latest_date_per_ticker, views.LATEST_DATE_PER_TICKER_SQL, 0, False),
    (q.price_sma_series, reports.PRICE_SMA_SERIES_SQL, 0, True),
    (q.tickers_missing_from_latest, reports.TICKERS_MISSING_FROM_LATEST_SQL, 0, False),
    (q.performance_summary, reports.PERFORMANCE_SUMMARY_SQL, 0, False),
    (q.drawdown_periods, reports.DRAWDOWN_PERIODS_SQL, 0, False),
    (q.signal_drift, reports.SIGNAL_DRIFT_SQL, 0, False),
    (q.signal_forward_returns, research_sql.SIGNAL_FORWARD_RETURNS_SQL, 0, False),
    (q.screen_episodes, research_sql.SCREEN_EPISODES_SQL, 0, False),
    (q.backtest_turnover, research_sql.BACKTEST_TURNOVER_SQL, 0, False),
    (q.momentum_sweep, strategy_studies_sql.MOMENTUM_SWEEP_SQL, 1e-9, False),
    (q.backtest_screens, strategy_studies_sql.BACKTEST_SCREENS_SQL, 1.1e-6, False),
    (q.backtest_attribution, strategy_studies_sql.BACKTEST_ATTRIBUTION_SQL, 1e-9, False),
    (q.backtest_vs_benchmark, strategy_studies_sql.BACKTEST_VS_BENCHMARK_SQL, 1e-9, False),
    (q.audit_load, feed_audit.AUDIT_LOAD_SQL, 0, False),
    (q.plan_downloads, feed_audit.PLAN_DOWNLOADS_SQL, 0, False),
    (q.coerce_price_rows, ingest.COERCE_PRICE_ROWS_SQL, 0, False),
    (q.filter_universe, ingest.FILTER_UNIVERSE_SQL, 0, False),
    (q.filter_date_range, ingest.FILTER_DATE_RANGE_SQL, 0, False),
    (q.validate_keys, ingest.VALIDATE_KEYS_SQL, 0, False),
    (q.missing_tickers, ingest.MISSING_TICKERS_SQL, 0, False),
    (q.restated_bars, ingest.RESTATED_BARS_SQL, 0, False),
    (q.preview_prices, ingest.PREVIEW_PRICES_SQL, 0, True),
    (q.insert_prices_if_absent, ingest.INSERT_PRICES_IF_ABSENT_SQL, 0, False),
    (q.ingest_prices, ingest.INGEST_PRICES_SQL, 0, False),
    (q.refresh_signals, jobs.REFRESH_SIGNALS_SQL, 0, False),
    (q.refresh_backtest, jobs.REFRESH_BACKTEST_SQL, 1e-6, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,tol,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql, tol, ordered):
    root = panel(folder)
    got = [tuple(r) for r in query(spark, root).collect()]
    assert_same_rows(got, duck(sql, root), tol=tol, ordered=ordered)
