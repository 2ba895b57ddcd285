"""Plan shape: built-in expressions only, one shuffle for the signals, group limits for top-N."""

from __future__ import annotations

import pytest

from panelspark.plans import panel_queries as q
from tests.conftest import panel

READ_ONLY = [
    q.compute_signals, q.backtest_top_momentum, q.v_latest_signals, q.v_signal_history, q.screen_latest,
    q.restated_bars, q.validate_keys, q.performance_summary, q.price_sma_series, q.coerce_price_rows,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_no_python_in_plans(spark, query):
    text = plan(query(spark, panel("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_signals_shuffle_once(spark):
    text = plan(q.compute_signals(spark, panel("sf0.01")))
    assert text.count("Exchange hashpartitioning") == 1


def test_top_n_limits_groups_before_the_shuffle(spark):
    text = plan(q.top_n_momentum(spark, panel("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_date_window_reaches_the_scan(spark):
    text = plan(q.filter_date_range(spark, panel("sf0.01")))
    assert "PushedFilters: [IsNotNull(bar_date), GreaterThanOrEqual(bar_date" in text


def test_signal_scan_reads_three_columns(spark):
    text = plan(q.compute_signals(spark, panel("sf0.01")))
    assert "ReadSchema: struct<ticker:string,trade_date:date,adj_close:decimal(18,6)>" in text


def test_latest_signals_sort_no_history_before_the_aggregate(spark):
    text = plan(q.v_latest_signals(spark, panel("sf0.01")))
    assert "SortAggregate" not in text and "HashAggregate" in text


ALL_READ_ONLY = [
    q.scan_price_history, q.momentum_12_1, q.sma_20, q.sma_50, q.sma_200, q.sma_stack_flag, q.price_delta,
    q.gain_loss_split, q.avg_gain_loss, q.rsi_14, q.rsi_band, q.compute_signals, q.join_prices_signals,
    q.daily_return, q.filter_valid_signals, q.top_n_momentum, q.equal_weight_return, q.backtest_top_momentum,
    q.portfolio_value, q.latest_date_per_ticker, q.v_latest_signals, q.v_signal_history, q.v_backtest_equity,
    q.price_sma_series, q.latest_signals_for_watchlist, q.tickers_missing_from_latest, q.performance_summary,
    q.equity_drift, q.drawdown_periods, q.signal_drift, q.coerce_price_rows, q.filter_universe,
    q.filter_date_range, q.validate_keys, q.restated_bars, q.preview_prices,
]


@pytest.mark.parametrize("query", ALL_READ_ONLY, ids=[f.__name__ for f in ALL_READ_ONLY])
def test_no_pairing_joins(spark, query):
    text = plan(query(spark, panel("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_feed_copies_combine_before_the_shuffle(spark):
    from panelspark.operators import ingest
    from panelspark.sources.tables import read_table

    bars = read_table(spark, panel("sf0.01"), "bar_feed")
    text = plan(ingest.first_arrivals(ingest.coerce_price_rows(bars)))
    assert "partial_min" in text
    assert "partial_count" in plan(q.validate_keys(spark, panel("sf0.01")))


def test_signal_history_needs_one_exchange(spark):
    text = plan(q.v_signal_history(spark, panel("sf0.01")))
    assert text.count("Exchange") == 1 and "rangepartitioning(ticker" in text
