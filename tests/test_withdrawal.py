"""Withdrawn vendor files leave no trace in the stored tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from panelspark.operators import ingest
from panelspark.operators.indicators import compute_signals
from panelspark.plans import jobs
from panelspark.plans import panel_queries as q
from panelspark.sources.tables import read_table
from tests.conftest import panel


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_load_without_the_files(spark, folder):
    root = panel(folder)
    bars, universe, stored = (read_table(spark, root, n) for n in ("bar_feed", "ticker_universe", "prices_daily"))
    remaining = bars.where("not contains(file_name, '/backfill/')")
    prices = stored.unionByName(ingest.absent_from(jobs.load_candidates(remaining, universe, end=None), stored))
    expected = compute_signals(prices).join(prices.select("ticker", "trade_date", F.col("adj_close").alias("price")), ["ticker", "trade_date"])
    got = q.withdraw_price_files(spark, root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.select(*got.columns).collect()), key=str)
