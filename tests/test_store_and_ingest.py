"""Keyed writes, first-write-wins loading, landed-file layouts, export and streaming."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from panelspark.operators import ingest
from panelspark.schemas import BAR_FEED, PRICES_DAILY
from panelspark.sources.export import export_csv, read_lines

D1, D2, D3 = dt.date(2021, 6, 1), dt.date(2021, 6, 2), dt.date(2021, 6, 3)
T0 = dt.datetime(2021, 6, 5, 12, 0, 0)


def bar(ticker, day, adj, seconds, delivery=1, volume=1000.0):
    return (ticker, day, adj, adj, adj, adj, adj, volume, delivery, f"landing/{ticker}_{delivery:08d}.csv",
            T0 + dt.timedelta(seconds=seconds))


def price(ticker, day, adj):
    a = None if adj is None else Decimal(str(adj)).quantize(Decimal("0.000001"))
    return (ticker, day, a, a, a, a, a, 1000)


def table(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_missing_tickers_reported(spark):
    universe = spark.createDataFrame([("X",), ("OLD",), ("NONE",)], "ticker string")
    bars = spark.createDataFrame([bar("X", D1, 1.0, 1), bar("OLD", dt.date(2014, 5, 1), 1.0, 2)], BAR_FEED)
    got = {r["ticker"]: r["lines_before_window"] for r in ingest.missing_tickers(universe, bars).collect()}
    assert got == {"OLD": 1, "NONE": 0}


def test_volume_and_nan_coercion(spark):
    bars = spark.createDataFrame(
        [bar("X", D1, float("nan"), 1, volume=float("nan")), bar("X", D2, 1.0000005, 2, volume=12.0),
         bar("X", D3, 2.0, 3, volume=12.9)],
        BAR_FEED,
    )
    got = {r["trade_date"]: (r["adj_close"], r["volume"]) for r in ingest.coerce_price_rows(bars).collect()}
    assert got[D1] == (None, None)
    assert got[D2] == (Decimal("1.000001"), 12)
    assert got[D3] == (Decimal("2.000000"), 12)


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def test_csv_export_format(spark):
    df = spark.createDataFrame(
        [("B", D1, Decimal("-0.25"), True, None), ("A", D2, Decimal("0.000001"), False, "neutral")],
        "ticker string, trade_date date, v decimal(18,6), flag boolean, band string",
    )
    path = export_csv(df, tempfile.mkdtemp(prefix="export-") + "/out", ["ticker"])
    lines = [r["line"] for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [
        "ticker,trade_date,v,flag,band",
        "A,2021-06-02,0.000001,f,neutral",
        "B,2021-06-01,-0.250000,t,",
    ]


def test_no_covered_ticker_fails_the_report(spark):
    universe = spark.createDataFrame([("X",), ("OLD",)], "ticker string")
    bars = [bar("OLD", dt.date(2014, 5, 1), 1.0, 1), bar("OTHER", D1, 1.0, 2)]
    with pytest.raises(RuntimeError):
        ingest.assert_any_covered(universe, spark.createDataFrame(bars, BAR_FEED))
    ingest.assert_any_covered(universe, spark.createDataFrame([*bars, bar("X", D1, 1.0, 3)], BAR_FEED))


def test_prices_over_jdbc_read_in_slices(spark):
    from panelspark.sources.tables import read_table_jdbc

    # An in-process, in-memory database: no server and no port; its log goes to a scratch folder.
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", os.path.join(tempfile.mkdtemp(prefix="derby-"), "derby.log")
    )
    url = "jdbc:derby:memory:panel_prices;create=true"
    rows = [price("X", D1 + dt.timedelta(days=i), 1 + i) for i in range(30)] + [price("Y", D1, None)]
    spark.createDataFrame(rows, PRICES_DAILY).write.jdbc(url, "prices_daily", mode="overwrite")
    df = read_table_jdbc(
        spark, url, "prices_daily", partition_column="trade_date",
        lower_bound="2021-06-01", upper_bound="2021-07-01", num_partitions=4,
    )
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in PRICES_DAILY]
    assert df.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)


def test_validate_keys_reports_null_and_repeated_keys(spark):
    lines = [
        bar("X", D1, 1.0, 1), bar("X", D1, 1.0000004, 2), bar("X", D1, 2.0, 3),
        bar("X", D2, 1.0, 4),
        bar(None, D1, 1.0, 5), bar(None, D1, float("nan"), 6),
        bar("Y", None, 1.0, 7),
    ]
    got = {
        (r["ticker"], r["trade_date"]): (r["n_lines"], r["n_values"], r["null_key"])
        for r in ingest.validate_keys(spark.createDataFrame(lines, BAR_FEED)).collect()
    }
    assert got == {
        ("X", D1): (3, 2, False),
        (None, D1): (2, 1, True),
        ("Y", None): (1, 1, True),
    }
