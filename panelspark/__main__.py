"""Command line for the scheduled jobs.

    python -m panelspark refresh --store /shared/panel --bars /landing/bars --universe /ref/universe.parquet
    python -m panelspark stream  --store /shared/panel --landing /landing/bars --universe /ref/universe.parquet

``refresh`` runs the nightly refresh (load, signals, backtest, CSV export) on
a store, from Parquet feed lines or, with ``--format csv``, a folder of vendor CSV files; ``stream`` runs the bar-ingest stream over what has landed (vendor
CSV files by default, ``--format parquet`` for feed-line files), with signal
refresh, and stops (schedule it, or pass ``--continuous``). ``--seed``
names a folder of ``<table>.parquet`` files that fill empty tables first.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from panelspark.plans import jobs
from panelspark.schemas import BAR_FEED, DEFAULT_START, TICKER_UNIVERSE
from panelspark.sources.bar_files import landed_bars, read_raw_lines
from panelspark.sources.catalog import init_catalog
from panelspark.sources.store import STORED, PanelStore
from panelspark.sources.tables import read_table
from panelspark.streaming.bars import start_bar_ingest

def _store(spark: SparkSession, args: argparse.Namespace) -> PanelStore:
    store = PanelStore(spark, args.store, args.database)
    init_catalog(store)
    if args.seed:
        for name in STORED:
            if store.read(name).isEmpty():
                store.append(name, read_table(spark, args.seed, name))
    return store


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs the refresh or the stream on a new or existing session."""
    parser = argparse.ArgumentParser(prog="panelspark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--store", required=True, help="folder of the stored tables")
        p.add_argument("--database", default="panel", help="catalog database that the tables and views belong to")
        p.add_argument("--universe", required=True, help="Parquet table of tickers to load")
        p.add_argument("--seed", help="folder of <table>.parquet files that fill tables which are still empty")
        p.add_argument("--start", default=DEFAULT_START, help="first bar date to load")
    sub.choices["refresh"].add_argument("--bars", required=True, help="bar lines to load")
    sub.choices["refresh"].add_argument("--end", default=None, help="first bar date not to load (default: today)")
    sub.choices["stream"].add_argument("--landing", required=True, help="folder where bar files land")
    sub.choices["stream"].add_argument("--checkpoint", required=True, help="stream progress folder")
    sub.choices["stream"].add_argument("--continuous", action="store_true")
    for name, usual in (("refresh", "parquet"), ("stream", "csv")):
        sub.choices[name].add_argument("--format", choices=["parquet", "csv"], default=usual,
                                       help="format of the bars: vendor CSV or Parquet feed lines")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"panelspark-{args.command}").getOrCreate()
    store = _store(spark, args)
    universe = spark.read.schema(TICKER_UNIVERSE).parquet(args.universe)
    if args.command == "refresh":
        if args.format == "csv":
            bars = landed_bars(read_raw_lines(spark, args.bars), args.bars)
        else:
            bars = spark.read.schema(BAR_FEED).parquet(args.bars)
        end = args.end if args.end is not None else jobs.ingest.RUN_DAY
        result = jobs.daily_refresh(store, bars, universe, start=args.start, end=end)
        print(result.csv_path)
    else:
        query = start_bar_ingest(
            store, args.landing, args.checkpoint, universe, args.start,
            refresh_signals=True, available_now=not args.continuous, file_format=args.format,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
