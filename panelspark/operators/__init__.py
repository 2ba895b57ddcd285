"""DataFrame-to-DataFrame operators: signals, backtest, ingest, views and reports."""
