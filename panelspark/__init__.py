"""panelspark: daily market-data panels on Spark.

Loads vendor price bars into a keyed price table, derives per-ticker technical
signals (12-1 momentum, 20/50/200-row moving averages and their stack flag,
14-row RSI and its band), backtests an equal-weight top-N momentum portfolio,
and serves latest-signal, history and performance tables.

Every operator is a ``DataFrame -> DataFrame`` transformation made of built-in
Spark expressions; I/O lives in :mod:`panelspark.sources` and the composed,
writing jobs in :mod:`panelspark.plans` and :mod:`panelspark.streaming`.
"""

__version__ = "0.1.0"
