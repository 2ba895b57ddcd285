"""Per-ticker technical signals over the stored price panel.

Every signal is a window over one ticker's rows in date order. Lags and frames
count rows, never calendar days, and missing dates are not filled. All
windows share one partitioning (ticker) and one ordering (trade_date), so the
whole signal set costs a single shuffle and a single sort; Spark evaluates the
window nodes on the same sorted partitions.

Moving averages are taken as differences of running sums (``C[i] - C[i-n]``),
which is linear in the rows of a ticker instead of linear in rows times frame
length, and exact because prices are decimals; the short 14-row sums of the
RSI use a sliding frame. The signals take two window passes over the same
sorted partitions. A ticker's rows are bounded by
the number of trading days in its history, so a window partition never grows
with the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import dec6, exact_mean
from panelspark.functions.signals import rsi_band, rsi_from_sums, stack_flag
from panelspark.schemas import (
    MOMENTUM_LOOKBACK,
    MOMENTUM_SKIP,
    RSI_LENGTH,
    SIGNAL_COLUMNS,
    SMA_LENGTHS,
)


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _running() -> Window:
    return _by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def price_history(prices: DataFrame) -> DataFrame:
    """(ticker, trade_date, price): the stored panel with price = adj_close."""
    return prices.select("ticker", "trade_date", F.col("adj_close").alias("price"))


def _trailing_sum(running: Column, n: int) -> Column:
    """Sum of the last ``n`` rows from a running sum: ``C[i] - C[i-n]``."""
    return running - F.lag(running, n, 0).over(_by_ticker())


def signal_inputs(prices: DataFrame) -> DataFrame:
    """Price panel with every intermediate of the signals, unrounded.

    Adds: ``row`` (1-based row of the ticker), ``bad_key`` (a NULL key part
    or a date repeated within the ticker), ``delta``, ``gain``, ``loss``,
    ``gain_sum``/``loss_sum`` (last 14 rows), ``sma_<n>_exact`` and
    ``momentum`` (double). Unused columns are pruned by the optimizer, so each
    single-signal query only computes what it selects.
    """
    p = F.col("price")
    base = price_history(prices).select(
        "ticker",
        "trade_date",
        "price",
        F.row_number().over(_by_ticker()).alias("row"),
        (p - F.lag(p, 1).over(_by_ticker())).alias("delta"),
        F.try_divide(
            F.lag(p, MOMENTUM_SKIP).over(_by_ticker()).cast("double"),
            F.lag(p, MOMENTUM_LOOKBACK).over(_by_ticker()).cast("double"),
        ).alias("momentum_ratio"),
        F.coalesce(F.sum(p).over(_running()), F.lit(0)).alias("price_run"),
        F.count(p).over(_running()).alias("count_run"),
        (
            F.col("ticker").isNull()
            | F.col("trade_date").isNull()
            | F.coalesce(F.lag("trade_date", 1).over(_by_ticker()) == F.col("trade_date"), F.lit(False))
        ).alias("bad_key"),
    )
    d = F.col("delta")
    split = base.withColumns(
        {
            "gain": F.when(d > 0, d).otherwise(F.lit(0)).cast("decimal(19,6)"),
            "loss": F.when(d < 0, -d).otherwise(F.lit(0)).cast("decimal(19,6)"),
            "momentum": F.col("momentum_ratio") - F.lit(1.0),
        }
    )
    last_14 = _by_ticker().rowsBetween(-(RSI_LENGTH - 1), Window.currentRow)
    full = F.col("row") >= F.lit(RSI_LENGTH)
    cols: dict[str, Column] = {
        "gain_sum": F.when(full, F.sum("gain").over(last_14)),
        "loss_sum": F.when(full, F.sum("loss").over(last_14)),
    }
    for n in SMA_LENGTHS:
        complete = _trailing_sum(F.col("count_run"), n) == F.lit(n)
        cols[f"sma_{n}_exact"] = F.when(
            complete, exact_mean(_trailing_sum(F.col("price_run"), n), n)
        )
    return split.withColumns(cols)


def compute_signals(prices: DataFrame, reject_bad_keys: bool = False) -> DataFrame:
    """The nine columns of ``daily_signals`` for every stored price row.

    momentum_12_1 = p[i-21] / p[i-252] - 1 (doubles); sma_n exact means of the
    last n rows, NULL unless all n prices exist; sma_stack_flag on unrounded
    means; rsi_14 = 100 - 100 / (1 + G/L) from 14-row sums of gains and losses;
    rsi_band on the exact RSI. Measures round half away from zero to six decimals.

    With ``reject_bad_keys``, a NULL key part or a repeated (ticker, date)
    fails the job that evaluates the rows; the check rides on the signal
    windows' own sort, so it costs no extra pass over the prices.
    """
    s = signal_inputs(prices)
    g, l_ = F.col("gain_sum"), F.col("loss_sum")
    rsi = rsi_from_sums(g, l_)
    ticker = F.col("ticker")
    if reject_bad_keys:
        message = "signal batch has a NULL or repeated (ticker, trade_date) key; nothing was written"
        ticker = F.when(F.col("bad_key"), F.raise_error(F.lit(message))).otherwise(ticker)
    return s.select(
        ticker.alias("ticker"),
        "trade_date",
        dec6(F.col("momentum")).alias("momentum_12_1"),
        *[dec6(F.col(f"sma_{n}_exact")).alias(f"sma_{n}") for n in SMA_LENGTHS],
        stack_flag(
            F.col("price"), *[F.col(f"sma_{n}_exact") for n in SMA_LENGTHS]
        ).alias("sma_stack_flag"),
        dec6(rsi).alias("rsi_14"),
        rsi_band(rsi, g, l_).alias("rsi_band"),
    ).select(*SIGNAL_COLUMNS)


def momentum_12_1(prices: DataFrame) -> DataFrame:
    """Twelve-minus-one momentum: the price 21 rows back over the price 252 rows back, minus one."""
    return signal_inputs(prices).select(
        "ticker", "trade_date", dec6(F.col("momentum")).alias("momentum_12_1")
    )


def sma(prices: DataFrame, n: int) -> DataFrame:
    """Exact mean of the last ``n`` prices (current row included), NULL unless all n exist."""
    if n not in SMA_LENGTHS:
        p = F.col("price")
        run = price_history(prices).select(
            "ticker",
            "trade_date",
            F.coalesce(F.sum(p).over(_running()), F.lit(0)).alias("price_run"),
            F.count(p).over(_running()).alias("count_run"),
        )
        complete = _trailing_sum(F.col("count_run"), n) == F.lit(n)
        mean = _trailing_sum(F.col("price_run"), n) / F.lit(n)
        return run.select("ticker", "trade_date", dec6(F.when(complete, mean)).alias(f"sma_{n}"))
    return signal_inputs(prices).select(
        "ticker", "trade_date", dec6(F.col(f"sma_{n}_exact")).alias(f"sma_{n}")
    )


def sma_stack_flag(prices: DataFrame) -> DataFrame:
    """price > sma_20 > sma_50 > sma_200 on unrounded means; false in warm-up."""
    return signal_inputs(prices).select(
        "ticker",
        "trade_date",
        stack_flag(
            F.col("price"), *[F.col(f"sma_{n}_exact") for n in SMA_LENGTHS]
        ).alias("sma_stack_flag"),
    )


def price_delta(prices: DataFrame) -> DataFrame:
    """Change of the price from the ticker's previous row; NULL on the first row or a NULL side."""
    return signal_inputs(prices).select(
        "ticker", "trade_date", dec6(F.col("delta")).alias("delta")
    )


def gain_loss_split(prices: DataFrame) -> DataFrame:
    """Non-negative gain and loss parts of each change; both 0 for a NULL change."""
    return signal_inputs(prices).select(
        "ticker", "trade_date", dec6(F.col("gain")).alias("gain"), dec6(F.col("loss")).alias("loss")
    )


def avg_gain_loss(prices: DataFrame) -> DataFrame:
    """Plain 14-row means of gains and losses (not smoothed); NULL before row 14."""
    s = signal_inputs(prices)
    return s.select(
        "ticker",
        "trade_date",
        dec6(F.col("gain_sum") / F.lit(RSI_LENGTH)).alias("avg_gain"),
        dec6(F.col("loss_sum") / F.lit(RSI_LENGTH)).alias("avg_loss"),
    )


def rsi_14(prices: DataFrame) -> DataFrame:
    """Fourteen-row RSI from simple sums; 100 with only gains, NULL when flat or before row 14."""
    s = signal_inputs(prices)
    return s.select(
        "ticker",
        "trade_date",
        dec6(rsi_from_sums(F.col("gain_sum"), F.col("loss_sum"))).alias("rsi_14"),
    )


def classify_rsi(signals: DataFrame) -> DataFrame:
    """Band of each stored RSI value (the stored band column is ignored)."""
    return signals.select(
        "ticker", "trade_date", "rsi_14", rsi_band(F.col("rsi_14")).alias("rsi_band")
    )


# DuckDB statements that state the same results over the stored tables, used
# by the tests as an independent check. Means are exact decimal sums times the
# inverse length; RSI sums are exact decimals.
_SIGNAL_BASE_SQL = """
WITH p AS (
  SELECT ticker, trade_date, adj_close AS price,
         row_number() OVER w AS rn,
         adj_close - lag(adj_close) OVER w AS delta,
         lag(adj_close, 21) OVER w AS p21,
         lag(adj_close, 252) OVER w AS p252
  FROM prices_daily
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), g AS (
  SELECT *,
         CASE WHEN delta > 0 THEN delta ELSE 0 END AS gain,
         CASE WHEN delta < 0 THEN -delta ELSE 0 END AS loss
  FROM p
), s AS (
  SELECT *,
    CASE WHEN count(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN sum(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * 0.05 END AS s20,
    CASE WHEN count(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
         THEN sum(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) * 0.02 END AS s50,
    CASE WHEN count(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
         THEN sum(price) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) * 0.005 END AS s200,
    CASE WHEN rn >= 14 THEN sum(gain) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS gs,
    CASE WHEN rn >= 14 THEN sum(loss) OVER (PARTITION BY ticker ORDER BY trade_date
              ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS ls,
    CASE WHEN p252 <> 0 THEN CAST(p21 AS DOUBLE) / CAST(p252 AS DOUBLE) - 1 END AS mom
  FROM g
)
"""

MOMENTUM_12_1_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(mom AS DECIMAL(18,6)) AS momentum_12_1 FROM s
"""

SMA_20_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(s20 AS DECIMAL(18,6)) AS sma_20 FROM s
"""

SMA_50_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(s50 AS DECIMAL(18,6)) AS sma_50 FROM s
"""

SMA_200_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(s200 AS DECIMAL(18,6)) AS sma_200 FROM s
"""

SMA_STACK_FLAG_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date,
       coalesce(price > s20 AND s20 > s50 AND s50 > s200, false) AS sma_stack_flag
FROM s
"""

PRICE_DELTA_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(delta AS DECIMAL(18,6)) AS delta FROM s
"""

GAIN_LOSS_SPLIT_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date, CAST(gain AS DECIMAL(18,6)) AS gain,
       CAST(loss AS DECIMAL(18,6)) AS loss FROM s
"""

AVG_GAIN_LOSS_SQL = _SIGNAL_BASE_SQL + """
SELECT ticker, trade_date,
       CAST(((CAST(gs * 1000000 AS HUGEINT) * 2 + 14) // 28) * 0.000001 AS DECIMAL(18,6)) AS avg_gain,
       CAST(((CAST(ls * 1000000 AS HUGEINT) * 2 + 14) // 28) * 0.000001 AS DECIMAL(18,6)) AS avg_loss
FROM s
"""

# RSI = 100 G / (G + L), rounded half up at six decimals in integer millionths.
_RSI_MICROS = (
    "CASE WHEN gs + ls > 0 THEN "
    "(CAST(gs * 1000000 AS HUGEINT) * 200000000 + CAST((gs + ls) * 1000000 AS HUGEINT)) "
    "// (2 * CAST((gs + ls) * 1000000 AS HUGEINT)) END"
)

RSI_14_SQL = _SIGNAL_BASE_SQL + f"""
SELECT ticker, trade_date, CAST(({_RSI_MICROS}) * 0.000001 AS DECIMAL(18,6)) AS rsi_14 FROM s
"""

COMPUTE_SIGNALS_SQL = _SIGNAL_BASE_SQL + f"""
SELECT ticker, trade_date,
       CAST(mom AS DECIMAL(18,6)) AS momentum_12_1,
       CAST(s20 AS DECIMAL(18,6)) AS sma_20,
       CAST(s50 AS DECIMAL(18,6)) AS sma_50,
       CAST(s200 AS DECIMAL(18,6)) AS sma_200,
       coalesce(price > s20 AND s20 > s50 AND s50 > s200, false) AS sma_stack_flag,
       CAST(({_RSI_MICROS}) * 0.000001 AS DECIMAL(18,6)) AS rsi_14,
       CASE WHEN gs + ls > 0 THEN
         CASE WHEN 70 * gs < 30 * ls THEN 'oversold'
              WHEN 30 * gs > 70 * ls THEN 'overbought'
              ELSE 'neutral' END END AS rsi_band
FROM s
"""

RSI_BAND_SQL = """
SELECT ticker, trade_date, rsi_14,
       CASE WHEN rsi_14 IS NULL THEN NULL
            WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 > 70 THEN 'overbought'
            ELSE 'neutral' END AS rsi_band
FROM daily_signals
"""

SCAN_PRICE_HISTORY_SQL = """
SELECT ticker, trade_date, adj_close AS price FROM prices_daily
"""
