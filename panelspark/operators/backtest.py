"""Equal-weight top-N momentum backtest as relational work.

The plan has three exchanges, each on a key whose groups stay bounded:

* returns: by ticker, over the ticker's joined rows in date order (bounded by
  the trading days of one ticker);
* ranking and the daily mean: by date. ``row_number() <= N`` over a date is
  planned as a group limit on both sides of the shuffle, so at most N rows per
  date and map task cross the network however many tickers trade that day;
  the mean of the picks is a partial-then-final aggregate;
* compounding: by strategy, over one row per date (bounded by the calendar).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import dec6
from panelspark.operators.pairing import pair_by_key
from panelspark.schemas import STRATEGY_NAME, TOP_N


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def join_prices_signals(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """(ticker, trade_date, price, momentum_12_1) for keys present in both tables."""
    return prices.select("ticker", "trade_date", F.col("adj_close").alias("price")).join(
        signals.select("ticker", "trade_date", "momentum_12_1"),
        ["ticker", "trade_date"],
        "inner",
    )


def paired_prices_signals(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """The rows of :func:`join_prices_signals`, partitioned and sorted by ticker and date.

    Paired inside one exchange by ticker (:func:`pair_by_key`), which the
    return window that follows reuses, where a join would shuffle both sides
    by (ticker, trade_date) and the window would shuffle the result again.
    """
    return pair_by_key(
        prices.select("ticker", "trade_date", F.col("adj_close").alias("price")),
        signals.select("ticker", "trade_date", "momentum_12_1"),
    )


def with_daily_return(joined: DataFrame, fill_forward: bool = True) -> DataFrame:
    """Adds ``daily_return`` = f[i] / f[i-1] - 1 per ticker, in doubles.

    With ``fill_forward`` (the default), f is the latest non-NULL price at or
    before the row, so a missing price after a known one gives 0; without it,
    f is the price itself. NULL on a ticker's first row and when f[i-1] is
    NULL or 0.
    """
    price = F.col("price").cast("double")
    if fill_forward:
        price = F.last(price, ignorenulls=True).over(
            _by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    filled = joined.withColumn("_f", price)
    prev = F.lag("_f", 1).over(_by_ticker())
    return filled.withColumn(
        "daily_return", F.try_divide(F.col("_f"), prev) - F.lit(1.0)
    ).drop("_f")


def daily_return(prices: DataFrame, signals: DataFrame, fill_forward: bool = True) -> DataFrame:
    """(ticker, trade_date, daily_return) over the joined price and signal rows."""
    return with_daily_return(paired_prices_signals(prices, signals), fill_forward).select(
        "ticker", "trade_date", "daily_return"
    )


def filter_valid_signals(with_returns: DataFrame) -> DataFrame:
    """Rows with both momentum and a return; returns must be computed before this filter."""
    return with_returns.where(
        F.col("momentum_12_1").isNotNull() & F.col("daily_return").isNotNull()
    ).select("ticker", "trade_date", "momentum_12_1", "daily_return")


def top_n_momentum(valid: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest stored momentum values per date; ties go to the smaller ticker."""
    by_date = Window.partitionBy("trade_date").orderBy(
        F.col("momentum_12_1").desc(), F.col("ticker").asc()
    )
    return (
        valid.withColumn("rank", F.row_number().over(by_date))
        .where(F.col("rank") <= n)
        .select("trade_date", "ticker", "rank", "momentum_12_1", "daily_return")
    )


def equal_weight_return(picks: DataFrame) -> DataFrame:
    """Mean return and count of each date's picks; dates without picks are absent."""
    return picks.groupBy("trade_date").agg(
        F.avg("daily_return").alias("daily_return"),
        F.count(F.lit(1)).cast("int").alias("n_names"),
    )


def compound(returns: DataFrame, group: str = "strategy_name") -> DataFrame:
    """Adds ``portfolio_value`` = running product of (1 + daily_return) per group.

    No seed row: the first value is 1 plus its return. A NULL return counts as
    a factor of 1, so its row still gets the value reached so far.
    """
    running = (
        Window.partitionBy(group)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factor = F.lit(1.0) + F.coalesce(F.col("daily_return").cast("double"), F.lit(0.0))
    return returns.withColumn("portfolio_value", F.product(factor).over(running))


def backtest_top_momentum(
    prices: DataFrame,
    signals: DataFrame,
    n: int = TOP_N,
    strategy_name: str = STRATEGY_NAME,
    fill_forward: bool = True,
) -> DataFrame:
    """Equity curve of a long-only, equal-weight daily portfolio of the top-``n`` momentum names.

    Day t's picks earn day t's return; momentum ends 21 rows back, so there is
    no look-ahead. Values are compounded unrounded and rounded last.
    """
    valid = filter_valid_signals(with_daily_return(paired_prices_signals(prices, signals), fill_forward))
    daily = equal_weight_return(top_n_momentum(valid, n)).withColumn(
        "strategy_name", F.lit(strategy_name)
    )
    return compound(daily).select(
        "strategy_name",
        "trade_date",
        dec6(F.col("portfolio_value")).alias("portfolio_value"),
        dec6(F.col("daily_return")).alias("daily_return"),
    )


def portfolio_value(equity: DataFrame) -> DataFrame:
    """Recompounded value of each stored curve from its stored returns, to audit stored values."""
    return compound(equity.select("strategy_name", "trade_date", "daily_return")).select(
        "strategy_name", "trade_date", "portfolio_value"
    )


JOIN_PRICES_SIGNALS_SQL = """
SELECT p.ticker, p.trade_date, p.adj_close AS price, s.momentum_12_1
FROM prices_daily p JOIN daily_signals s USING (ticker, trade_date)
"""

_RETURNS_SQL = """
WITH j AS (
  SELECT p.ticker, p.trade_date, p.adj_close AS price, s.momentum_12_1
  FROM prices_daily p JOIN daily_signals s USING (ticker, trade_date)
), f AS (
  SELECT *, last_value(CAST(price AS DOUBLE) IGNORE NULLS) OVER (
           PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM j
), r AS (
  SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY trade_date) AS f_prev FROM f
), ret AS (
  SELECT ticker, trade_date, momentum_12_1,
         CASE WHEN f_prev <> 0 THEN f / f_prev - 1 END AS daily_return
  FROM r
), valid AS (
  SELECT ticker, trade_date, momentum_12_1, daily_return FROM ret
  WHERE momentum_12_1 IS NOT NULL AND daily_return IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date
              ORDER BY momentum_12_1 DESC, ticker) AS rank
  FROM valid
), picks AS (
  SELECT trade_date, ticker, CAST(rank AS INTEGER) AS rank, momentum_12_1, daily_return
  FROM ranked WHERE rank <= 10
), daily AS (
  SELECT trade_date, avg(daily_return) AS daily_return, CAST(count(*) AS INTEGER) AS n_names
  FROM picks GROUP BY trade_date
)
"""

DAILY_RETURN_SQL = _RETURNS_SQL + "SELECT ticker, trade_date, daily_return FROM ret"

FILTER_VALID_SIGNALS_SQL = _RETURNS_SQL + "SELECT * FROM valid"

TOP_N_MOMENTUM_SQL = _RETURNS_SQL + "SELECT * FROM picks"

EQUAL_WEIGHT_RETURN_SQL = _RETURNS_SQL + "SELECT * FROM daily"

BACKTEST_TOP_MOMENTUM_SQL = _RETURNS_SQL + """
SELECT 'top10_momentum_daily' AS strategy_name, trade_date,
       CAST(product(1 + daily_return) OVER (ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)) AS portfolio_value,
       CAST(daily_return AS DECIMAL(18,6)) AS daily_return
FROM daily
"""

PORTFOLIO_VALUE_SQL = """
SELECT strategy_name, trade_date,
       product(1 + coalesce(CAST(daily_return AS DOUBLE), 0)) OVER (
         PARTITION BY strategy_name ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS portfolio_value
FROM backtest_equity
"""
