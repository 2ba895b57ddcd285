"""Dashboard and audit tables: screener, watchlists, coverage gaps, performance, drawdowns and drift."""

from __future__ import annotations

import datetime as dt

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.ranking import rank_within
from panelspark.operators.indicators import COMPUTE_SIGNALS_SQL, compute_signals
from panelspark.operators.views import latest_date_per_ticker, v_latest_signals, v_signal_history
from panelspark.schemas import SIGNAL_VALUES, TRADING_DAYS_PER_YEAR, VIEW_COLUMNS

ANY = "any"


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Rules keyed by what they require: a flag value or ``any``, a band or ``any``."""
    return rules.select(
        "rule_id",
        F.coalesce(F.col("require_flag").cast("string"), F.lit(ANY)).alias("flag_key"),
        F.coalesce(F.concat(F.lit("band:"), F.col("band")), F.lit(ANY)).alias("band_key"),
        "min_momentum",
    )


def _present(x):
    return x.isNotNull()


def _row_keys(latest: DataFrame) -> DataFrame:
    """Each latest row under every (flag, band) requirement it satisfies: at most four keys."""
    return latest.select(
        "*",
        F.explode(
            F.filter(F.array(F.lit(ANY), F.col("sma_stack_flag").cast("string")), _present)
        ).alias("flag_key"),
    ).select(
        "*",
        F.explode(
            F.filter(F.array(F.lit(ANY), F.concat(F.lit("band:"), F.col("rsi_band"))), _present)
        ).alias("band_key"),
    )


def match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row once for every screener rule that it passes, with the rule's id."""
    return _row_keys(rows).join(_rule_keys(rules), ["flag_key", "band_key"], "inner").where(
        F.col("min_momentum").isNull() | (F.col("momentum_12_1") > F.col("min_momentum"))
    )


def screen_latest(latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule applied to the latest-signals rows, with each passing ticker's rank in its rule.

    A row passes when the rule's flag is NULL or equal to the row's flag, its
    band is NULL or equal to the row's band, and its minimum momentum is NULL
    or strictly below the row's momentum. Instead of pairing every rule with
    every row, each row is listed under the few requirement keys it meets and
    equi-joined to the rules on those keys, so the join emits only matches.
    Rank: momentum descending with NULLs last, then ticker, numbered across tasks.
    """
    ranked = rank_within(
        match_rules(latest, rules),
        "rule_id",
        [F.col("momentum_12_1").desc_nulls_last(), F.col("ticker").asc()],
        name="rank_in_rule",
    )
    return ranked.select(
        "rule_id",
        "ticker",
        "trade_date",
        "price",
        "momentum_12_1",
        "sma_stack_flag",
        "rsi_14",
        "rsi_band",
        "rank_in_rule",
    )


def watchlist_entries(items: DataFrame) -> DataFrame:
    """One row per (watchlist_id, ticker) with the first time it was added; tickers match exactly."""
    return items.groupBy("watchlist_id", "ticker").agg(F.min("added_at").alias("first_added_at"))


def latest_signals_for_watchlist(items: DataFrame, signals: DataFrame, prices: DataFrame) -> DataFrame:
    """The latest-signals rows of each watchlist's tickers, ordered by list and ticker.

    Prices and signals are first cut to the listed tickers with semi-joins
    whose small side is the list of tickers, so only those tickers' rows are
    aggregated and joined.
    """
    entries = watchlist_entries(items)
    listed = entries.select("ticker").distinct()
    latest = v_latest_signals(
        signals.join(listed, "ticker", "left_semi"), prices.join(listed, "ticker", "left_semi"), ordered=False
    )
    return (
        entries.join(latest, "ticker", "inner")
        .select("watchlist_id", "first_added_at", *VIEW_COLUMNS)
        .orderBy("watchlist_id", "ticker")
    )


def price_sma_series(items: DataFrame, signals: DataFrame, prices: DataFrame) -> DataFrame:
    """Price and moving-average history of every watchlist's tickers, for the linked chart.

    Only the listed tickers' prices and signals are paired (semi-joins on the
    small list of tickers first), so the history of unlisted tickers is never
    shuffled.
    """
    chosen = items.select("watchlist_id", "ticker").distinct()
    listed = chosen.select("ticker").distinct()
    history = v_signal_history(
        signals.join(listed, "ticker", "left_semi"), prices.join(listed, "ticker", "left_semi"), ordered=False
    ).select("ticker", "trade_date", "price", "sma_20", "sma_50", "sma_200")
    return (
        chosen.join(history, "ticker", "inner")
        .select("watchlist_id", "ticker", "trade_date", "price", "sma_20", "sma_50", "sma_200")
        .orderBy("watchlist_id", "ticker", "trade_date")
    )


def signal_history_range(
    tickers: DataFrame, signals: DataFrame, prices: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Signal history of the chosen ``tickers`` from ``start`` to ``end``, both included.

    For the date filter of the history chart. Tickers match exactly, and one chosen several times
    gives its rows once. Both tables are cut to the dates and tickers before they are paired.
    """
    chosen = tickers.select("ticker").distinct()

    def cut(table: DataFrame) -> DataFrame:
        dates = F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        return table.where(dates).join(chosen, "ticker", "left_semi")

    return v_signal_history(cut(signals), cut(prices))


def tickers_missing_from_latest(universe: DataFrame, signals: DataFrame, prices: DataFrame) -> DataFrame:
    """Why universe tickers are absent from the latest-signals view.

    ``no_signals`` when the ticker has no signal row; otherwise its newest
    signal date has no price row (``no_price_on_latest``). Prices and signals
    are cut to universe tickers first (semi-joins on the ticker list).
    """
    members = universe.select("ticker").distinct()
    signals = signals.join(members, "ticker", "left_semi")
    prices = prices.join(members, "ticker", "left_semi")
    shown = v_latest_signals(signals, prices, ordered=False).select("ticker")
    priced = prices.select("ticker").distinct().withColumn("has_prices", F.lit(True))
    return (
        members.join(shown, "ticker", "left_anti")
        .join(latest_date_per_ticker(signals), "ticker", "left")
        .join(priced, "ticker", "left")
        .select(
            "ticker",
            F.when(F.col("latest_date").isNull(), F.lit("no_signals"))
            .otherwise(F.lit("no_price_on_latest"))
            .alias("reason"),
            F.col("latest_date").alias("latest_signal_date"),
            F.coalesce(F.col("has_prices"), F.lit(False)).alias("has_prices"),
        )
    )


def performance_summary(equity: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Span, final value, total and annual return, volatility, Sharpe and drawdown per strategy.

    Sharpe uses a risk-free rate of 0 and is NULL when the deviation is 0 or
    undefined. Drawdown measures each value against the highest value so far,
    floored at 1 for the start of the curve.
    """
    running = (
        Window.partitionBy("strategy_name")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    v = F.col("portfolio_value").cast("double")
    r = F.col("daily_return").cast("double")
    marked = equity.select(
        "strategy_name",
        "trade_date",
        v.alias("v"),
        r.alias("r"),
        (v / F.greatest(F.lit(1.0), F.max(v).over(running)) - F.lit(1.0)).alias("drawdown"),
    )
    root_year = math.sqrt(periods_per_year)
    agg = marked.groupBy("strategy_name").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max_by("v", "trade_date").alias("final_value"),
        F.avg("r").alias("mean_r"),
        F.stddev_samp("r").alias("sd_r"),
        F.min("drawdown").alias("max_drawdown"),
    )
    sd = F.col("sd_r")
    return agg.select(
        "strategy_name",
        "start_date",
        "end_date",
        "n_days",
        "final_value",
        (F.col("final_value") - F.lit(1.0)).alias("total_return"),
        (F.pow(F.col("final_value"), F.lit(float(periods_per_year)) / F.col("n_days")) - F.lit(1.0)).alias(
            "annual_return"
        ),
        (sd * F.lit(root_year)).alias("annual_volatility"),
        F.when(sd.isNotNull() & (sd != 0) & ~F.isnan(sd), F.col("mean_r") / sd * F.lit(root_year)).alias(
            "sharpe"
        ),
        "max_drawdown",
    )




PRICE_SMA_SERIES_SQL = """
WITH w AS (SELECT DISTINCT watchlist_id, ticker FROM watchlist_items)
SELECT w.watchlist_id, s.ticker, s.trade_date, p.adj_close AS price, s.sma_20, s.sma_50, s.sma_200
FROM w JOIN daily_signals s USING (ticker)
JOIN prices_daily p ON s.ticker = p.ticker AND s.trade_date = p.trade_date
ORDER BY w.watchlist_id, s.ticker, s.trade_date
"""

TICKERS_MISSING_FROM_LATEST_SQL = """
WITH latest AS (SELECT ticker, max(trade_date) AS trade_date FROM daily_signals GROUP BY ticker),
shown AS (
  SELECT l.ticker FROM latest l JOIN prices_daily p USING (ticker, trade_date)
)
SELECT u.ticker,
       CASE WHEN l.trade_date IS NULL THEN 'no_signals' ELSE 'no_price_on_latest' END AS reason,
       l.trade_date AS latest_signal_date,
       EXISTS (SELECT 1 FROM prices_daily p WHERE p.ticker = u.ticker) AS has_prices
FROM ticker_universe u LEFT JOIN latest l USING (ticker)
WHERE u.ticker NOT IN (SELECT ticker FROM shown)
"""

PERFORMANCE_SUMMARY_SQL = """
WITH m AS (
  SELECT strategy_name, trade_date, CAST(portfolio_value AS DOUBLE) AS v,
         CAST(daily_return AS DOUBLE) AS r,
         CAST(portfolio_value AS DOUBLE) / greatest(1.0, max(CAST(portfolio_value AS DOUBLE)) OVER (
           PARTITION BY strategy_name ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS dd
  FROM backtest_equity
), a AS (
  SELECT strategy_name, min(trade_date) AS start_date, max(trade_date) AS end_date,
         count(*) AS n_days, arg_max(v, trade_date) AS final_value,
         avg(r) AS mean_r, stddev_samp(r) AS sd_r, min(dd) AS max_drawdown
  FROM m GROUP BY strategy_name
)
SELECT strategy_name, start_date, end_date, n_days, final_value, final_value - 1 AS total_return,
       pow(final_value, 252.0 / n_days) - 1 AS annual_return,
       sd_r * sqrt(252) AS annual_volatility,
       CASE WHEN sd_r > 0 THEN mean_r / sd_r * sqrt(252) END AS sharpe,
       max_drawdown
FROM a
"""


def equity_drift(equity: DataFrame) -> DataFrame:
    """Stored equity rows whose value does not follow from the row before and the stored return.

    The expected value is the previous stored value (1 before the first row) times one plus the
    return, a NULL return counting as 0. Values and returns are stored with six decimals, so a row is
    reported when it is further off than their rounding allows, or NULL. An edited value shows up on its own
    row and on the next; a row after a NULL value is not checked.
    """
    order = Window.partitionBy("strategy_name").orderBy("trade_date")
    stored, before = F.col("portfolio_value").cast("double"), F.col("before")
    growth = F.lit(1.0) + F.coalesce(F.col("daily_return").cast("double"), F.lit(0.0))
    rounding = (F.lit(1.0) + F.abs(growth) + F.abs(before)) * 0.5e-6 + 1e-9
    rows = equity.withColumn("before", F.when(F.row_number().over(order) == 1, F.lit(1.0)).otherwise(F.lag(stored).over(order)))
    return rows.where(stored.isNull() | (F.abs(stored - before * growth) > rounding)).select(
        "strategy_name",
        "trade_date",
        F.col("portfolio_value").alias("stored_value"),
        (before * growth).alias("recomputed_value"),
        (stored - before * growth).alias("difference"),
    )


def drawdown_periods(equity: DataFrame) -> DataFrame:
    """Each equity curve's drawdown episodes: peak, trough, recovery and depth.

    The peak is the highest value so far, starting from 1 for the missing
    seed row. An episode runs from a row at the peak through the rows below
    it; it recovers on the first later row back at or above that peak.
    ``peak_date`` is NULL when the curve starts below 1; ``recovery_date`` is
    NULL while the episode is still open. Rows with a NULL value are skipped.
    """
    running = (
        Window.partitionBy("strategy_name")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    v = F.col("v")
    marked = (
        equity.where(F.col("portfolio_value").isNotNull())
        .select("strategy_name", "trade_date", F.col("portfolio_value").cast("double").alias("v"))
        .withColumn("peak", F.greatest(F.lit(1.0), F.max(v).over(running)))
        .withColumn("at_peak", v >= F.col("peak"))
        .withColumn("episode", F.sum(F.col("at_peak").cast("int")).over(running))
    )
    episodes = marked.groupBy("strategy_name", "episode").agg(
        F.min(F.when(F.col("at_peak"), F.col("trade_date"))).alias("peak_date"),
        F.max("peak").alias("peak_value"),
        F.min(F.struct("v", "trade_date"))["trade_date"].alias("trough_date"),
        F.min("v").alias("trough_value"),
        F.count(F.when(~F.col("at_peak"), 1)).alias("n_below"),
        F.min("trade_date").alias("first_date"),
    )
    nxt = Window.partitionBy("strategy_name").orderBy("episode")
    return (
        episodes.withColumn("recovery_date", F.lead("first_date").over(nxt))
        .where(F.col("n_below") > 0)
        .select(
            "strategy_name",
            "peak_date",
            "trough_date",
            "recovery_date",
            "peak_value",
            "trough_value",
            (F.col("trough_value") / F.col("peak_value") - F.lit(1.0)).alias("depth"),
            F.col("n_below").alias("days_below_peak"),
        )
    )


def signal_drift(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """How far each ticker's stored signals are from a fresh computation over stored prices.

    Per ticker: keys in both (``n_compared``), of those the rows where any of
    the seven values differs, NULLs compared as values (``n_differ``, with the
    first such date), price rows without a stored signal row (``n_missing``)
    and stored signal rows without a price row (``n_orphan``), which a refresh
    keeps unchanged.
    """
    fresh = compute_signals(prices).select(
        "ticker", "trade_date", *[F.col(c).alias(f"f_{c}") for c in SIGNAL_VALUES], F.lit(True).alias("_fresh")
    )
    stored = signals.select("ticker", "trade_date", *SIGNAL_VALUES, F.lit(True).alias("_stored"))
    both = fresh.join(stored, ["ticker", "trade_date"], "full_outer")
    same = F.lit(True)
    for c in SIGNAL_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"f_{c}"))
    compared = F.col("_fresh").isNotNull() & F.col("_stored").isNotNull()
    differs = compared & ~same
    return both.groupBy("ticker").agg(
        F.count(F.when(compared, 1)).alias("n_compared"),
        F.count(F.when(differs, 1)).alias("n_differ"),
        F.min(F.when(differs, F.col("trade_date"))).alias("first_differ_date"),
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("_fresh").isNull(), 1)).alias("n_orphan"),
    )



DRAWDOWN_PERIODS_SQL = """
WITH m AS (
  SELECT strategy_name, trade_date, CAST(portfolio_value AS DOUBLE) AS v,
         greatest(1.0, max(CAST(portfolio_value AS DOUBLE)) OVER w) AS peak
  FROM backtest_equity WHERE portfolio_value IS NOT NULL
  WINDOW w AS (PARTITION BY strategy_name ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), e AS (
  SELECT *, v >= peak AS at_peak,
         sum(CASE WHEN v >= peak THEN 1 ELSE 0 END) OVER (
           PARTITION BY strategy_name ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM m
), g AS (
  SELECT strategy_name, episode,
         min(CASE WHEN at_peak THEN trade_date END) AS peak_date,
         max(peak) AS peak_value, min(struct_pack(v := v, d := trade_date)).d AS trough_date,
         min(v) AS trough_value,
         count(*) FILTER (WHERE NOT at_peak) AS n_below, min(trade_date) AS first_date
  FROM e GROUP BY strategy_name, episode
), r AS (
  SELECT *, lead(first_date) OVER (PARTITION BY strategy_name ORDER BY episode) AS recovery_date FROM g
)
SELECT strategy_name, peak_date, trough_date, recovery_date, peak_value, trough_value,
       trough_value / peak_value - 1 AS depth, n_below AS days_below_peak
FROM r WHERE n_below > 0
"""

SIGNAL_DRIFT_SQL = f"""
WITH f AS ({COMPUTE_SIGNALS_SQL}),
b AS (
  SELECT coalesce(f.ticker, s.ticker) AS ticker, coalesce(f.trade_date, s.trade_date) AS trade_date,
         f.ticker IS NOT NULL AS is_fresh, s.ticker IS NOT NULL AS is_stored,
         (f.momentum_12_1 IS DISTINCT FROM s.momentum_12_1 OR f.sma_20 IS DISTINCT FROM s.sma_20
          OR f.sma_50 IS DISTINCT FROM s.sma_50 OR f.sma_200 IS DISTINCT FROM s.sma_200
          OR f.sma_stack_flag IS DISTINCT FROM s.sma_stack_flag OR f.rsi_14 IS DISTINCT FROM s.rsi_14
          OR f.rsi_band IS DISTINCT FROM s.rsi_band) AS differs
  FROM f FULL OUTER JOIN daily_signals s ON f.ticker = s.ticker AND f.trade_date = s.trade_date
)
SELECT ticker,
       count(*) FILTER (WHERE is_fresh AND is_stored) AS n_compared,
       count(*) FILTER (WHERE is_fresh AND is_stored AND differs) AS n_differ,
       min(trade_date) FILTER (WHERE is_fresh AND is_stored AND differs) AS first_differ_date,
       count(*) FILTER (WHERE NOT is_stored) AS n_missing,
       count(*) FILTER (WHERE NOT is_fresh) AS n_orphan
FROM b GROUP BY ticker
"""
