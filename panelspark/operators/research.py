"""Studies of the stored signals and of the backtest: what signals were worth, when rules held, what was traded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.indicators import compute_signals
from panelspark.operators.ranking import rank_within
from panelspark.operators.reports import match_rules
from panelspark.sources.tables import written

#: Rows ahead at which returns are measured: a day, a month and a year of trading.
HORIZONS = (1, 21, 252)
FIFTHS = 5


def _by_date() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _change(now: Column, before: Column) -> Column:
    """now / before - 1 in doubles; NULL if either is missing or ``before`` is 0."""
    return F.try_divide(now.cast("double"), before.cast("double")) - 1


def signal_forward_returns(history: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """(signal, value, horizon, n_returns, mean_return, hit_rate): later returns by RSI band, stack flag and momentum fifth.

    ``history`` holds price and signals of each ticker and date. A row's return at a horizon is taken that many rows of its ticker later.
    Fifth 1 holds a date's highest momentum, ties going to the smaller ticker; rows without a later price take part in the ranking.
    Ranks are numbered across tasks, so a date may have any number of tickers.
    """
    returns = F.array(*[F.struct(F.lit(h).alias("horizon"), _change(F.lead("price", h).over(_by_date()), F.col("price")).alias("r")) for h in horizons])
    rows = written(history.select("ticker", "trade_date", "momentum_12_1", "sma_stack_flag", "rsi_band", returns.alias("returns")), "forward-returns")
    ranked = rank_within(rows.where("momentum_12_1 is not null").select("ticker", "trade_date", "momentum_12_1", "returns"), "trade_date", [F.desc("momentum_12_1"), F.asc("ticker")])
    sizes = rows.groupBy("trade_date").agg(F.count("momentum_12_1").alias("n"))
    fifth = F.floor(F.lit(FIFTHS) * (F.col("rank") - 1) / F.col("n")) + 1

    def grouped(rows: DataFrame, signal: str, value: Column) -> DataFrame:
        return rows.select(F.lit(signal).alias("signal"), value.cast("string").alias("value"), F.inline("returns")).where("value is not null and r is not null")

    every = grouped(rows, "rsi_band", F.col("rsi_band")).unionByName(grouped(rows, "sma_stack_flag", F.col("sma_stack_flag"))).unionByName(
        grouped(ranked.join(sizes, "trade_date"), "momentum_fifth", fifth.cast("int")))
    return every.groupBy("signal", "value", "horizon").agg(
        F.count("*").alias("n_returns"), F.avg("r").alias("mean_return"), F.avg((F.col("r") > 0).cast("int")).alias("hit_rate"))


def screen_episodes(history: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule_id, ticker, start_date, end_date, n_rows, price_return, is_open): unbroken runs of rows that pass a screener rule.

    A run counts rows of the ticker's history, so dates without a row don't end it. It is open if it lasts to the ticker's
    last row. Rules and rows meet by what a rule requires, so only passing rows are shuffled.
    """
    numbered = history.select("ticker", "trade_date", "price", "momentum_12_1", "sma_stack_flag", "rsi_band",
                              F.row_number().over(_by_date()).alias("place"), F.lead("trade_date").over(_by_date()).isNull().alias("is_last"))
    passing = match_rules(numbered, rules)
    # Successive rows keep the distance between their place in the history and among the passing rows.
    run = F.col("place") - F.row_number().over(Window.partitionBy("rule_id", "ticker").orderBy("trade_date"))
    ends = F.struct("trade_date", "price", "is_last")
    runs = passing.withColumn("run", run).groupBy("rule_id", "ticker", "run").agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count("*").alias("n_rows"))
    return runs.select("rule_id", "ticker", F.col("first.trade_date").alias("start_date"), F.col("last.trade_date").alias("end_date"), "n_rows",
                       _change(F.col("last.price"), F.col("first.price")).alias("price_return"), F.col("last.is_last").alias("is_open"))


def backtest_turnover(picks: DataFrame) -> DataFrame:
    """(trade_date, n_held, n_bought, n_sold, turnover) of each date's portfolio against the one before it.

    ``picks`` holds the names of each date, all weighing the same. Turnover is the sum of the weights that rose. The portfolios are one
    short row a date, so a single task can put them in order.
    """
    by_date = picks.groupBy("trade_date").agg(F.collect_set("ticker").alias("now"))
    held = by_date.withColumn("before", F.coalesce(F.lag("now").over(Window.orderBy("trade_date")), F.array().cast("array<string>")))
    n, bought = F.size("now"), F.size(F.array_except("now", "before"))
    more = F.greatest(F.lit(0.0), 1 / n - F.coalesce(F.try_divide(F.lit(1.0), F.size("before")), F.lit(0.0)))
    return held.select("trade_date", n.cast("long").alias("n_held"), bought.cast("long").alias("n_bought"),
                       F.size(F.array_except("before", "now")).cast("long").alias("n_sold"), (bought / n + (n - bought) * more).alias("turnover"))


def restatement_impact(kept: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows whose stack flag or RSI band differs if the ``newest`` closes replace those of the price table ``kept``.

    Returns the key with both closes, flags and bands. A changed close reaches the later signals of its own ticker only, so no other ticker is
    computed.
    """
    key = ["ticker", "trade_date"]
    both = kept.join(newest, key, "left").select(*key, F.col("adj_close").alias("kept_close"), F.coalesce("newest_close", "adj_close").alias("newest_close"))
    both = written(both, "both-closes")
    both = both.join(both.where("not kept_close <=> newest_close").select("ticker").distinct(), "ticker", "left_semi")

    def signals(version: str) -> DataFrame:
        found = compute_signals(both.select(*key, F.col(f"{version}_close").alias("adj_close")))
        return found.select(*key, F.col("sma_stack_flag").alias(f"{version}_flag"), F.col("rsi_band").alias(f"{version}_band"))

    rows = both.join(signals("kept"), key).join(signals("newest"), key).where("not (kept_flag <=> newest_flag and kept_band <=> newest_band)")
    return rows.select(*key, "kept_close", "newest_close", "kept_flag", "newest_flag", "kept_band", "newest_band")
