"""Studies of strategies: other parameters and rules, against the market, and name by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import dec6
from panelspark.operators.backtest import compound, equal_weight_return, with_daily_return
from panelspark.operators.reports import match_rules, performance_summary
from panelspark.sources.tables import written

#: Momentum runs from ``long`` to ``skip`` rows back.
LONG_ROWS, SKIP_ROWS, NAMES = (63, 126, 252), (1, 21), (5, 10, 20)
BENCHMARK = "QXM"


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("trade_date")


def momentum_sweep(prices: DataFrame, long_rows: tuple[int, ...] = LONG_ROWS, skip_rows: tuple[int, ...] = SKIP_ROWS, names: tuple[int, ...] = NAMES) -> DataFrame:
    """(long_rows, skip_rows, n_names, n_days, final_value, sharpe, max_drawdown) of the momentum backtest for each combination.

    Only dates on which every combination holds a name count, so that all are compared over the same dates. Prices are shuffled once
    for all look-backs, and a date keeps as many names of each as the largest portfolio has.
    """
    p = F.col("price")
    momentum = F.array(*[F.struct(F.lit(a).alias("long_rows"), F.lit(b).alias("skip_rows"), dec6(
        F.try_divide(F.lag(p, b).over(_by_ticker()).cast("double"), F.lag(p, a).over(_by_ticker()).cast("double")) - 1).alias("momentum")) for a in long_rows for b in skip_rows])
    rows = with_daily_return(prices.select("ticker", "trade_date", F.col("adj_close").alias("price")).withColumn("all", momentum))
    valid = rows.where("daily_return is not null").select("ticker", "trade_date", "daily_return", F.inline("all")).where("momentum is not null")
    best = Window.partitionBy("long_rows", "skip_rows", "trade_date").orderBy(F.desc("momentum"), "ticker")
    picks = valid.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= max(names))
    held = picks.withColumn("n_names", F.explode(F.filter(F.array(*map(F.lit, names)), lambda n: n >= F.col("rank"))))
    daily = written(held.groupBy(F.struct("long_rows", "skip_rows", "n_names").alias("strategy_name"), "trade_date").agg(F.avg("daily_return").alias("daily_return")), "momentum-sweep")
    shared = daily.groupBy("trade_date").count().where(F.col("count") == len(long_rows) * len(skip_rows) * len(names))
    return performance_summary(compound(daily.join(shared, "trade_date", "left_semi"))).select("strategy_name.*", "n_days", "final_value", "sharpe", "max_drawdown")


def backtest_screens(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Equity rows of each screener rule as a daily equal-weight portfolio, named ``screen_<rule_id>``.

    Flags and bands use a day's own price, so a rule holds a ticker from the row after the one that passed it. Rows
    without a return are left out, and so are dates on which a rule holds nothing.
    """
    later = with_daily_return(history).select("ticker", "momentum_12_1", "sma_stack_flag", "rsi_band", F.lead("trade_date").over(_by_ticker()).alias("trade_date"), F.lead("daily_return").over(_by_ticker()).alias("daily_return"))
    held = match_rules(later.where("daily_return is not null"), rules)
    daily = held.groupBy(F.concat(F.lit("screen_"), F.col("rule_id").cast("string")).alias("strategy_name"), "trade_date").agg(F.avg("daily_return").alias("daily_return"))
    return compound(daily).select("strategy_name", "trade_date", dec6(F.col("portfolio_value")).alias("portfolio_value"), dec6(F.col("daily_return")).alias("daily_return"))


def backtest_attribution(picks: DataFrame, universe: DataFrame) -> DataFrame:
    """(ticker, sector, days_held, first_date, last_date, gain): each name's part of the backtest's gain, over the dates that it was held.

    A portfolio spreads the value reached before its date evenly over its names. All gains add up to the final value less 1.
    """
    value = compound(equal_weight_return(picks).withColumn("strategy_name", F.lit("all")))
    before = F.coalesce(F.lag("portfolio_value").over(Window.partitionBy("strategy_name").orderBy("trade_date")), F.lit(1.0))
    stake = value.select("trade_date", (before / F.col("n_names")).alias("stake"))
    gains = picks.join(stake, "trade_date").groupBy("ticker").agg(
        F.count("*").alias("days_held"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.sum(F.col("stake") * F.col("daily_return")).alias("gain"))
    return gains.join(universe.select("ticker", "sector"), "ticker", "left").select("ticker", "sector", "days_held", "first_date", "last_date", "gain")


def backtest_vs_benchmark(equity: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(strategy_name, year, n_days, strategy_return, benchmark_return, excess_return, beta) of each equity curve and calendar year.

    ``benchmark`` has the index's price, ``adj_close``, for each ``trade_date``. Only dates with a value and a price above 0 count. A year starts from the last such
    date before it, or from its own first one. Beta is null with fewer than two changes or a market that did not move.
    """
    index = benchmark.where("adj_close > 0").select("trade_date", F.col("adj_close").cast("double").alias("p"))
    both = equity.select("strategy_name", "trade_date", F.col("portfolio_value").cast("double").alias("v")).where("v is not null").join(index, "trade_date")
    order = Window.partitionBy("strategy_name").orderBy("trade_date")
    rows = both.select("strategy_name", "trade_date", F.year("trade_date").alias("year"), "v", "p", F.lag("v").over(order).alias("v0"), F.lag("p").over(order).alias("p0"))
    dv, dp = F.try_divide("v", "v0") - 1, F.try_divide("p", "p0") - 1
    rows = rows.withColumn("dv", dv).withColumn("dp", F.when(dv.isNotNull(), dp))

    def change(x: str) -> F.Column:
        return F.try_divide(F.max_by(x, "trade_date"), F.min_by(F.coalesce(f"{x}0", x), "trade_date")) - 1

    moved = F.count_distinct("dp") > 1
    years = rows.groupBy("strategy_name", "year").agg(
        F.count("*").alias("n_days"), change("v").alias("strategy_return"), change("p").alias("benchmark_return"),
        F.when(moved, F.try_divide(F.covar_samp("dv", "dp"), F.var_samp("dp"))).alias("beta"))
    return years.select("strategy_name", "year", "n_days", "strategy_return", "benchmark_return", (F.col("strategy_return") - F.col("benchmark_return")).alias("excess_return"), "beta")
