"""What a load made of its feed, and what the next download has to ask for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schemas import DEFAULT_START

FATES = ("outside_universe", "outside_window", "already_stored", "superseded", "loaded")


def audit_load(bars: DataFrame, universe: DataFrame, stored: DataFrame, start: str | dt.date = DEFAULT_START) -> DataFrame:
    """(delivery_id, n_lines, n_<fate> ...): what a load of ``bars`` onto ``stored`` does with the lines of each delivery.

    A line has the first fate of ``FATES`` that applies. Of the lines of a key one is loaded, the earliest received, and the others
    are superseded. Lines are counted by key and delivery before they meet any table, so resent files stay cheap.
    """
    lines = bars.groupBy("ticker", "bar_date", "delivery_id").agg(F.count("*").alias("n"), F.min("received_at").alias("at"))
    members = universe.select("ticker").distinct().withColumn("listed", F.lit(True))
    kept = stored.select("ticker", F.col("trade_date").alias("bar_date")).distinct().withColumn("kept", F.lit(True))
    fate = F.when(F.col("listed").isNull(), "outside_universe").when(F.col("bar_date") < F.lit(start).cast("date"), "outside_window").when(F.col("kept"), "already_stored").otherwise("candidate")
    judged = lines.join(members, "ticker", "left").join(kept, ["ticker", "bar_date"], "left").select("ticker", "bar_date", "delivery_id", "n", "at", fate.alias("fate"))
    counts = judged.groupBy("delivery_id").agg(F.sum("n").alias("n_lines"), *[
        F.sum(F.when(F.col("fate") == f, F.col("n")).otherwise(0)).alias(f"n_{f}") for f in (*FATES[:3], "candidate")])
    first = F.min(F.struct("at", "delivery_id")).alias("first")
    loaded = judged.where("fate = 'candidate'").groupBy("ticker", "bar_date").agg(first).groupBy(F.col("first.delivery_id").alias("delivery_id")).agg(F.count("*").alias("won"))
    won = F.coalesce("won", F.lit(0))
    return counts.join(loaded, "delivery_id", "left").select(
        "delivery_id", "n_lines", *[f"n_{f}" for f in FATES[:3]], (F.col("n_candidate") - won).alias("n_superseded"), won.alias("n_loaded"))


def plan_downloads(universe: DataFrame, stored: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """(ticker, start_date, end_date): the date ranges, end not included, that each universe ticker still lacks from ``start`` to ``end``.

    A gap is a run of trading days, on which any ticker has a row, between two rows of the ticker. The days after its last row are asked
    for too, those before its first one are not, and a ticker without rows lacks the whole span. Each row knows its
    neighbouring trading days, so no ticker is compared with the whole calendar.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = stored.where(F.col("trade_date") >= first).where(F.col("trade_date") < last).select("ticker", "trade_date")
    calendar = Window.orderBy("trade_date")  # one row a trading day
    days = rows.select("trade_date").distinct().select("trade_date", F.lag("trade_date").over(calendar).alias("day_before"), F.lead("trade_date").over(calendar).alias("day_after"))
    names, by_date = universe.select("ticker").distinct(), Window.partitionBy("ticker").orderBy("trade_date")
    held = rows.join(names, "ticker", "left_semi").join(days, "trade_date").select(
        "ticker", "trade_date", "day_after", F.lead("trade_date").over(by_date).alias("next"), F.lead("day_before").over(by_date).alias("before_next"))
    is_last, next_day = F.col("next").isNull(), F.date_add("trade_date", 1)
    gaps = held.where(is_last | (F.col("before_next") > F.col("trade_date"))).select(
        "ticker", F.when(is_last, next_day).otherwise(F.col("day_after")).alias("start_date"), F.when(is_last, last).otherwise(F.date_add("before_next", 1)).alias("end_date"))
    unseen = names.join(rows, "ticker", "left_anti").select("ticker", first.alias("start_date"), last.alias("end_date"))
    return gaps.unionByName(unseen).where("start_date < end_date")


AUDIT_LOAD_SQL = """
WITH l AS (
  SELECT ticker, bar_date, delivery_id, received_at,
         CASE WHEN ticker NOT IN (SELECT ticker FROM ticker_universe) THEN 1 WHEN bar_date < DATE '2015-01-01' THEN 2
              WHEN (ticker, bar_date) IN (SELECT (ticker, trade_date) FROM prices_daily) THEN 3 ELSE 4 END AS fate
  FROM bar_feed
), r AS (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date, fate ORDER BY received_at, delivery_id) AS place FROM l)
SELECT delivery_id, count(*) AS n_lines, count(*) FILTER (fate = 1) AS n_outside_universe, count(*) FILTER (fate = 2) AS n_outside_window,
       count(*) FILTER (fate = 3) AS n_already_stored, count(*) FILTER (fate = 4 AND place > 1) AS n_superseded, count(*) FILTER (fate = 4 AND place = 1) AS n_loaded
FROM r GROUP BY delivery_id
"""

PLAN_DOWNLOADS_SQL = """
WITH p AS (SELECT DISTINCT ticker, trade_date FROM prices_daily WHERE trade_date >= DATE '2015-01-01' AND trade_date < DATE '2026-01-01'),
d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i FROM (SELECT DISTINCT trade_date FROM p)),
s AS (SELECT ticker, min(trade_date) AS a, max(trade_date) AS b FROM p GROUP BY ticker),
m AS (
  SELECT u.ticker, d.trade_date, d.i - row_number() OVER (PARTITION BY u.ticker ORDER BY d.i) AS run
  FROM ticker_universe u JOIN s ON s.ticker = u.ticker JOIN d ON d.trade_date BETWEEN s.a AND s.b
  LEFT JOIN p ON p.ticker = u.ticker AND p.trade_date = d.trade_date WHERE p.ticker IS NULL
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) + 1 AS end_date FROM m GROUP BY ticker, run
UNION ALL
SELECT u.ticker, coalesce(s.b + 1, DATE '2015-01-01'), DATE '2026-01-01' FROM ticker_universe u LEFT JOIN s ON s.ticker = u.ticker
WHERE s.b IS NULL OR s.b + 1 < DATE '2026-01-01'
"""
