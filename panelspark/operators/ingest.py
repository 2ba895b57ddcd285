"""Bar-feed cleaning and first-write-wins merging into the price table.

The feed resends the same (ticker, date) in many overlapping files, and one
ticker (a benchmark index) can hold a large share of all lines. Every step
that groups by the key therefore aggregates instead of ranking: the winning
line of a key is ``min(struct(received_at, delivery_id, ...))``, which Spark
combines partially on the map side, so each map task ships at most one line
per key, however many copies arrive.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import to_price, to_volume
from panelspark.schemas import DEFAULT_START, PRICE_COLUMNS

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]

# A date bound that stands for the day the job runs.
RUN_DAY = "run_day"


def _date(value: str | dt.date | None) -> Column | None:
    if value is None:
        return None
    if value == RUN_DAY:
        return F.current_date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def coerce_price_rows(bars: DataFrame) -> DataFrame:
    """Raw bar lines as stored price rows, one per line, keeping arrival columns.

    Prices round half away from zero to six decimals, NaN and NULL give NULL;
    volume NaN and NULL give NULL, other values truncate toward zero. ``line``, a
    line's place in its file, is kept where the bars have it.
    """
    return bars.select(
        "ticker",
        F.col("bar_date").alias("trade_date"),
        *[to_price(F.col(c)).alias(c) for c in PRICE_FIELDS],
        to_volume(F.col("volume")).alias("volume"),
        "delivery_id",
        "received_at",
        *(["line"] if "line" in bars.columns else []),
    )


def filter_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bar lines whose ticker equals a universe ticker exactly; repeated lines kept."""
    return bars.join(universe.select("ticker"), "ticker", "left_semi")


def filter_date_range(
    bars: DataFrame,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = RUN_DAY,
    date_col: str = "bar_date",
) -> DataFrame:
    """Lines with start <= date < end; the end defaults to the run day (exclusive).

    ``None`` for either bound leaves that side open.
    """
    return bars.where(_in_range(F.col(date_col), start, end))


def _in_range(d: Column, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= _date(start))
    if end is not None:
        cond = cond & (d < _date(end))
    return cond


def validate_keys(bars: DataFrame) -> DataFrame:
    """Feed keys that are NULL or sit on more than one line, with their distinct adj_close values.

    NULL keys group together. ``n_values`` counts distinct six-decimal
    adj_close values, NULL and NaN not counted.
    """
    rounded = to_price(F.col("adj_close"))
    null_key = F.col("ticker").isNull() | F.col("trade_date").isNull()
    return (
        bars.select("ticker", F.col("bar_date").alias("trade_date"), rounded.alias("v"))
        .groupBy("ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("v").alias("n_values"))
        .where((F.col("n_lines") > 1) | null_key)
        .withColumn("null_key", null_key)
    )


def assert_keys_present(bars: DataFrame, what: str = "batch", date_col: str = "trade_date") -> None:
    """Fail when any line has a NULL ticker or date, before anything is written."""
    bad = bars.where(F.col("ticker").isNull() | F.col(date_col).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"{what} holds a NULL key (ticker, trade_date); nothing was written")


def ticker_coverage(
    bars: DataFrame,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = RUN_DAY,
) -> DataFrame:
    """Per feed ticker (NULL included): lines in the load window, from the start on, before it, without a date.

    One aggregate over the feed, combined on the map side; the result has one
    row per ticker, and both the load checks and the missing-ticker report
    read it.
    """
    d = F.col("bar_date")
    since = _date(start)
    return bars.groupBy("ticker").agg(
        F.count(F.when(_in_range(d, start, end), 1)).alias("in_load_window"),
        F.count(F.when(d >= since if since is not None else d.isNotNull(), 1)).alias("in_window"),
        F.count(F.when(d < since if since is not None else F.lit(False), 1)).alias("lines_before_window"),
        F.count(F.when(d.isNull(), 1)).alias("null_dates"),
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(_in_range(d, start, end), d)).alias("first_date"),
        F.max(F.when(_in_range(d, start, end), d)).alias("last_date"),
    )


class FeedCheck(NamedTuple):
    """What a load must know about its feed before it writes."""

    null_keys: int  # lines with a NULL ticker or date
    candidates: int  # lines of universe tickers in the load window
    first_date: dt.date | None  # of the candidates
    last_date: dt.date | None


def feed_check(coverage: DataFrame, universe: DataFrame) -> FeedCheck:
    """The check of a feed by its :func:`ticker_coverage`."""
    members = universe.select("ticker").distinct().withColumn("_member", F.lit(True))
    row = (
        coverage.join(members, "ticker", "left")
        .agg(
            F.sum(F.when(F.col("ticker").isNull(), F.col("lines")).otherwise(F.col("null_dates"))).alias("null_keys"),
            F.sum(F.when(F.col("_member"), F.col("in_load_window"))).alias("candidates"),
            F.min(F.when(F.col("_member"), F.col("first_date"))).alias("first_date"),
            F.max(F.when(F.col("_member"), F.col("last_date"))).alias("last_date"),
        )
        .collect()[0]
    )
    return FeedCheck(row["null_keys"] or 0, row["candidates"] or 0, row["first_date"], row["last_date"])


def missing_from_coverage(universe: DataFrame, coverage: DataFrame) -> DataFrame:
    """Universe tickers without a line from the start on, with their count of earlier lines."""
    return (
        universe.select("ticker")
        .join(coverage, "ticker", "left")
        .where(F.coalesce(F.col("in_window"), F.lit(0)) == 0)
        .select("ticker", F.coalesce(F.col("lines_before_window"), F.lit(0)).alias("lines_before_window"))
    )


def missing_tickers(
    universe: DataFrame, bars: DataFrame, start: str | dt.date | None = DEFAULT_START
) -> DataFrame:
    """Universe tickers with no line dated from ``start``, and their count of earlier lines.

    Lines with NULL or NaN prices still count as data.
    """
    return missing_from_coverage(universe, ticker_coverage(bars, start, None))


def assert_any_covered(universe: DataFrame, bars: DataFrame, start: str | dt.date | None = DEFAULT_START) -> None:
    """Fail when no universe ticker has a line in the window: there is nothing to load."""
    covered = ticker_coverage(bars, start, None).where("in_window > 0")  # a row a ticker, not the feed, meets the universe
    if filter_universe(covered, universe).limit(1).count() == 0:
        raise RuntimeError("no universe ticker has bars in the load window")


def _arrival_order(coerced: DataFrame) -> Column:
    """Sort key of a line among the lines of its key: earliest arrival, smaller delivery, higher up in its file,
    smaller adjusted close (NULL last), then fewer NULL fields and smaller values."""
    payload = PRICE_COLUMNS[2:]
    n_nulls = sum((F.col(c).isNull().cast("int") for c in payload), F.lit(0))
    line = ["line"] if "line" in coerced.columns else []
    no_close = F.col("adj_close").isNull().alias("no_close")
    return F.struct("received_at", "delivery_id", *line, no_close, F.col("adj_close").alias("by_close"), n_nulls.alias("n_nulls"), *payload)


def first_arrivals(coerced: DataFrame) -> DataFrame:
    """The earliest-received line of each (ticker, trade_date), ties to the smaller delivery.

    Lines with a place in their file (``line``) are then taken from the top. Lines still tied go to the
    one with the smaller adjusted close, then with fewer NULL fields, then to the smaller values, so the pick is deterministic. An
    aggregate of the minimum struct, so copies of a hot key collapse on the
    map side before the shuffle.
    """
    return coerced.groupBy("ticker", "trade_date").agg(F.min(_arrival_order(coerced)).alias("w")).select(
        "ticker", "trade_date", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS[2:]]
    )


def absent_from(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` whose key is not stored yet; only the key columns of ``stored`` are read."""
    key = ["ticker", "trade_date"]
    return rows.join(stored.select(*key), key, "left_anti")


def new_price_rows(coerced: DataFrame, stored: DataFrame) -> DataFrame:
    """First-arrived rows of keys not yet stored: the rows a first-write-wins load appends."""
    return absent_from(first_arrivals(coerced), stored)


def insert_prices_if_absent(coerced: DataFrame, stored: DataFrame) -> DataFrame:
    """The price table after a first-write-wins merge: stored rows plus new keys' first lines."""
    return stored.select(*PRICE_COLUMNS).unionByName(new_price_rows(coerced, stored))


def restated_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose feed lines and stored row carry two or more distinct six-decimal adj_close values.

    ``kept_value`` is what first-write-wins keeps: the stored value when the
    key is stored, else that of the line :func:`first_arrivals` picks. Feed
    lines and stored rows go through one aggregate per key; its distinct
    count is planned as a (key, value) aggregate first, so copies of a hot key
    collapse on the map side.
    """
    key = ["ticker", "trade_date"]
    coerced = coerce_price_rows(bars)
    lines = coerced.select(
        *key, F.col("adj_close").alias("v"), _arrival_order(coerced).alias("ord"), F.lit(False).alias("is_stored")
    )
    kept = stored.select(
        *key, F.col("adj_close").alias("v"), F.lit(None).cast(lines.schema["ord"].dataType).alias("ord"),
        F.lit(True).alias("is_stored"),
    )
    per_key = lines.unionByName(kept).groupBy(*key).agg(
        F.count(F.when(~F.col("is_stored"), 1)).alias("n_lines"),
        F.max(F.col("is_stored")).alias("has_stored"),
        F.max(F.when(F.col("is_stored"), F.col("v"))).alias("stored_v"),
        F.min("ord").alias("first"),
        F.countDistinct("v").alias("n_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    return per_key.where((F.col("n_lines") > 0) & (F.col("n_values") >= 2)).select(
        *key,
        F.when(F.col("has_stored"), F.col("stored_v")).otherwise(F.col("first.adj_close")).alias("kept_value"),
        "min_value",
        "max_value",
        "n_values",
    )


def newest_closes(bars: DataFrame) -> DataFrame:
    """(ticker, trade_date, newest_close): the last received adjusted close of each key that has one.

    Ties go to the greater delivery, then to the greater value. NULL and NaN don't count.
    """
    priced = bars.where(F.col("adj_close").isNotNull() & ~F.isnan("adj_close"))
    newest = F.max(F.struct("received_at", "delivery_id", "adj_close")).alias("w")
    return priced.groupBy("ticker", F.col("bar_date").alias("trade_date")).agg(newest).select(
        "ticker", "trade_date", to_price(F.col("w.adj_close")).alias("newest_close")
    )


def with_newest_closes(prices: DataFrame, newest: DataFrame) -> DataFrame:
    """``prices`` with the closes of ``newest`` in place of their own, where it has one; no row is added or lost."""
    closes = F.coalesce("newest_close", "adj_close").alias("adj_close")
    return prices.join(newest, ["ticker", "trade_date"], "left").select(*[closes if c == "adj_close" else c for c in PRICE_COLUMNS])


def preview_prices(bars: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines by ticker (byte order), date, arrival and delivery."""
    return bars.orderBy("ticker", "bar_date", "received_at", "delivery_id").limit(n)


COERCE_PRICE_ROWS_SQL = """
SELECT ticker, bar_date AS trade_date,
       CASE WHEN NOT isnan(open) THEN CAST(open AS DECIMAL(18,6)) END AS open,
       CASE WHEN NOT isnan(high) THEN CAST(high AS DECIMAL(18,6)) END AS high,
       CASE WHEN NOT isnan(low) THEN CAST(low AS DECIMAL(18,6)) END AS low,
       CASE WHEN NOT isnan(close) THEN CAST(close AS DECIMAL(18,6)) END AS close,
       CASE WHEN NOT isnan(adj_close) THEN CAST(adj_close AS DECIMAL(18,6)) END AS adj_close,
       CASE WHEN NOT isnan(volume) THEN CAST(trunc(volume) AS BIGINT) END AS volume,
       delivery_id, received_at
FROM bar_feed
"""

FILTER_UNIVERSE_SQL = """
SELECT * FROM bar_feed WHERE ticker IN (SELECT ticker FROM ticker_universe)
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM bar_feed WHERE bar_date >= DATE '2015-01-01' AND bar_date < DATE '2025-07-01'
"""

VALIDATE_KEYS_SQL = """
SELECT ticker, bar_date AS trade_date, count(*) AS n_lines,
       count(DISTINCT CASE WHEN NOT isnan(adj_close) THEN CAST(adj_close AS DECIMAL(18,6)) END) AS n_values,
       (ticker IS NULL OR bar_date IS NULL) AS null_key
FROM bar_feed GROUP BY ticker, bar_date
HAVING count(*) > 1 OR ticker IS NULL OR bar_date IS NULL
"""

MISSING_TICKERS_SQL = """
SELECT u.ticker, count(b.ticker) FILTER (WHERE b.bar_date < DATE '2015-01-01') AS lines_before_window
FROM ticker_universe u LEFT JOIN bar_feed b ON b.ticker = u.ticker
GROUP BY u.ticker
HAVING count(b.ticker) FILTER (WHERE b.bar_date >= DATE '2015-01-01') = 0
"""

_FIRST_ARRIVALS_SQL = """
WITH c AS (
  SELECT ticker, bar_date AS trade_date,
         CASE WHEN NOT isnan(open) THEN CAST(open AS DECIMAL(18,6)) END AS open,
         CASE WHEN NOT isnan(high) THEN CAST(high AS DECIMAL(18,6)) END AS high,
         CASE WHEN NOT isnan(low) THEN CAST(low AS DECIMAL(18,6)) END AS low,
         CASE WHEN NOT isnan(close) THEN CAST(close AS DECIMAL(18,6)) END AS close,
         CASE WHEN NOT isnan(adj_close) THEN CAST(adj_close AS DECIMAL(18,6)) END AS adj_close,
         CASE WHEN NOT isnan(volume) THEN CAST(trunc(volume) AS BIGINT) END AS volume,
         delivery_id, received_at
  FROM bar_feed {where}
), w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
              ORDER BY received_at, delivery_id, adj_close NULLS LAST,
                       (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT
                       + (close IS NULL)::INT + (adj_close IS NULL)::INT + (volume IS NULL)::INT,
                       open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                       adj_close NULLS FIRST, volume NULLS FIRST) AS rn FROM c) WHERE rn = 1
)
SELECT ticker, trade_date, open, high, low, close, adj_close, volume FROM prices_daily
UNION ALL
SELECT ticker, trade_date, open, high, low, close, adj_close, volume FROM w
WHERE NOT EXISTS (SELECT 1 FROM prices_daily p
                  WHERE p.ticker = w.ticker AND p.trade_date = w.trade_date)
"""

INSERT_PRICES_IF_ABSENT_SQL = _FIRST_ARRIVALS_SQL.format(where="")

INGEST_PRICES_SQL = _FIRST_ARRIVALS_SQL.format(
    where="WHERE ticker IN (SELECT ticker FROM ticker_universe) AND bar_date >= DATE '2015-01-01'"
)

RESTATED_BARS_SQL = """
WITH l AS (
  SELECT ticker, bar_date AS trade_date, received_at, delivery_id,
         CASE WHEN NOT isnan(open) THEN CAST(open AS DECIMAL(18,6)) END AS open,
         CASE WHEN NOT isnan(high) THEN CAST(high AS DECIMAL(18,6)) END AS high,
         CASE WHEN NOT isnan(low) THEN CAST(low AS DECIMAL(18,6)) END AS low,
         CASE WHEN NOT isnan(close) THEN CAST(close AS DECIMAL(18,6)) END AS close,
         CASE WHEN NOT isnan(adj_close) THEN CAST(adj_close AS DECIMAL(18,6)) END AS v,
         CASE WHEN NOT isnan(volume) THEN CAST(trunc(volume) AS BIGINT) END AS volume
  FROM bar_feed
), firsts AS (
  SELECT ticker, trade_date, v AS first_v FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
              ORDER BY received_at, delivery_id, v NULLS LAST,
                       (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT
                       + (close IS NULL)::INT + (v IS NULL)::INT + (volume IS NULL)::INT,
                       open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                       v NULLS FIRST, volume NULLS FIRST) AS rn FROM l) WHERE rn = 1
), vals AS (
  SELECT ticker, trade_date, v FROM l WHERE v IS NOT NULL
  UNION
  SELECT p.ticker, p.trade_date, p.adj_close FROM prices_daily p
  WHERE p.adj_close IS NOT NULL
    AND EXISTS (SELECT 1 FROM l WHERE l.ticker = p.ticker AND l.trade_date = p.trade_date)
), agg AS (
  SELECT ticker, trade_date, min(v) AS min_value, max(v) AS max_value, count(*) AS n_values
  FROM vals GROUP BY ticker, trade_date HAVING count(*) >= 2
)
SELECT a.ticker, a.trade_date,
       CASE WHEN p.ticker IS NOT NULL THEN p.adj_close ELSE f.first_v END AS kept_value,
       a.min_value, a.max_value, a.n_values
FROM agg a JOIN firsts f USING (ticker, trade_date)
LEFT JOIN prices_daily p ON p.ticker = a.ticker AND p.trade_date = a.trade_date
"""

PREVIEW_PRICES_SQL = """
SELECT * FROM bar_feed ORDER BY ticker, bar_date, received_at, delivery_id LIMIT 5
"""
