"""The same studies as single SQL statements over the panel's tables, to compare results with."""

from panelspark.operators.backtest import TOP_N_MOMENTUM_SQL

_HISTORY = """h AS (SELECT p.ticker, p.trade_date, p.adj_close AS price, s.momentum_12_1, s.sma_stack_flag, s.rsi_band
  FROM prices_daily p JOIN daily_signals s ON s.ticker = p.ticker AND s.trade_date = p.trade_date)"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH {_HISTORY}, n AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i FROM h
), f AS (
  SELECT ticker, trade_date, CAST(1 + (5 * (row_number() OVER (PARTITION BY trade_date ORDER BY momentum_12_1 DESC, ticker) - 1))
         // count(*) OVER (PARTITION BY trade_date) AS VARCHAR) AS fifth FROM h WHERE momentum_12_1 IS NOT NULL
), g AS (
  SELECT ticker, trade_date, 'rsi_band' AS signal, rsi_band AS value FROM h
  UNION ALL SELECT ticker, trade_date, 'sma_stack_flag', CAST(sma_stack_flag AS VARCHAR) FROM h
  UNION ALL SELECT ticker, trade_date, 'momentum_fifth', fifth FROM f
), r AS (
  SELECT a.ticker, a.trade_date, horizon, CAST(b.price AS DOUBLE) / CAST(a.price AS DOUBLE) - 1 AS r
  FROM n a CROSS JOIN (VALUES (1), (21), (252)) v(horizon) JOIN n b ON b.ticker = a.ticker AND b.i = a.i + horizon
  WHERE a.price <> 0 AND b.price IS NOT NULL
)
SELECT signal, value, horizon, count(*) AS n_returns, avg(r) AS mean_return, avg(CASE WHEN r > 0 THEN 1 ELSE 0 END) AS hit_rate
FROM g JOIN r ON r.ticker = g.ticker AND r.trade_date = g.trade_date WHERE value IS NOT NULL GROUP BY signal, value, horizon
"""

SCREEN_EPISODES_SQL = f"""
WITH {_HISTORY}, p AS (
  SELECT rule_id, ticker, trade_date, price, trade_date = max(trade_date) OVER (PARTITION BY rule_id, ticker) AS is_last,
         coalesce((require_flag IS NULL OR require_flag = sma_stack_flag) AND (band IS NULL OR band = rsi_band)
                  AND (min_momentum IS NULL OR momentum_12_1 > min_momentum), false) AS passes
  FROM h CROSS JOIN screen_rules
), b AS (
  SELECT *, sum(CASE WHEN passes THEN 0 ELSE 1 END) OVER (PARTITION BY rule_id, ticker ORDER BY trade_date) AS failures FROM p
)
SELECT rule_id, ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_rows,
       CAST(arg_max_null(price, trade_date) AS DOUBLE) / nullif(CAST(arg_min_null(price, trade_date) AS DOUBLE), 0) - 1 AS price_return, bool_or(is_last) AS is_open
FROM b WHERE passes GROUP BY rule_id, ticker, failures
"""

BACKTEST_TURNOVER_SQL = f"""
WITH picks AS ({TOP_N_MOMENTUM_SQL}), d AS (
  SELECT trade_date, count(*) AS k, lag(trade_date) OVER (ORDER BY trade_date) AS prev, lag(count(*)) OVER (ORDER BY trade_date) AS prev_k FROM picks GROUP BY trade_date
), w AS (
  SELECT d.trade_date, 1.0 / d.k AS now, CASE WHEN b.ticker IS NULL THEN 0 ELSE 1.0 / d.prev_k END AS before
  FROM d JOIN picks a ON a.trade_date = d.trade_date LEFT JOIN picks b ON b.trade_date = d.prev AND b.ticker = a.ticker
)
SELECT d.trade_date, d.k AS n_held, count(*) FILTER (WHERE before = 0) AS n_bought, coalesce(d.prev_k, 0) - count(*) FILTER (WHERE before > 0) AS n_sold,
       sum(greatest(now - before, 0)) AS turnover
FROM d JOIN w ON w.trade_date = d.trade_date GROUP BY d.trade_date, d.k, d.prev_k
"""
