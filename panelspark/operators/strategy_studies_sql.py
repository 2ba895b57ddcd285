"""The strategy studies as single SQL statements over the panel's tables, to compare results with."""

from panelspark.operators.backtest import TOP_N_MOMENTUM_SQL

MOMENTUM_SWEEP_SQL = """
WITH q AS (
  SELECT ticker, trade_date, CAST(adj_close AS DOUBLE) AS p,
         last_value(CAST(adj_close AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM prices_daily
), r AS (
  SELECT ticker, trade_date, f / nullif(lag(f) OVER w, 0) - 1 AS ret, lag(p, 1) OVER w AS p1, lag(p, 21) OVER w AS p21, lag(p, 63) OVER w AS p63, lag(p, 126) OVER w AS p126, lag(p, 252) OVER w AS p252
  FROM q WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), m AS (
  SELECT l, s, ticker, trade_date, ret, CAST(CASE s WHEN 1 THEN p1 ELSE p21 END / nullif(CASE l WHEN 63 THEN p63 WHEN 126 THEN p126 ELSE p252 END, 0) - 1 AS DECIMAL(18,6)) AS momentum
  FROM r CROSS JOIN (VALUES (63), (126), (252)) x(l) CROSS JOIN (VALUES (1), (21)) z(s)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY l, s, trade_date ORDER BY momentum DESC, ticker) AS rank FROM m WHERE momentum IS NOT NULL AND ret IS NOT NULL
), d AS (
  SELECT *, count(*) OVER (PARTITION BY trade_date) AS together
  FROM (SELECT l, s, n, trade_date, avg(ret) AS ret FROM k JOIN (VALUES (5), (10), (20)) v(n) ON rank <= n GROUP BY l, s, n, trade_date)
), v AS (
  SELECT *, product(1 + ret) OVER (PARTITION BY l, s, n ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM d WHERE together = 18
), t AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY l, s, n ORDER BY trade_date)) - 1 AS fall FROM v)
SELECT l AS long_rows, s AS skip_rows, n AS n_names, count(*) AS n_days, arg_max(value, trade_date) AS final_value,
       avg(ret) / nullif(stddev_samp(ret), 0) * sqrt(252) AS sharpe, min(fall) AS max_drawdown
FROM t GROUP BY l, s, n
"""

BACKTEST_SCREENS_SQL = """
WITH h AS (
  SELECT ticker, trade_date, momentum_12_1, sma_stack_flag, rsi_band, row_number() OVER w AS i, last_value(CAST(adj_close AS DOUBLE) IGNORE NULLS) OVER w AS f
  FROM prices_daily JOIN daily_signals USING (ticker, trade_date) WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT 'screen_' || rule_id AS strategy_name, b.trade_date, avg(b.f / a.f - 1) AS r
  FROM h a JOIN h b ON b.ticker = a.ticker AND b.i = a.i + 1 JOIN screen_rules
    ON (require_flag IS NULL OR require_flag = a.sma_stack_flag) AND (band IS NULL OR band = a.rsi_band) AND (min_momentum IS NULL OR a.momentum_12_1 > min_momentum)
  WHERE a.f <> 0 AND b.f IS NOT NULL GROUP BY rule_id, b.trade_date
), n AS (
  SELECT strategy_name, trade_date, CAST(product(1 + r) OVER (PARTITION BY strategy_name ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)) AS portfolio_value,
         CAST(r AS DECIMAL(18,6)) AS daily_return FROM d
)
SELECT * FROM n UNION ALL SELECT strategy_name, trade_date, portfolio_value, daily_return FROM backtest_equity ANTI JOIN n USING (strategy_name, trade_date)
"""

BACKTEST_ATTRIBUTION_SQL = f"""
WITH picks AS ({TOP_N_MOMENTUM_SQL}), d AS (SELECT trade_date, avg(daily_return) AS r, count(*) AS k FROM picks GROUP BY trade_date),
w AS (SELECT trade_date, k, coalesce(product(1 + r) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS value FROM d)
SELECT p.ticker, any_value(u.sector) AS sector, count(*) AS days_held, min(p.trade_date) AS first_date, max(p.trade_date) AS last_date, sum(value * p.daily_return / k) AS gain
FROM picks p JOIN w ON w.trade_date = p.trade_date LEFT JOIN ticker_universe u ON u.ticker = p.ticker GROUP BY p.ticker
"""

BACKTEST_VS_BENCHMARK_SQL = """
WITH lines AS (
  SELECT bar_date AS trade_date, CASE WHEN NOT isnan(adj_close) THEN CAST(adj_close AS DECIMAL(18,6)) END AS p, received_at, delivery_id
  FROM bar_feed WHERE ticker = 'QXM' AND bar_date >= DATE '2015-01-01' AND 'QXM' IN (SELECT ticker FROM ticker_universe)
), m AS (
  SELECT trade_date, adj_close AS p FROM prices_daily WHERE ticker = 'QXM'
  UNION ALL SELECT trade_date, p FROM (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY received_at, delivery_id, p NULLS LAST) AS place FROM lines)
  WHERE place = 1 AND trade_date NOT IN (SELECT trade_date FROM prices_daily WHERE ticker = 'QXM')
), c AS (
  SELECT strategy_name AS s, trade_date AS d, CAST(portfolio_value AS DOUBLE) AS v, CAST(p AS DOUBLE) AS p
  FROM backtest_equity JOIN m USING (trade_date) WHERE portfolio_value IS NOT NULL AND p > 0
), e AS (SELECT *, lag(v) OVER (PARTITION BY s ORDER BY d) AS v0, lag(p) OVER (PARTITION BY s ORDER BY d) AS p0 FROM c),
g AS (SELECT *, v / nullif(v0, 0) - 1 AS dv, p / p0 - 1 AS dp FROM e),
y AS (
  SELECT s, year(d) AS year, count(*) AS n, arg_max(v, d) / nullif(arg_min(coalesce(v0, v), d), 0) - 1 AS a, arg_max(p, d) / arg_min(coalesce(p0, p), d) - 1 AS b,
         CASE WHEN count(DISTINCT dp) FILTER (dv IS NOT NULL) > 1 THEN regr_slope(dv, dp) END AS beta FROM g GROUP BY s, year(d)
)
SELECT s AS strategy_name, year, n AS n_days, a AS strategy_return, b AS benchmark_return, a - b AS excess_return, beta FROM y
"""
