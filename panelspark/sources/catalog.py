"""The panel in Spark's catalog: three tables and the three views that dashboards read.

:func:`init_catalog` is safe to repeat: tables that exist keep their rows, views are replaced. With a
catalog that outlives the session, such as a Hive metastore, SQL users find all six by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.schemas import EQUITY_COLUMNS, SIGNAL_VALUES
from panelspark.sources.store import STORED, PanelStore

_HISTORY = f"""SELECT ticker, trade_date, adj_close AS price, {', '.join(SIGNAL_VALUES)}
FROM {{prices_daily}} JOIN {{daily_signals}} USING (ticker, trade_date)"""

#: What each view selects; the names in braces stand for the store's tables.
VIEWS = {
    "v_latest_signals": f"{_HISTORY} WHERE (ticker, trade_date) IN (SELECT ticker, max(trade_date) FROM {{daily_signals}} GROUP BY ticker) ORDER BY ticker",
    "v_signal_history": f"{_HISTORY} ORDER BY ticker, trade_date",
    "v_backtest_equity": f"SELECT {', '.join(EQUITY_COLUMNS)} FROM {{backtest_equity}} ORDER BY strategy_name, trade_date",
}


def init_catalog(store: PanelStore) -> None:
    """Creates the tables that are missing and creates or replaces the views."""
    tables = {name: store.table(name) for name in STORED}
    for name, query in VIEWS.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW `{store.database}`.`{name}` AS {query.format(**tables)}")


def describe_catalog(store: PanelStore) -> DataFrame:
    """(object_name, is_view, n_rows, first_date, last_date) of the panel's tables and views in the catalog."""
    found = [t for t in store.spark.catalog.listTables(store.database) if not t.isTemporary and (t.name in STORED or t.name in VIEWS)]
    rows = [store.spark.table(f"`{store.database}`.`{t.name}`").agg(
        F.lit(t.name.lower()).alias("object_name"), F.lit(t.tableType == "VIEW").alias("is_view"), F.count("*").alias("n_rows"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")) for t in found]
    return reduce(DataFrame.unionByName, rows)
