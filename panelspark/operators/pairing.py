"""Inner join of two per-ticker daily tables inside one exchange by ticker.

Both tables hold at most one row per (ticker, trade_date). Stacking them and
sorting each ticker's rows by (date, side) puts a key's left row right before
its right row, so a window ``lead`` pairs them. Compared with a join on
(ticker, trade_date), which shuffles both sides by that key, this costs one
exchange by ticker, which later ticker windows reuse; with ``ordered``, the
exchange is a range partitioning on ticker, so the rows also come out sorted
by (ticker, trade_date) without another exchange or sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["ticker", "trade_date"]


def pair_by_key(left: DataFrame, right: DataFrame, ordered: bool = False) -> DataFrame:
    """Rows of ``left`` joined with ``right`` on (ticker, trade_date), keys present in both.

    Output columns: the key, ``left``'s other columns, then ``right``'s. The
    two tables must not share non-key column names.
    """
    lcols = [c for c in left.columns if c not in KEY]
    rcols = [c for c in right.columns if c not in KEY]
    types = {**{c: left.schema[c].dataType for c in lcols}, **{c: right.schema[c].dataType for c in rcols}}

    def padded(df: DataFrame, side: int, own: list[str]) -> DataFrame:
        return df.select(
            *KEY,
            *[F.col(c) if c in own else F.lit(None).cast(types[c]).alias(c) for c in lcols + rcols],
            F.lit(side).alias("_side"),
        )

    stacked = padded(left, 0, lcols).unionByName(padded(right, 1, rcols))
    if ordered:
        stacked = stacked.repartitionByRange("ticker")
    w = Window.partitionBy("ticker").orderBy("trade_date", "_side")
    nxt_side, nxt_date = F.lead("_side").over(w), F.lead("trade_date").over(w)
    paired = (F.col("_side") == 0) & (nxt_side == 1) & (nxt_date == F.col("trade_date"))
    return (
        stacked.select(*KEY, *lcols, *[F.lead(c).over(w).alias(c) for c in rcols], paired.alias("_pair"))
        .where("_pair")
        .drop("_pair")
    )
