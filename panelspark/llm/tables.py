"""Intermediate tables on the storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import scratch_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    Later steps read the files, so nothing is computed twice and a lost executor costs
    only its running tasks.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_counted(counts: DataFrame, n: str, most: int) -> DataFrame:
    """The ``most`` rows of ``counts`` with the largest ``n``, or all if there are no more.

    Of rows whose ``n`` agrees in its first ten binary digits, those with the smallest hash come first.
    """
    # Rounded down to ten digits, counts have at most 30,000 values.
    level = F.expr(f"`{n}` - `{n}` % shiftleft(1L, greatest(length(bin(`{n}`)) - 10, 0))")
    place = F.xxhash64(*counts.columns)
    room, least, last = most, None, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toLocalIterator():
        if row["count"] > room:
            last = row
            break
        room, least = room - row["count"], row["level"]
    whole = counts.where(F.lit(False) if least is None else level >= least)
    if last is None or not room:
        return whole
    # About twice as many as there is room for, so that one task can sort them.
    share = min(1.0, (2 * room + 100) / last["count"])
    some = counts.where((level == last["level"]) & (place.cast("double") <= (2 * share - 1) * 2.0**63))
    return whole.unionByName(some.orderBy(place).limit(room))
