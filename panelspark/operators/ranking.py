"""Row numbers within groups that may be too large for one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group in a
single task, which a group with a large share of all rows overloads.
:func:`rank_within` numbers rows from a range partitioning of the full sort key:

1. rows are range-partitioned on (group, sort key) and sorted within each
   partition, so each task holds a contiguous slice of the global order;
2. each slice is tagged with its partition and the row's position in it;
3. a small table of row counts per (group, partition) gives every slice the
   number of rows of its group in earlier partitions;
4. rank = rows in earlier slices + position within the slice.

The tagged slices are checkpointed to the shared checkpoint folder, so both
uses of them read the same rows and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import work_root


def rank_within(
    df: DataFrame, group: str, order: list[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Adds ``name`` = row_number() within ``group`` by ``order``, exact at any group size."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col(group), *order]
    tagged = (
        df.repartitionByRange(n, *key)
        .sortWithinPartitions(*key)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        tagged.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    return (
        tagged.join(slices.select(group, "_part", "_before", "_first"), [group, "_part"], "inner")
        .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_pos", "_before", "_first")
    )
