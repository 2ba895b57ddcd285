"""Read the stored panel tables with their declared schemas, from Parquet or over JDBC.

A panel folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema avoids inference and fails fast on a type
change; column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.schemas import TABLES
from panelspark.session import scratch_dir


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a panel folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``, typed by its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several stored tables of a panel folder, in the order named."""
    return [read_table(spark, root, n) for n in names]


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder below the session's checkpoint folder and read back, so that it is computed once."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
    dbtable: str | None = None,
) -> DataFrame:
    """A stored table from a database over JDBC, typed by its declared schema.

    For tables kept in a relational database. Columns are matched by name
    without regard to case (databases fold identifiers differently) and cast
    to the declared types. Give ``partition_column`` (for example
    ``trade_date``) with its bounds and a partition count to read in parallel
    slices instead of through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    raw = reader.load()
    by_name = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in TABLES[name].fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"{name} over JDBC lacks columns {missing}")
    return raw.select(
        *[F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in TABLES[name].fields]
    )
