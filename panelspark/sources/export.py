"""CSV export of a view for dashboards.

Dashboards take one CSV file with a header line, ISO dates, decimals in plain
notation with six digits, booleans as ``t``/``f`` and NULL as an empty field.
Text is written as it is, without quotes. One task sorts and writes the rows,
because one file has one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType

from panelspark.sources.store import list_names


def csv_fields(df: DataFrame) -> DataFrame:
    """Every column as the text the export writes (NULL stays NULL, written as empty)."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, DecimalType):
            c = c.cast("string")
        out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def export_csv(df: DataFrame, folder: str, order_by: list[str]) -> str:
    """Writes ``df`` sorted by ``order_by`` as one CSV file in ``folder``; returns the file path."""
    spark, fields = df.sparkSession, csv_fields(df)
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in fields.columns]).alias("line")
    rows = fields.select(F.lit(1).alias("_body"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order_by)], line)
    header = rows.limit(0).unionByName(spark.range(1).select(F.lit(0).alias("_body"), F.lit(",".join(fields.columns)).alias("line")), allowMissingColumns=True)
    # The task that writes also sorts. Whole lines go out as single fields whose separator and quote
    # are control characters, so the text in them stays as it is.
    (
        header.unionByName(rows)
        .repartition(1)
        .sortWithinPartitions("_body", *[f"_by{i}" for i in range(len(order_by))])
        .select("line")
        .write.mode("errorifexists")
        .options(sep="\u0001", quote="\u0002", escape="\u0003", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )
    parts = sorted(n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(".csv"))
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV file in {folder}, found {len(parts)}")
    return f"{folder.rstrip('/')}/{parts[0]}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text file, numbered from 1 in file order.

    A file's splits are read in order, one partition each, so a line's number
    is the lines of earlier partitions plus its position in its own; only the
    per-partition counts are combined, never the lines themselves.
    """
    lines = spark.read.text(path).select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        lines.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    return lines.join(parts, "_part", "inner").select(
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )
