"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes what the one before it kept, and its result is written to the shared
checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.byte_bpe import decoded, encode, read_ranks
from panelspark.llm.decontamination import drop_leaked
from panelspark.llm.identifiers import mask_identifiers
from panelspark.llm.jaccard_join import drop_near_copies
from panelspark.llm.repetition import drop_repetitive
from panelspark.llm.tables import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short or repeat themselves."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal identifiers in the texts."""
    return mask_identifiers(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids; the text itself is what they decode to.

    The new column is ``ids``, with as many underscores before it as it takes to differ from the columns there are.
    """
    ranks, ids = read_ranks(), "ids"
    while ids in docs.columns:
        ids = "_" + ids
    return encode(docs, ranks, ids=ids).withColumn("text", decoded(F.col(ids), ranks).cast("string"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("identifiers", identifiers),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
