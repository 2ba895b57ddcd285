"""Documents that hold test items of a benchmark.

Containment of a short item in a long document, not similarity, is what counts. Items are partitioned by size, their number
of distinct shingles. Each item keeps its smallest shingle hashes, a MinHash sketch, and its partition says how many: just so many that a
document with enough of the shingles of any item in it must hold one of the sketch. Items that a document meets by a sketch are then verified by exact
shingle containment. Texts are never shuffled, only hashes that stand in an item. Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import written

SHINGLE_WORDS = 5
#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.8


# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words: each of their letters counts as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+|[\p{{L}}\p{{N}}&&[{_UNSPACED}]]"


def shingles(text: Column, sizes: list[int]) -> Column:
    """Hashes of every run of consecutive words with a length in ``sizes``, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    runs = lambda w, n: F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda i: F.xxhash64(F.slice(w, i, n)))).otherwise(F.array().cast("array<bigint>"))
    # The one-element array makes Spark split the text once, not again for each shingle.
    return F.flatten(F.transform(F.array(found), lambda w: F.concat(*(runs(w, n) for n in sizes))))


def sketch_size(n_shingles: Column, containment: float) -> Column:
    """How many of an item's shingles a document may lack at most, and one more."""
    parts = 1000
    needed = F.ceil(n_shingles * math.ceil(containment * parts) / F.lit(float(parts)))
    return (n_shingles - needed + 1).cast("int")


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
               words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """(key, item_key, n_shingles, n_found): each document with an item of which it holds enough.

    ``n_found`` of the item's ``n_shingles`` distinct shingles stand in the document, wherever they
    are. An item under ``words`` words is one shingle, so all of it must stand there in a row. Items without a word, null or empty texts
    and rows with a null key are left out. Repeated rows count once; of several rows with one key
    the one with most of the item counts. Other columns are not read.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    items = items.withColumn("length", F.least(F.lit(words), F.regexp_count("text", F.lit(WORD)))).where("length > 0")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # ``words`` numbers at most
    if not lengths:
        lengths = [words]
    own = F.coalesce(*(F.when(F.col("length") == n, shingles(F.col("text"), [n])) for n in lengths))
    items = written(items.groupBy("item").agg(F.max(F.struct("length", "text")).alias("x")).select("item", "x.*").select("item", F.array_sort(F.array_distinct(own)).alias("wanted")), "benchmark-items")
    size = F.size("wanted")
    partition = Window.partitionBy(F.floor(F.log2(size)))
    sketches = items.withColumn("kept", F.max(sketch_size(size, containment)).over(partition)).select("item", F.explode(F.slice("wanted", F.lit(1), F.col("kept"))).alias("hash"))
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    met = written(docs.select("doc", F.explode(shingles(F.col("text"), lengths)).alias("hash")).join(sketches, "hash").select("doc", "item").distinct(), "met-items")

    # Which of the items' shingles stand in each document, then only for the pairs that met.
    wanted = items.join(met.select("item").distinct(), "item").select("item", size.alias("n_shingles"), F.explode("wanted").alias("hash"))
    held = docs.withColumn("row", F.monotonically_increasing_id()).select("doc", "row", F.explode(shingles(F.col("text"), lengths)).alias("hash"))
    counts = held.join(wanted, "hash").groupBy("doc", "row", "item", "n_shingles").agg(F.count_distinct("hash").cast("int").alias("n_found"))
    return counts.where(F.col("n_found") > F.col("n_shingles") - sketch_size(F.col("n_shingles"), containment)).join(met, ["doc", "item"]).groupBy(
        F.col("doc").alias(key), F.col("item").alias(item_key)).agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))


def drop_leaked(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose key has no leak; rows with a null key stay."""
    leaked = written(find_leaks(docs, items, key).select(key).distinct(), "leaked")
    return docs.join(leaked, key, "left_anti").select(*docs.columns)


def leaks_in_documents(spark, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
