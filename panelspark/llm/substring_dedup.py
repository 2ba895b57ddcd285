"""Removal of long word runs that an earlier document holds too.

1. A window of 50 words is routed by its smallest 8-word hash, so equal windows meet. Consecutive windows with one
   such key form a stretch; only stretches whose key occurs in several documents go on.
2. Distinct stretches, each with its smallest document, are dealt out to shards of bounded size. A shard builds a
   compressed FM-index of its stretches, and backward search gives every window's occurrences in the shard.
3. A window of a document goes if an occurrence belongs to a smaller document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.fm_index import FMIndex
from panelspark.llm.tables import written
from panelspark.llm.word_arrays import Words, rolled_hashes, span_hashes, split_words, text_blocks, window_hashes

WINDOW, KEY_WORDS = 50, 8
#: Windows in a stretch at most, and stretches in a shard.
STRETCH, SHARD = 256, 20_000


def stretches(words: Words, hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, key) of each stretch, as offsets into ``words``."""
    size = len(hashes) - window + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width, wanted = window_hashes(hashes, KEY_WORDS), 1, window - KEY_WORDS + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:size], least[wanted - width :][:size])
    inside = words.text[:size] == words.text[window - 1 :]
    new = np.ones(size + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (words.text[1:size] != words.text[: size - 1]) | (inside[1:] != inside[:-1])
    edge = np.flatnonzero(new)
    parts = -(-np.diff(edge) // STRETCH)
    first = np.repeat(edge[:-1], parts) + STRETCH * (np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.diff(np.append(first, size))
    good = inside[first]
    return first[good], count[good], least[first[good]]


def _keys(docs: DataFrame, window: int) -> DataFrame:
    """(doc, key) of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                w = split_words(batch.column(1).slice(a, b - a))
                first, _, key = stretches(w, span_hashes(w.data, w.start, w.end), window)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).take(pa.array(w.text[first])), pa.array(key.view(np.int64))], ["doc", "key"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, key long")


def _contents(docs: DataFrame, window: int) -> DataFrame:
    """(doc, text_id, at, id, key, words) of every stretch with one of its row's ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(3)):
                part = batch.slice(a, b - a)
                w = split_words(part.column(3))
                hashes = span_hashes(w.data, w.start, w.end)
                first, count, key = stretches(w, hashes, window)
                shared = np.concatenate([np.isin(key[i:j].view(np.int64), np.asarray(k)) for i, j, k in zip(
                    *(np.searchsorted(w.text[first], np.arange(len(part)), side=s).tolist() for s in ("left", "right")), part.column(2).to_numpy(zero_copy_only=False))])
                first, count, key = first[shared.astype(bool)], count[shared.astype(bool)], key[shared.astype(bool)]
                last, row = first + count + window - 1, pa.array(w.text[first])
                raw = w.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(row), part.column(1).take(row), pa.array(first - w.first[w.text[first]]), pa.array(rolled_hashes(hashes, first, last).view(np.int64)),
                    pa.array(key.view(np.int64)), pa.array([raw[i:j] for i, j in zip(w.start[first].tolist(), w.end[last - 1].tolist())], pa.binary()),
                ], ["doc", "text_id", "at", "id", "key", "words"])

    return docs.select("doc", "text_id", "keys", "text").mapInArrow(run, "doc long, text_id long, at long, id long, key long, words binary")


def earliest_windows(ids: list[int], docs: np.ndarray, texts: pa.Array, window: int) -> pa.Table:
    """(id, low, high, earliest): for each run of a stretch's windows, the smallest document that holds each of them."""
    w = split_words(texts)
    index = FMIndex(span_hashes(w.data, w.start, w.end), np.diff(w.first))
    place, low, high = index.windows(window)
    owner = np.searchsorted(index.start, index.order, side="right") - 1
    groups, back = np.unique(low, return_inverse=True)
    ends = np.zeros(len(groups), np.int64)
    ends[back] = high
    holders = np.append(docs[owner], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(holders, np.column_stack([groups, ends]).ravel())[::2][back] if len(groups) else holders[:0]
    order = np.argsort(place)
    place, least = place[order], least[order]
    stretch = np.searchsorted(index.start, place, side="right") - 1
    new = np.ones(len(place), bool)
    new[1:] = (stretch[1:] != stretch[:-1]) | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(place)))
    at = place[first] - index.start[stretch[first]]
    return pa.table({"id": pa.array(np.asarray(ids, np.int64)[stretch[first]]), "low": pa.array(at), "high": pa.array(at + size), "earliest": pa.array(least[first])})


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(doc, text_id, runs): for texts that hold windows of a smaller key, the word ranges those cover.

    ``runs`` has pairs of first and last word, the latter not included, which may overlap; ``text_id`` is Spark's xxhash64 of the
    text and tells rows with one key apart. Null keys and texts take no part.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).where("doc is not null and text is not null")
    keys = written(_keys(docs, window), "keys")
    shared = keys.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("key")
    wanted = written(keys.join(shared, "key", "left_semi").groupBy("doc").agg(F.collect_set("key").alias("keys")), "wanted")
    found = written(_contents(docs.join(wanted, "doc"), window), "stretches")

    distinct = written(found.groupBy("key", "id").agg(F.min("doc").alias("doc"), F.first("words").alias("words")), "distinct")
    shards = -(-distinct.count() // SHARD) or 1
    placed = distinct.withColumn("shard", F.pmod("key", F.lit(shards)))
    # A shard that one frequent key overfills is compared in blocks, each pair of blocks once.
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / (4 * SHARD)).cast("int").alias("blocks"))
    placed = placed.join(blocks, "shard").withColumn("side", F.pmod("id", "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))

    def search(table: pa.Table) -> pa.Table:
        return earliest_windows(table["id"].to_pylist(), table["doc"].to_numpy(), table["words"].combine_chunks().cast(pa.string()), window)

    runs = placed.select("id", "doc", "words", "shard", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")).groupBy("shard", "i", "j").applyInArrow(search, "id long, low long, high long, earliest long")
    met = found.select("doc", "text_id", "at", "id").join(runs, "id").where("earliest < doc")
    return met.groupBy("doc", "text_id").agg(F.collect_set(F.struct((F.col("at") + F.col("low")).alias("first"), (F.col("at") + F.col("high") + (window - 1)).alias("last"))).alias("runs"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, kept, n_words, n_removed): every row's words that stay, joined by single spaces, as bytes.

    A word goes if it lies in a window of ``window`` words whose words also stand in a row with a smaller key. A null or
    empty text has no words; a row with a null key keeps all; rows with one key never affect one another.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    runs = repeated_runs(docs, key, text, window)
    joined = rows.join(runs, (F.col("key").cast("long") == F.col("doc")) & (rows.text_id == runs.text_id), "left").select("key", "text", "runs.first", "runs.last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, first, last in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = (text.as_py() or "").encode().split()  # at ASCII blanks
                n_words.append(len(words))
                if first.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, first.as_py(), 1)
                    np.add.at(edge, last.as_py(), -1)
                    words = [word for word, stays in zip(words, (np.cumsum(edge[:-1]) == 0).tolist()) if stays]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["key", "kept", "n_words", "n_removed"])

    return joined.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, kept binary, n_words long, n_removed long").withColumnRenamed("key", key)


def fresh_text_of_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
