"""Log probabilities of texts under a language model learned from the corpus.

A word's probability is that of its subword id after the ids before it, by a small attention model, times the word's share among
all counted words with that id. The subword is the word's ending, hashed to a fixed number of ids. Word counts and
the attention model cover every training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.attention import BATCH, SCORED, SUBWORDS, Attention, windows
from panelspark.llm.tables import most_counted, written
from panelspark.llm.word_arrays import mix, span_hashes, split_words, text_blocks

#: Words whose counts every task holds, at most; the counts of all others are joined.
FREQUENT = 500_000
#: The step size of each round of training, and the steps a task makes in a round, at least.
RATES, STEPS = (0.02, 0.01, 0.005, 0.002), 100
#: Weights are summed as whole multiples of 1 / _FIXED, so that the order of tasks does not matter.
_FIXED = 1 << 24
_END = np.uint64(0x5851F42D4C957F2D)
_COUNT_BYTES, _WINDOWS = 8 << 20, 512


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and subword id of every token, and where each text's tokens start; an end token closes each text."""
    w = split_words(texts, lower=True)
    words = span_hashes(w.data, w.start, w.end)
    endings = span_hashes(w.data, np.maximum(w.start, w.end - 3), w.end)
    ids = (endings % np.uint64(SUBWORDS - 1)).astype(np.int64) + 1
    return np.insert(words, w.first[1:], _END), np.insert(ids, w.first[1:], 0), w.first + np.arange(len(w.first))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, subword, n) over all rows of the one-column ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(0), _COUNT_BYTES):
                words, ids, _ = tokens(batch.column(0).slice(a, b - a))
                found, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ids[first].astype(np.int32)), pa.array(n)], ["word", "subword", "n"])

    return texts.mapInArrow(run, "word long, subword int, n long").groupBy("word").agg(F.min("subword").alias("subword"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The FREQUENT most counted words at most, by hash, with their counts."""
    top = most_counted(counts, "n", FREQUENT).select("word", "n").toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(word)
    return word[order], n[order]


def _trained(texts: DataFrame, per_id: np.ndarray) -> tuple[Attention, int]:
    """The attention model, trained on all windows of the one-column ``texts``, and how many windows it took.

    In each round every task trains the common weights on its own texts, and their mean, by number of windows, goes into the next
    round. Each round takes its own share of the texts; those too few to divide all take part in several rounds.
    """
    model, trained = Attention(per_id), 0
    enough = int(per_id.sum()) // (SCORED * BATCH * STEPS)  # shares that keep one task busy for a round
    shares = min(max(enough, 1), len(RATES))
    for i, rate in enumerate(RATES):
        start = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], start=start, rate=rate) -> Iterator[pa.RecordBatch]:
            own = Attention(np.ones(SUBWORDS))
            own.weights = {k: w.copy() for k, w in start.value.weights.items()}
            blocks = (windows(*tokens(batch.column(0).slice(a, b - a))[1:]) for batch in batches for a, b in text_blocks(batch.column(0)))
            n = own.train(blocks, rate, STEPS)
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(np.rint(flat * _FIXED).astype(np.int64) * n), pa.array(np.full(len(flat), n))], ["place", "weight", "n"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == i % shares).coalesce(max(enough // shares, 1))
        got = share.mapInArrow(run, "place long, weight long, n long").groupBy("place").agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).toArrow()
        if len(got):
            flat, n = np.empty(len(got)), got["n"].to_numpy()
            flat[got["place"].to_numpy()] = got["weight"].to_numpy() / n / _FIXED
            ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
            model.weights = {k: x.reshape(w.shape).astype(np.float32) for (k, w), x in zip(model.weights.items(), np.split(flat, ends))}
            trained += int(n[0])
    return model, trained


def score_texts(docs: DataFrame, held_out, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Rows for which the column ``held_out`` is true are scored but not learned from; null counts as false. ``base_score`` is the log10 probability by
    smoothed word counts alone, ``score`` that of the model. A null or empty text is its end token; a null key stays null;
    repeated rows count and return each for itself.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(word_counts(docs.where("not held_out").select("text")), "counts")
    per_id, kinds = np.zeros(SUBWORDS), np.zeros(SUBWORDS)
    for row in counts.groupBy("subword").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():  # a row a subword id
        per_id[row.subword], kinds[row.subword] = row.n, row.kinds
    total, distinct = int(per_id.sum()), int(kinds.sum())
    within = np.log10(per_id + kinds + 1)
    session = docs.sparkSession.sparkContext
    frequent, model = session.broadcast(_frequent(counts)), session.broadcast(_trained(docs.where("not held_out").select("text"), per_id)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_known = frequent.value
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                words, ids, first = tokens(batch.column(1).slice(a, b - a))
                words, sums = words.view(np.int64), lambda x: np.add.reduceat(x, first[:-1])
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                seen = known[at] == words if len(known) else np.zeros(len(words), bool)
                count = np.where(seen, n_known[at] if len(known) else 0, 0)
                taken, scored = windows(ids, first)
                chance = np.concatenate([model.value.log_probabilities(taken[i : i + _WINDOWS])[scored[i : i + _WINDOWS]] for i in range(0, len(taken), _WINDOWS)])
                rest = np.flatnonzero(~seen)
                edges = np.searchsorted(rest, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(np.diff(first)), pa.array(sums(seen.astype(np.int64))), pa.array(sums(np.log10(count + 1.0))),
                    pa.array(sums(chance / np.log(10) - within[ids])), pa.ListArray.from_arrays(pa.array(edges), pa.array(words[rest])),
                ], ["key", "held_out", "n_tokens", "n_known", "counted", "chance", "rest"])

    schema = f"key {docs.schema['key'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, counted double, chance double, rest array<long>"
    rows = written(docs.select("key", "text", "held_out").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    more = rows.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return rows.drop("rest").join(more, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (counted + F.col("chance")).alias("score"))


def scores_of_documents(spark, sf_dir: str) -> DataFrame:
    """Scores of every document, with a seventh of the documents, by checksum of their id, held out of the training."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
