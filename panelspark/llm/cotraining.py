"""A quality classifier from two views of a document that teach each other.

One view is the text: its words and its shape. The other is what is known about the page: language, source and length. In each round
either view's model picks the documents it is surest of, among all without a label, for the other one. Spark adds up what
these look like, over a corpus of any size, which gives weights as in naive Bayes; a logistic fit on the labelled rows starts from
them. Labelled rows held back from all this calibrate the two and weigh them into one probability, with which every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.repetition import measure
from panelspark.llm.tables import written
from panelspark.llm.word_arrays import span_hashes, split_words, text_blocks

#: Labelled documents that the fit uses at most, taken by hash of their key. Documents without a label have no such bound.
LABELLED = 4000
#: In round i, i times this share of all unlabelled documents is labelled for the other view.
ROUNDS, SHARE_PER_ROUND = 3, 0.1
WORD_SLOTS, PAGE_SLOTS, LEVELS, SHAPES = 1 << 14, 1 << 10, 16, 7
#: A text's words count as much as this many independent ones.
WORD_WEIGHT = 20.0
#: Scores are counted in so many steps a unit, up to this many units from 0.
STEPS, FARTHEST = 50, 40
#: A document is kept unless it is more likely poor than good.
KEEP_FROM = 0.5
SIZES = (WORD_SLOTS + LEVELS * SHAPES, PAGE_SLOTS)
#: Added to each slot's share of a class: a little for words, more for values that every document has one of.
SMOOTH = (np.repeat([1 / WORD_SLOTS, 0.01], [WORD_SLOTS, LEVELS * SHAPES]), np.full(PAGE_SLOTS, 0.01))


def _lists(row: np.ndarray, rows: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def text_view(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Slots and values of each text: the shares of its hashed words, and one slot for the level of each measure of its shape."""
    w, m, rows = split_words(texts, lower=True), measure(texts), len(texts)
    n = np.maximum(np.diff(w.first), 1)
    slot = (span_hashes(w.data, w.start, w.end) & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
    words, count = np.unique(w.text * SIZES[0] + slot, return_counts=True)
    ratios = np.stack([m["n_symbols"] / n, m["n_repeat_words"] / n, m["window_coverage"], m["line_coverage"]]).astype(float)
    levels = np.where(ratios > 0, np.clip(LEVELS - 1 + np.floor(np.log2(np.maximum(ratios, 1e-9))), 1, LEVELS - 1), 0)
    shape = np.vstack([levels, np.minimum(np.log2(n), LEVELS - 1), np.minimum(m["word_chars"] / n, LEVELS - 1), np.asarray(m["base_failed"], float)]).astype(np.int64)
    shapes = (np.arange(rows) * SIZES[0] + WORD_SLOTS + LEVELS * np.arange(SHAPES)[:, None] + shape).ravel()
    code, value = np.concatenate([words, shapes]), np.concatenate([WORD_WEIGHT * count / n[words // SIZES[0]], np.ones(len(shapes))])
    order = np.argsort(code)
    row = code[order] // SIZES[0]
    return _lists(row, rows, code[order] % SIZES[0], pa.int32()), _lists(row, rows, value[order], pa.float32())


def page_view(columns: list[pa.Array], sizes: pa.Array) -> list[list[int]]:
    """One slot for each column's value and one for the order of magnitude of the page's size."""
    rows = zip(*(c.to_pylist() for c in columns), (len(bin(abs(int(n or 0)))) for n in sizes.to_pylist()))
    return [[zlib.crc32(f"{i}:{v}".encode()) % PAGE_SLOTS for i, v in enumerate(row)] for row in rows]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic model over the few columns of ``x``, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(weights)), x.T @ (p - y) + ridge * weights)
    return weights


def refine(weights: np.ndarray, x: tuple[np.ndarray, np.ndarray, np.ndarray], y: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """``weights`` moved towards what the labels ``y`` say, by Adam; slots that no labelled row has keep theirs."""
    row, slot, value = x
    score = np.bincount(row, value * weights[slot], len(y))
    start = weights * calibrate(np.column_stack([score, np.ones(len(y))]), y)[0]
    weights, first, second = start.copy(), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        wrong = logistic(np.bincount(row, value * weights[slot], len(y))) - y
        slope = np.bincount(slot, value * wrong[row], len(start)) / len(y) + ridge * (weights - start)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _entries(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, slot, value) of both views of a batch of features."""
    found = []
    for slots, values in (("slots", "amounts"), ("page", None)):
        column = batch.column(slots)
        row = np.repeat(np.arange(len(batch)), np.diff(column.offsets.to_numpy()))
        slot = column.flatten().to_numpy(zero_copy_only=False)
        found.append((row, slot, np.ones(len(slot)) if values is None else batch.column(values).flatten().to_numpy(zero_copy_only=False).astype(float)))
    return found


def _scores(batch: pa.RecordBatch, weights: list[np.ndarray]) -> list[np.ndarray]:
    return [np.bincount(row, value * w[slot], len(batch)) for (row, slot, value), w in zip(_entries(batch), weights)]


def class_shares(rows: DataFrame, weights: list[np.ndarray] | None = None, limits: list[tuple[float, float]] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """For each view the mean features of its poor and good documents, and how many it has of both.

    The classes are the labels of ``rows``. With ``weights`` and ``limits`` they are what the other view's score says: poor up to its lower
    limit, good from its upper one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last slot of each class counts its documents.
        total = [np.zeros((2, size + 1)) for size in SIZES]
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            kinds = [label, label] if weights is None else [np.where(s <= low, 0, np.where(s >= high, 1, -1)) for s, (low, high) in zip(_scores(batch, weights), limits)][::-1]
            for out, (row, slot, value), kind in zip(total, _entries(batch), kinds):
                for c in (0, 1):
                    mine = kind[row] == c
                    out[c, :-1] += np.bincount(slot[mine], value[mine], out.shape[1] - 1)
                    out[c, -1] += (kind == c).sum()
        every = np.concatenate([t.ravel() for t in total])
        at = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(every[at])], ["at", "total"])

    every = np.zeros(2 * sum(SIZES) + 4)
    for at, total in rows.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total")).collect():  # one row a slot at most
        every[at] = total
    text, page = np.split(every, [2 * SIZES[0] + 2])
    both = [text.reshape(2, -1), page.reshape(2, -1)]
    return [x[:, :-1] / np.maximum(x[:, -1:], 1) for x in both], np.array([x[:, -1] for x in both])


def surest(rows: DataFrame, weights: list[np.ndarray], share: float, good: float) -> list[tuple[float, float]]:
    """For each view the scores up to which, and from which, ``share`` of ``rows`` lie, divided between poor and good as labels are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 * STEPS * FARTHEST + 1), np.int64)
        for batch in batches:
            for out, score in zip(total, _scores(batch, weights)):
                out += np.bincount(np.clip(np.round(STEPS * (score + FARTHEST)), 0, out.size - 1).astype(np.int64), minlength=out.size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total.ravel()[at])], ["at", "total"])

    total = np.zeros(2 * (2 * STEPS * FARTHEST + 1), np.int64)
    for at, n in rows.mapInArrow(run, "at int, total long").groupBy("at").agg(F.sum("total")).collect():  # one row a step at most
        total[at] = n
    limits = []
    for counts in total.reshape(2, -1):
        below, n = np.cumsum(counts), counts.sum()
        low = np.searchsorted(below, share * (1 - good) * n, side="right") - 1  # whole steps only, so that ties stay together
        high = np.searchsorted(below, n - share * good * n, side="left") + 1
        limits.append(((low + 0.5) / STEPS - FARTHEST if low >= 0 else -np.inf, (high - 0.5) / STEPS - FARTHEST if high < len(counts) else np.inf))
    return limits


def cotrain(features: DataFrame) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Weights for each view, and the two scales and the offset that combine them; None without labels of both kinds.

    ``features`` has a ``label`` of 1, 0 or -1 for unlabelled rows, and says which labelled ones are ``held`` back for the calibration.
    """
    labelled = features.where("label >= 0 and not held")
    known, n = class_shares(labelled)
    if not n.all():
        return None
    # One row for each of LABELLED keys at most.
    seen = labelled.groupBy("key").agg(F.min(F.struct("label", "slots", "amounts", "page")).alias("row")).orderBy("key").select("row.*").toArrow().combine_chunks().to_batches()[0]
    views, truth = _entries(seen), seen.column("label").to_numpy().astype(float)
    free, good = features.where("label < 0"), n[0, 1] / n[0].sum()

    def learned(shares: list[np.ndarray]) -> list[np.ndarray]:
        return [refine(np.log((x[1] + s) / (x[0] + s)), view, truth) for x, s, view in zip(shares, SMOOTH, views)]

    weights = learned(known)
    for turn in range(1, ROUNDS + 1):
        found, n = class_shares(free, weights, surest(free, weights, turn * SHARE_PER_ROUND, good))
        # Labels and pseudo-labels weigh the same, however many documents there are.
        weights = learned([np.where(m[:, None] > 0, (x + y) / 2, x) for x, y, m in zip(known, found, n)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), *map(pa.array, _scores(batch, weights))], ["key", "label", "x", "y"])

    held = features.where("held").mapInArrow(score, f"key {features.schema['key'].dataType.simpleString()}, label int, x double, y double")
    rows = np.array([tuple(r)[1:] for r in held.groupBy("key").agg(F.max("label"), F.avg("x"), F.avg("y")).orderBy("key").collect()], float).reshape(-1, 3)  # LABELLED keys at most
    return weights, calibrate(np.column_stack([rows[:, 1:], np.ones(len(rows))]), rows[:, 0])


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", page: tuple[str, ...] = ("lang", "source"), size: str = "n_chars", label: str = "quality") -> DataFrame:
    """(key, text_score, page_score, score, kept) of every row; scores are probabilities of good quality.

    ``labels`` has the key and 1 for good, 0 for poor; other or null labels are left out. Nulls in any column of ``docs`` are values of
    their own, a null text is empty. Repeated rows count as often as they come. Without labels of both kinds all scores are null and every row is kept.
    """
    known = labels.where(F.col(label).isin(0, 1)).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.min(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("key"), "key").limit(LABELLED).withColumn("held", F.pmod(F.xxhash64("key"), F.lit(4)) == 0)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(size).cast("long").alias("size"), *(F.col(c).cast("string").alias(f"page{i}") for i, c in enumerate(page)))
    rows = rows.join(F.broadcast(known), "key", "left").withColumns({"label": F.coalesce("label", F.lit(-1)), "held": F.coalesce("held", F.lit(False))})  # LABELLED rows at most

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                pages = page_view([part.column(f"page{i}") for i in range(len(page))], part.column("size"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("key", "label", "held")), *text_view(part.column("text")), pa.array(pages, pa.list_(pa.int32()))], ["key", "label", "held", "slots", "amounts", "page"])

    kind = f"key {rows.schema['key'].dataType.simpleString()}"
    features = written(rows.mapInArrow(compact, f"{kind}, label int, held boolean, slots array<int>, amounts array<float>, page array<int>"), "quality-features")
    model = cotrain(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                scores, kept = [pa.nulls(len(batch), pa.float64())] * 3, np.ones(len(batch), bool)
            else:
                weights, (scale, other, offset) = model
                x, y = _scores(batch, weights)
                both = logistic(scale * x + other * y + offset)
                scores, kept = [pa.array(logistic(x)), pa.array(logistic(y)), pa.array(both)], both >= KEEP_FROM
            yield pa.RecordBatch.from_arrays([batch.column("key"), *scores, pa.array(kept)], ["key", "text_score", "page_score", "score", "kept"])

    return features.mapInArrow(run, f"{kind}, text_score double, page_score double, score double, kept boolean").withColumnRenamed("key", key)


def quality_of_documents(spark, sf_dir: str) -> DataFrame:
    """Quality scores of every document."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
