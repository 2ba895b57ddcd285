"""Quality rules on repetition: how much of a text stands in repeated word runs and lines.

Each task hashes the words of its rows in numpy and rolls the hashes over windows of
several lengths. A window length's coverage is the share of the text's word characters
that lie in windows repeating an earlier window of that text; line coverage is the same
for whole lines. A first copy counts as fresh text in both. No shuffle takes place and every
text is read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelspark.llm.word_arrays import Words, mix, repeated, span_hashes, split_words, text_blocks, window_hashes

#: Highest share of characters in repeated windows, by words in a window.
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Highest share of characters in lines that repeat an earlier one.
LINE_LIMIT = 0.2
#: Texts with fewer words, or with more than half of them in repeated 3-word windows, always fail.
MIN_WORDS, REPEAT_PERCENT = 50, 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("window_coverage", T.DoubleType()), T.StructField("line_coverage", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[at])


def _in_windows(hits: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words that starts at one of ``hits``."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, hits, 1)
    np.add.at(edge, hits + n, -1)
    return np.cumsum(edge[:-1]) > 0


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line that holds a word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.text_at[:-1], breaks + 1]))
    end = np.append(start[1:], len(words.data))
    end = end - ((end > 0) & (words.data[np.maximum(end, 1) - 1] == 10) if len(words.data) else 0)
    solid = np.searchsorted(words.start, np.maximum(end, start)) > np.searchsorted(words.start, start)
    return start[solid], end[solid]


def measure(texts: pa.Array, limits: Mapping[int, float] = WINDOW_LIMITS, line_limit: float = LINE_LIMIT) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    w = split_words(texts)
    size, at = len(w.start), w.first
    lead = (w.data & 0xC0) != 0x80  # first byte of a character
    chars_to = np.concatenate([[0], np.cumsum(lead)])
    word_chars = chars_to[w.end] - chars_to[w.start]
    total = np.maximum(_per_text(word_chars, at), 1)
    hashes = span_hashes(w.data, w.start, w.end)

    def window_keys(n: int, starts: np.ndarray) -> np.ndarray:
        return mix(window_hashes(hashes, n, starts) + w.text[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def found_twice(n: int, within: np.ndarray | None) -> np.ndarray:
        """Starts of windows of n words that occur again in the same text."""
        if size < n:
            return np.zeros(0, np.int64)
        starts = np.flatnonzero(w.text[: size - n + 1] == w.text[n - 1 :]) if within is None else within
        starts = starts[starts + n <= size]
        starts = starts[w.text[starts] == w.text[starts + n - 1]]
        return starts[repeated(window_keys(n, starts))]

    triples = found_twice(3, None)
    n_words, n_repeat = np.diff(at), _per_text(_in_windows(triples, 3, size), at)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > REPEAT_PERCENT * n_words)

    # A longer window can only be found twice where its first three words are.
    excess, most = np.zeros(len(texts), bool), np.zeros(len(texts))
    for n, limit in sorted(limits.items()):
        hits = found_twice(n, triples if n >= 3 else None)
        hits = np.delete(hits, np.unique(window_keys(n, hits), return_index=True)[1])
        share = _per_text(word_chars * _in_windows(hits, n, size), at) / total
        excess |= share > limit
        most = np.maximum(most, share)

    start, end = _lines(w)
    text = np.searchsorted(w.text_at, start, side="right") - 1
    keys = mix(span_hashes(w.data, start, end) + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    text = text[again]
    word_chars_to = np.concatenate([[0], np.cumsum(word_chars)])
    line_chars = word_chars_to[np.searchsorted(w.start, end[again])] - word_chars_to[np.searchsorted(w.start, start[again])]
    line_share = np.bincount(text, line_chars, len(texts)) / total
    return {
        "n_words": n_words, "word_chars": _per_text(word_chars, at), "n_symbols": _per_text(_SYMBOL[w.data], w.text_at),
        "n_dup_lines": np.bincount(text, minlength=len(texts)), "n_repeat_words": n_repeat, "base_failed": base_failed,
        "window_coverage": most, "line_coverage": line_share, "kept": ~(base_failed | excess | (line_share > line_limit)),
    }


def measure_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``MEASURES`` of every row.

    A null or empty text has no words and fails; a null key stays null; repeated rows are
    measured each for itself; other columns of ``docs`` are not read.
    """
    schema = T.StructType([docs.schema[key], *MEASURES])
    names = [f.name for f in MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                got = measure(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(got[n]) for n in names)], [key, *names])

    return docs.select(key, text).mapInArrow(run, schema)


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with all their columns unchanged.

    Rows with a null or empty text fail; repeated rows pass or fail together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for a, b in text_blocks(batch.column(at)):
                yield batch.slice(a, b - a).filter(pa.array(measure(batch.column(at).slice(a, b - a))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def repetition_of_documents(spark, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return measure_repetition(spark.read.parquet(f"{sf_dir}/documents.parquet"))
