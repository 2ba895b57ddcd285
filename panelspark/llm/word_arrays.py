"""Words, lines and word windows of many texts at once, as numpy arrays.

Spark hands each task its rows as Arrow batches. The functions here look at a
batch's texts as one byte buffer and describe words by offsets and 64-bit hashes,
so no Python object is made per word. Words are runs of bytes other than the
blanks space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Values hashed together, so that the arrays in use stay in the processor's cache.
_CHUNK_BITS = 15
_CHUNK = 1 << _CHUNK_BITS
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of a block of texts: byte spans, the text each is in, and per-text word offsets."""

    data: np.ndarray  # uint8, the texts one after another
    text_at: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # index of each word's text
    first: np.ndarray  # index of each text's first word, and the number of words


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``block_bytes`` each, whole texts only."""
    if not len(texts):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    block = (np.cumsum(sizes) - sizes) // block_bytes
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    yield from zip(edges[:-1], edges[1:])


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One byte array over all texts and the offset of each text in it; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` turns A-Z into a-z first."""
    data, at = text_bytes(texts, lower)
    solid = ~_BLANK[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, at)
    return Words(data, at, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers_at(base: int, where: np.ndarray) -> np.ndarray:
    """``base ** where`` modulo 2**64."""
    high = where >> _CHUNK_BITS
    blocks = _powers(pow(base, _CHUNK, 2**64), int(high.max(initial=0)) + 1)
    return _powers(base, _CHUNK)[where & (_CHUNK - 1)] * blocks[high]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; both ``start`` and ``end`` ascend."""
    return _rolled(_BYTE_VALUES, data, start, end)


def window_hashes(values: np.ndarray, n: int, start: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the ``n`` values from each ``start``, by default from every place with ``n`` left."""
    if start is None:
        size = max(0, len(values) - n + 1)
        if n > 8:
            start = np.arange(size)
            return rolled_hashes(values, start, start + n)
        parts = (values[i : i + size] for i in range(n))
    else:
        parts = (values[start + i] for i in range(n))
    total = np.uint64(0)
    for i, part in enumerate(parts):
        total = total + part * np.uint64(pow(_BASE, i, 2**64))
    return mix(total)


def rolled_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span; both ``start`` and ``end`` ascend."""
    return _rolled(None, values, start, end)


def _rolled(table: np.ndarray | None, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Differences of one running polynomial sum, shifted back to the span's start."""
    low, high = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    carry = np.uint64(0)
    for at in range(0, len(values), _CHUNK):
        part = values[at : at + _CHUNK]
        part = (part if table is None else table[part]) * _powers(_BASE, _CHUNK)[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * np.uint64(pow(_BASE, at, 2**64)), out=total[1:])
        total += carry
        for ends, out in ((start, low), (end, high)):
            a, b = np.searchsorted(ends, [at, at + len(part)], side="right" if at else "left")
            b = np.searchsorted(ends, at + len(part), side="right")
            out[a:b] = total[ends[a:b] - at]
        carry = total[-1]
    return mix((high - low) * _powers_at(pow(_BASE, -1, 2**64), start))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])] if len(twice) else twice
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
