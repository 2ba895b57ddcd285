"""A compressed full-text index over words: a wavelet matrix of the Burrows-Wheeler transform.

All queries advance together, a word a step, so every step is a few numpy calls.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit array that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, np.uint8)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, low = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << low) - np.uint64(1)))


class WaveletMatrix:
    """Counts a symbol's occurrences before a place, one bit array for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels: list[tuple[int, BitRanks, int]] = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, BitRanks(ones.astype(np.uint8)), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.first = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._walk(symbol, before) - self.first[symbol]


class FMIndex:
    """An index of several word sequences, given one after another with their lengths."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.count = len(lengths)
        _, symbols = np.unique(words, return_inverse=True)
        # Each sequence is closed by a mark of its own, smaller than every word.
        self.start = np.cumsum(lengths + 1) - (lengths + 1)
        self.text = np.insert(symbols + self.count, np.cumsum(lengths), np.arange(self.count))
        self.ranks = {1: np.unique(self.text, return_inverse=True)[1]}
        step = 1
        while int(self.ranks[step].max()) < len(self.text) - 1:
            now = self.ranks[step]
            self.ranks[2 * step] = np.unique(now.astype(np.int64) * (len(now) + 1) + np.append(now[step:] + 1, np.zeros(min(step, len(now)), np.int64))[: len(now)], return_inverse=True)[1]
            step *= 2
        self.order = np.empty(len(self.text), np.int64)
        self.order[self.ranks[step]] = np.arange(len(self.text))
        transform = np.maximum(self.text[self.order - 1] - self.count + 1, 0)
        self.wavelet = WaveletMatrix(transform, int(transform.max()) + 1)
        self.below = np.searchsorted(np.sort(self.text), np.arange(int(self.text.max()) + 1))

    def _same_prefix(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix in order, the range of those that agree with it in ``length`` words."""
        step = max(s for s in self.ranks if s <= length)
        where = np.arange(len(self.order))
        new = np.zeros(len(self.order), bool)
        new[0] = True
        for offset in {*range(0, length - step, step), length - step}:
            rank = self.ranks[step][np.minimum(self.order + offset, len(self.text) - 1)]
            new[1:] |= rank[1:] != rank[:-1]
        edge = np.append(np.flatnonzero(new), len(where))
        group = np.cumsum(new) - 1
        return edge[group], edge[group + 1]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, low, high) of every window of ``length`` words in the sequences: its place in ``text``, and
        the range of suffixes in ``order`` that start with its words.

        Backward search reads each sequence from its end. A match that has reached the length
        gives up its last word before it takes the next one in front.
        """
        wide_low, wide_high = self._same_prefix(length - 1)
        sizes = np.diff(np.append(self.start, len(self.text))) - 1
        longest = np.argsort(-sizes, kind="stable")
        start, sizes = self.start[longest], sizes[longest]
        low, high, found = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.text)), []
        for step in range(int(sizes.max(initial=0))):
            live = np.searchsorted(-sizes, -step, side="left")  # sequences with a word left
            place = start[:live] + sizes[:live] - 1 - step
            if step >= length:
                at = low[:live]
                low, high = wide_low[at], wide_high[at]
            word = self.text[place]
            symbol = word - self.count + 1
            low = self.below[word] + self.wavelet.count(symbol, low[:live])
            high = self.below[word] + self.wavelet.count(symbol, high[:live])
            if step >= length - 1:
                found.append((place, low, high))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
