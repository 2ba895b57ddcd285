"""Sparse matrices in compressed rows, as numpy arrays, with a row-by-row product."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """A sparse matrix: the entries of row ``i`` are those from ``start[i]`` up to ``start[i + 1]``."""

    start: np.ndarray
    col: np.ndarray
    value: np.ndarray | None  # none: all are 1

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))


def from_entries(row: np.ndarray, col: np.ndarray, value: np.ndarray | None, n_rows: int, n_cols: int) -> Rows:
    """The matrix with these entries; those in one place add up. Without values each entry is 1."""
    key = row * n_cols + col
    if not np.all(key[1:] >= key[:-1]):
        order = np.argsort(key)
        key, row, col, value = key[order], row[order], col[order], None if value is None else value[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    total = np.diff(np.append(first, len(key))) if value is None else np.add.reduceat(value, first) if len(first) else value
    return Rows(np.append(0, np.cumsum(np.bincount(row[first], minlength=n_rows))), col[first], total)


def row_sums(x: Rows) -> np.ndarray:
    """The sum of each row's values."""
    total = np.append(0, np.cumsum(x.value))
    return total[x.start[1:]] - total[x.start[:-1]]


def spans(sizes: np.ndarray) -> Rows:
    """Tokens by bytes: each row covers the ``sizes[i]`` columns after those of the row before it."""
    start = np.append(0, np.cumsum(sizes))
    return Rows(start, np.arange(start[-1]), None)


def spans_turned(sizes: np.ndarray) -> Rows:
    """The transpose of ``spans(sizes)``: bytes by tokens, one entry a row."""
    col = np.repeat(np.arange(len(sizes)), sizes)
    return Rows(np.arange(len(col) + 1), col, None)


def product(x: Rows, y: Rows, n_cols: int) -> Rows:
    """``x`` times ``y``, by Gustavson's rule: a row is the sum of the rows of ``y`` that its entries pick, times their values."""
    size = np.diff(y.start)[x.col]
    ends = np.cumsum(size)
    picked = np.arange(ends[-1] if len(ends) else 0) + np.repeat(y.start[:-1][x.col] - (ends - size), size)
    value = None if x.value is None else np.repeat(x.value, size)
    if y.value is not None:
        value = y.value[picked] if value is None else value * y.value[picked]
    return from_entries(np.repeat(x.row_of_entries(), size), y.col[picked], value, len(x.start) - 1, n_cols)
