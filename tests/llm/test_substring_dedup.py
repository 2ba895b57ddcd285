"""Removed words against a dictionary of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelspark.llm import substring_dedup
from panelspark.llm.fm_index import FMIndex
from panelspark.llm.substring_dedup import remove_repeats

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(rows, window):
    first = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, key), key)
    out = []
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < key for j in range(i, i + window)}
        out.append((key, " ".join(w for i, w in enumerate(words) if i not in gone).encode(), len(words), len(gone)))
    return sorted(out)


def test_windows_of_an_index():
    rng = np.random.default_rng(3)
    sequences = [rng.integers(0, 3, n) for n in [40, 0, 7, 25, 6, 60]]
    index = FMIndex(np.concatenate(sequences), np.array([len(s) for s in sequences]))
    place, low, high = index.windows(6)
    assert len(place) == sum(max(0, len(s) - 5) for s in sequences)
    everywhere = {}
    for s, start in zip(sequences, index.start.tolist()):
        for i in range(len(s) - 5):
            everywhere.setdefault(tuple(s[i : i + 6]), set()).add(start + i)
    where = {p: k for k, places in everywhere.items() for p in places}
    for p, a, b in zip(place.tolist(), low, high):
        assert set(index.order[a:b].tolist()) == everywhere[where[p]]


@pytest.mark.parametrize("shard", [20_000, 7])
def test_removed_words(spark, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "SHARD", shard)
    rng = random.Random(shard)
    passages = [[f"p{k}_{i}" for i in range(rng.choice([49, 50, 51, 90, 200]))] for k in range(12)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "a " * 700), (4, "a " * 60), (5, "b a " * 90)]
    for key in range(6, 90):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(80))]
            p = rng.choice(passages)
            words += p[rng.randrange(3) : len(p) - rng.randrange(3)]
        rows.append((key, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(90, rows[40][1]), (91, rows[40][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").orderBy("text")
    got = sorted((r.doc_id, bytes(r.kept), r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == plain(rows, 50)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(70))
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 2), (4, "else", 3), (7, text, 4)], "doc_id long, text string, runs int")
    assert sorted(((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()), key=str) == [(4, 0), (4, 0), (4, 0), (7, 70), (None, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
