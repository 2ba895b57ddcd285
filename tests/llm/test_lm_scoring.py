"""Scores against plain counts, the model's slopes against differences, and held-out texts against word counts alone."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import lm_scoring
from panelspark.llm.attention import CONTEXT, SCORED, SUBWORDS, Attention, windows
from panelspark.llm.lm_scoring import score_texts

WORD = re.compile("[^\x20\x09-\x0D]+")


def made():
    rng, rows = random.Random(6), [(0, None), (1, ""), (2, "A a"), (None, "a b")]
    for key in range(3, 300):
        kind = rng.choice(["ing", "aux", "ung"])
        rows.append((key, " ".join(rng.choice("aBcdefgh") * rng.randrange(1, 4) + kind for _ in range(rng.randrange(120)))))
    return rows


@pytest.mark.parametrize("frequent", [500_000, 5])
def test_counts_and_gain_over_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    rows = made()
    words = {k: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in rows}
    held = {k: k is not None and zlib.crc32(str(k).encode()) % 7 == 2 for k, _ in rows}
    count = Counter(w for k, _ in rows if not held[k] for w in words[k])
    total = sum(count.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()}
    for k, _ in rows:
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words[k])
        assert tuple(got[k])[:5] == (k, held[k], len(words[k]), sum(count[w] > 0 for w in words[k]), total)
        assert got[k].base_score == pytest.approx(base)
    assert sum(r.score for r in got.values() if r.held_out) > 0.9 * sum(r.base_score for r in got.values() if r.held_out)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_model_learns_from_every_window(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "STEPS", 2)
    texts = ["one two " * 10] * 1500 + [f"{i} three " * 40 for i in range(50)] + ["long text " * 20000, "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    sizes = [len((t or "").split()) + 1 for t in texts]
    per_id = np.full(SUBWORDS, sum(sizes) / SUBWORDS)
    assert lm_scoring._trained(docs, per_id)[1] == sum(-(-n // SCORED) for n in sizes)


def test_each_id_is_scored_once_and_sees_only_earlier_ones():
    first = np.array([0, 1, 70, 70, 102])
    ids = np.random.default_rng(1).integers(0, SUBWORDS, 102)
    taken, scored = windows(ids, first)
    assert taken[:, CONTEXT:][scored].tolist() == ids.tolist()
    model = Attention(np.ones(SUBWORDS))
    before = model.log_probabilities(taken)
    taken[:, -1] = 3
    assert np.allclose(before[:, :-1], model.log_probabilities(taken)[:, :-1])


def test_slopes():
    ids = np.random.default_rng(2).integers(0, SUBWORDS, 90)
    taken, scored = windows(ids, np.array([0, 90]))
    model = Attention(np.ones(SUBWORDS))
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    loss = lambda: -model.log_probabilities(taken)[scored].mean()
    slopes = model.gradient(taken, scored)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        w[at] += 1e-4
        up = loss()
        w[at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-2)
        w[at] += 1e-4
