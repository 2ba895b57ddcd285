"""Held-out accuracy of the quality classifier on texts made up for the test."""

from __future__ import annotations

import random

from panelspark.llm.cotraining import score_quality


def made(n=900):
    rng, rows, labels = random.Random(1), [], []
    for i in range(n):
        good = rng.random() < 0.7
        words = [rng.choice(["river", "stone", "light", "about", "under"] if good else ["buy", "cheap", "win", "$$$", "about"]) + str(rng.randrange(40)) for _ in range(120)]
        rows.append((i, " ".join(words), "en", rng.choice("ab" if good else "bc"), 900))
        labels.append((i, int(good)))
    return rows, labels


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_held_out_accuracy(spark):
    rows, labels = made()
    docs, some = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels[:200], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in score_quality(docs, some).collect()}
    assert len(got) == len(rows)
    assert sum(got[i] == bool(y) for i, y in labels[200:]) > 0.95 * (len(labels) - 200)


def test_odd_rows(spark):
    rows, labels = made(60)
    odd = spark.createDataFrame(rows + [(None, None, None, None, None), (1, "", None, "a", 0), (1, "", None, "a", 0)], SCHEMA)
    some = spark.createDataFrame(labels + [(None, 1), (3, None), (4, 9)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, some).collect())
    assert score_quality(odd.limit(0), some).count() == 0
    assert {(r.score, r.kept) for r in score_quality(odd, some.limit(0)).collect()} == {(None, True)}
