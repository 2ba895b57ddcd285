"""Repetition measures against a plain word-by-word count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from panelspark.llm.repetition import drop_repetitive, measure, measure_repetition

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    inside = {j for i, t in enumerate(triples) if seen[t] > 1 for j in range(i, i + 3)}
    earlier, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in earlier
            earlier.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def texts():
    rng = random.Random(3)
    made = [None, "", " ", "\n\n", "a", "a b", "é x  y\r\n\r\nz", "same line\nsame line\nsame line\n", "\nend", "a b c a b c"]
    for _ in range(150):
        vocabulary = rng.choice([3, 20, 3000])
        made.append("".join(rng.choice([" ", " ", " ", "\n", "\t"]) + rng.choice(["w", "é", "#", "字"]) + str(rng.randrange(vocabulary)) for _ in range(rng.randrange(300))))
    return made + made[-3:]


def test_counts_equal_a_plain_count():
    given = texts()
    got = measure(pa.array(given, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert [tuple(got[n][i].item() for n in names) for i in range(len(given))] == [plain(t) for t in given]


def test_verdicts():
    fresh = " ".join(f"w{i}" for i in range(400))
    passage = " ".join(f"p{i}" for i in range(60))
    repeated_lines = "\n".join([f"one two{i} three" for i in range(60)] + ["the same closing line of this page"] * 30)
    got = measure(pa.array([fresh, f"{fresh} {passage} x {passage} y {passage}", repeated_lines, "short text"]))
    assert got["kept"].tolist() == [True, False, False, False]


def test_frames(spark):
    fresh = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, fresh, "x"), (None, None, "y"), (2, "", None), (1, fresh, "x")], "doc_id long, text string, kept string")
    assert sorted(r.kept for r in measure_repetition(docs).collect()) == [False, False, True, True]
    assert [tuple(r) for r in drop_repetitive(docs).collect()] == [(1, fresh, "x")] * 2
    assert drop_repetitive(docs.limit(0)).count() == 0
