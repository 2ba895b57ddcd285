"""Leaked items against a search of every document for every item."""

from __future__ import annotations

import random
import re

from panelspark.llm.decontamination import drop_leaked, find_leaks


def plain(docs, items):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1)}

    size = {i: min(5, len((t or "").split())) for i, t in items}
    wanted = {i: {s for s in shingles(t) if len(s) == size[i]} for i, t in items}
    return sorted((d, i, len(s), len(s & shingles(t))) for d, t in docs for i, s in wanted.items() if s and 5 * len(s & shingles(t)) >= 4 * len(s))


def made():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 4, 5, 8, 25, 60])))) for i in range(30)] + [(30, None), (31, "")]
    docs = [(0, None), (1, "")]
    for i in range(2, 120):
        words = [word() for _ in range(rng.choice([0, 10, 300]))]
        for _ in range(rng.randrange(3)):
            leak = (rng.choice(items)[1] or "").split()
            for _ in range(rng.randrange(3)):
                if leak:
                    leak[rng.randrange(len(leak))] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = leak
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).title()))
    return docs, items


def test_leaks_equal_a_full_search(spark):
    docs, items = made()
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, items) != []


def test_only_leaked_rows_go(spark):
    item = " ".join(f"i{n}" for n in range(20))
    docs = spark.createDataFrame([(1, f"a b {item} c", 1), (1, f"a b {item} c", 1), (2, "clean", 2), (None, item, 3), (3, None, None)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (7, item), (None, "clean")], "item_id long, text string")
    assert sorted(map(str, drop_leaked(docs, items).collect())) == sorted(map(str, docs.where("doc_id is null or doc_id > 1").collect()))
    assert drop_leaked(docs, items.limit(0)).count() == 5
    assert find_leaks(docs.limit(0), items).count() == 0


def test_items_without_spaces_and_in_a_very_long_text(spark):
    # Made-up questions: one in Chinese, one of three words.
    question = "下列哪一种气体在地球大气中含量最多并且对植物的生长有重要作用"
    docs = [(1, f"前言。{question}？后记。"), (2, "前言。下列哪一种后记。"), (3, "word " * 200_000 + "Capital of Peru? " + "word " * 10), (4, "capital of all Peru")]
    items = spark.createDataFrame([(1, question), (2, "capital of peru")], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, len(question) - 4, len(question) - 4), (3, 2, 1, 1)]
