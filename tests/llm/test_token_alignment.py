"""The token alignment against loops over every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from panelspark.llm import token_alignment as ta
from panelspark.llm.tables import most_counted

# Made up: odd characters, strings of control tokens, runs without a shared end, copies.
TEXTS = [
    "The quick brown fox can't jump 1234567 times.", "The quick brown fox can't jump 1234567 times.", None, "", " ", "a", "  two  spaces\n\n\tand lines ",
    "a" * 700, "上海自来水来自海上，漢字。" * 3, "naïve café 🙂🙂 Ωmega", "</s><s>[INST] <|endoftext|> <0x41> <unk>", "a piece mark ▁ is altered", "über " * 300, "\x00\x7f​",
]


def by_hand(texts, tok):
    docs = []
    for text in texts:
        left, right = ta.encode_both([text], tok)[0] if text else ([], [])
        cut = lambda ids, table: [(i, sum(len(table[x]) for x in ids[:n]), sum(len(table[x]) for x in ids[: n + 1])) for n, i in enumerate(ids)]
        a, b = cut(left, tok.left_bytes), cut(right, tok.right_bytes)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [([i for i, _, e in a if s < e <= t], [i for i, _, e in b if s < e <= t]) for s, t in zip([0, *ends], ends)]
        docs.append((left, right, groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = Counter(p for d in docs for p in set(d[3]))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for left, right, groups, links in docs:
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (len(left), len(right), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("known", [ta.KNOWN_PAIRS, 20, 0])
def test_equals_loops_over_all_pairs(spark, monkeypatch, known):
    monkeypatch.setattr(ta, "KNOWN_PAIRS", known)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, left string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in ta.align_documents(docs, folder).collect()}
    expected = dict(zip([i if i != 3 else None for i in range(len(TEXTS))], by_hand(TEXTS, ta.read_tokenizers(folder))))
    assert got == expected
    assert got[2] == got[None] == got[11] == (0, 0, 0, 0, 0, 0, "") and got[0][0] > 0


def test_empty_table_and_very_long_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert ta.align_documents(spark.createDataFrame([], "doc_id long, text string"), folder).collect() == []
    long = spark.createDataFrame([(1, "word and word, " * 100_000)], "doc_id long, text string")
    row = ta.align_documents(long, folder).collect()[0]
    assert row["n_a"] > 300_000 and row["n_best"] == row["n_links"] == row["count_sum"]


def test_most_counted_takes_the_top_rows_whatever_their_counts(spark):
    counts = lambda ns: spark.createDataFrame(list(enumerate(ns)), "word long, n long")
    top = lambda ns, most: sorted((r["n"] for r in most_counted(counts(ns), "n", most).collect()), reverse=True)
    assert top([50_000, 40_000, 30_000, 20_000, 10_000], 3) == [50_000, 40_000, 30_000]
    assert top([10_000_000] * 5 + [3], 3) == [10_000_000] * 3
    assert top([1] * 1000 + [9], 100) == [9] + [1] * 99
    assert top([4, 2], 5) == [4, 2] and top([], 5) == [] and top([4], 0) == []
