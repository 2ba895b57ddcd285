"""The repair of conversations against an exhaustive search over edit sequences and a plain reading of its rules."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from panelspark.llm.conversation_repair import find_edits, repair, repair_report
from panelspark.llm.edit_search import cheapest_edits


def all_edits(roles, faults):
    """The cheapest edits by a search in order of (cost, letters), without bounds or estimates."""
    heap = [(0, "", 0, "")]
    while True:
        cost, path, i, out = heapq.heappop(heap)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            return cost, path
        moves = [("I", 5, i, r) for r in "ua"]
        if i < len(roles):
            moves.append(("D", 2, i + 1, ""))
            if faults[i] not in "bd":
                extra = 5 if faults[i] == "t" else 0
                moves += [("K", extra, i + 1, roles[i]), *(("R", 1 + extra, i + 1, r) for r in "ua")]
        for letter, more, at, role in moves:
            if re.fullmatch("s?(ua)*u?", out + role):
                heapq.heappush(heap, (cost + more, path + letter, at, out + role))


def test_search_equals_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.randrange(8)
        roles, faults = "".join(rng.choice("uuuaaasx ") for _ in range(n)), "".join(rng.choice("-----tbd") for _ in range(n))
        assert cheapest_edits(roles, faults) == all_edits(roles, faults), (roles, faults)


def test_long_conversation():
    cost, edits = cheapest_edits("ua" * 2000 + "u" + "ua" * 500, "-" * 5001)
    assert cost == 2 and edits.count("D") == 1 and len(edits) == 5001


# Made up for the test: odd turns of every kind.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"), (1, 4, "assistant", "Yes, I am"),
    (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, None, "assistant", " \t\n"), (2, 6, "assistant", "Fine!  \n"),
    (3, None, None, None), (4, 1, "tool", "x" * 200_000 + "."), (4, 2, "assistant", "Ünï 漢字?"), (None, 1, "user", "No key."), (5, 3, "assistant", "Alone."),
]


def test_report_and_repaired_turns(spark):
    rows = [(c, t, r, x, "extra", 7) for c, t, r, x in TURNS]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, hash int").repartition(4)
    got = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    after = {}
    for r in repair(turns, find_edits(turns)).orderBy("conv_id", "place").collect():
        after.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert after == {1: ["system:Be brief.", "user:Hi.", "assistant:Are you there?"], 2: ["user:Same.", "assistant:Fine!  \n"], 4: ["user:" + TURNS[9][3], "assistant:Ünï 漢字?"]}
    for key, row in got.items():
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(after.get(key, [])).encode()).hexdigest()
    assert tuple(got[1])[1:8] == (1, 0, 0, 1, 1, 3, "KKRD")
    assert tuple(got[2])[1:8] == (0, 1, 1, 0, 1, 4, "DKDK")
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 1, 1, "RK")
    assert tuple(got[5])[1:8] == (0, 0, 0, 0, 0, 2, "D")


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
