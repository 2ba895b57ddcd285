"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from panelspark.llm.chat_format import format_chats, format_report, learned_text, read_turns

# Made up: control strings, parts of them and strings that look escaped.
BITS = ["<s>", "</s>", "[INST]", "[/INST]", r"<\/s>", r"<\\s>", r"[\INST]", "<", "[", "\\", "s>", "/s>", "INST]", "ü漢🙂", "\n", " ", "ok", "$1", ""]


def test_round_trip_of_texts_made_of_control_strings(spark):
    rng, rows = random.Random(3), []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "assistant", "system", "a<s>b", "[INST]", ""])
            rows.append((conv, turn, role, "".join(rng.choice(BITS) for _ in range(rng.randrange(7))), 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int").repartition(5)
    chats = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"), "loss_mask").collect()
    assert len(chats) == 300
    for chat in chats:
        source = [(r, t) for c, _, r, t, _ in rows if c == chat["conv_id"]]
        assert [tuple(t) for t in chat["turns"]] == source
        assert chat["learned"] == "".join(t for r, t in source if r == "assistant")
        assert len(chat["loss_mask"]) == sum(r == "assistant" for r, _ in source)
        assert chat["formatted"].count("</s>") == chat["formatted"].count("<s>") == len(source)


def test_report_with_nulls_copies_and_a_long_text(spark):
    long = "word </s> " * 50_000
    rows = [(1, None, "user", None), (1, 2, None, "b"), (1, 2, None, "a"), (1, 2, None, "a"), (None, 0, "user", "hi"), (2, 0, "assistant", long)]
    got = {r["conv_id"]: r for r in format_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\n\n\na\n\na\n\nb\n") and got[1]["n_turns"] == 4 and got[1]["loss_chars"] == 0
    assert got[None]["turns_sha256"] == digest("user\nhi\n") and got[None]["formatted_chars"] == len("<s>user[INST]hi</s>")
    assert got[2]["loss_sha256"] == digest(long) and got[2]["loss_chars"] == len(long)


def test_broken_text_has_no_turns_and_an_empty_table_no_rows(spark):
    texts = ["<s>user[INST]a</s>b", "user[INST]a</s>", "<s>user a</s>", "<s>user[INST]a<s></s>", ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r["turns"] for r in frame.select("i", read_turns(F.col("t")).alias("turns")).orderBy("i").collect()] == [None, None, None, None, []]
    assert format_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
