r"""Writes conversations as training text that reads back exactly.

A turn is ``<s>role[INST]text</s>``. Each turn is written as it is, read back by the parser and compared with its source;
where they differ, because the role or the text holds a control string or looks escaped, both are written again with a backslash
after the first character of every control string (``<\/s>``), one more for each that stood there. Reading takes one off, so what is
escaped once is identical. Only built-in functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = MARKS = ("<s>", "[INST]", "</s>")
#: Control strings of related templates, which texts must not hold either.
OTHERS = ("[/INST]",)
#: The role whose texts a model learns to write.
LEARNED = "assistant"

_ANY = "|".join(re.escape(m) for m in (*MARKS, *OTHERS))
# What may follow a first character: backslashes and the rest of a control string.
_FIRST = "([" + "".join(re.escape(c) for c in sorted({m[0] for m in (*MARKS, *OTHERS)})) + "])"
_REST = r"(?=\\*(?:" + "|".join(re.escape(m[1:]) for m in (*MARKS, *OTHERS)) + "))"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every control string."""
    return F.regexp_replace(text, F.lit(_FIRST + _REST), F.lit(r"$1\\"))


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, F.lit(_FIRST + r"\\" + _REST), F.lit("$1"))


def read_turns(written: Column) -> Column:
    """The turns, as an array of (role, text), that a formatted conversation holds; null for one that breaks the grammar."""
    def turn(part: Column) -> Column:
        at = F.locate(TEXT, part)
        role, text = F.substring(part, F.lit(len(TURN) + 1), at - len(TURN) - 1), F.substring(part, at + len(TEXT), F.length(part))
        sound = part.startswith(TURN) & (at > 0) & ~role.rlike(_ANY) & ~text.rlike(_ANY)
        return F.when(sound, F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    parts = F.split(written, re.escape(END), -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
    return F.when((F.element_at(parts, -1) == "") & F.forall(turns, lambda t: t.isNotNull()), turns)


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, formatted, loss_mask): each conversation as one text, with the spans of it that a model learns to write.

    Spans are (start, end) in code points, the end exclusive, one for each assistant turn. Turns stand by number, those without one
    first and equal ones by role and text; repeated rows stay. A null role or text is empty, a null key is a conversation of its
    own, and other columns are not read. An empty table gives an empty one.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    write = lambda role, text: F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    same = read_turns(write(F.col("role"), F.col("text"))).eqNullSafe(F.array(F.struct("role", "text")))
    rows = rows.withColumn("same", same)
    kept = lambda c: F.when(F.col("same"), F.col(c)).otherwise(escaped(F.col(c)))
    rows = rows.select("key", "turn", (F.col("role") == LEARNED).alias("learned"), kept("role").alias("role"), kept("text").alias("text"))
    rows = rows.select("key", "turn", "learned", "role", "text", (F.length("role") + F.length("text") + sum(map(len, MARKS))).cast("long").alias("size"))

    ordered = Window.partitionBy("key").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("size").over(ordered) - len(END)
    placed = rows.select("key", F.row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text")).alias("place"), write(F.col("role"), F.col("text")).alias("written"),
                         F.when(F.col("learned"), F.struct((end - F.length("text")).alias("start"), end.alias("end"))).alias("span"))
    chats = placed.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "written", "span"))).alias("turns"))
    return chats.select(F.col("key").alias(key), F.array_join("turns.written", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_mask"))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, as it was before formatting."""
    return F.array_join(F.transform(loss_mask, lambda s: unescaped(F.substring(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")


def format_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from the formatted conversations."""
    chats = format_chats(turns, key).withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss_mask"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
