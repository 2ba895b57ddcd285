"""Finds faults in the turns of conversations and repairs each conversation with the cheapest edits.

A task reads its conversations turn by turn, sorted by Spark. First it sees a few letters of each turn and finds the edits;
then the edits meet the texts in the same order. So no conversation's texts are ever held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.edit_search import cheapest_edits
from panelspark.llm.tables import written

_BLANKS = " \t\n\x0b\x0c\r"
_LEGAL = {"su", "ua", "au"}
#: The order of turns; those of one number stand by role, then by text.
_ORDER = ("turn", "role", "head", "hash")


def _turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that both passes read; equal hashes stand for equal role and text."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.where("key is not null").withColumns({"head": F.substring("text", 1, 32), "hash": F.xxhash64("role", "text")})


def _map_rows(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``change`` makes of each partition's rows: the first column of ``df``, then ``columns``."""
    key, kind = df.dtypes[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = change(row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        names = [key, *(c.split()[0] for c in columns.split(", "))]
        types = [first.schema[0].type, *(pa.string() if c.endswith("string") else pa.int64() for c in columns.split(", "))]
        while held := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(zip(*held), types)], names)

    return df.mapInArrow(run, f"`{key}` {kind}, {columns}")


def find_edits(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation.

    ``gaps`` counts the numbers that miss between the first and the last turn. A turn counts under its first fault: blank,
    duplicate (role and text stood there before) or truncated (no ``.``, ``!`` or ``?`` at its end). ``illegal`` counts neighbours
    whose roles can't follow one another. ``audit`` holds the cheapest edits, see :func:`cheapest_edits`. Turns without a number come
    first, a null role or text is empty, and rows with a null key are left out. Other columns are not read.
    """
    rows = _turns(turns, key, turn, role, text)
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t")
    codes = rows.select("key", *_ORDER, fault.alias("fault")).repartition("key").sortWithinPartitions("key", *_ORDER).select("key", "turn", F.left("role", F.lit(1)), "hash", "fault")
    def audits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, conversation in groupby(rows, lambda row: row[0]):
            roles, faults, seen = [], [], set()
            first = last = None
            n_numbers = 0
            for _, number, initial, content, fault in conversation:
                roles.append(initial or " ")
                faults.append("d" if fault != "b" and content in seen else fault)
                seen.add(content)
                if number is not None and number != last:
                    first, last, n_numbers = number if first is None else first, number, n_numbers + 1
            cost, edits = cheapest_edits("".join(roles), "".join(faults))
            yield (key, 0 if first is None else last - first + 1 - n_numbers, faults.count("b"), faults.count("d"), faults.count("t"),
                   sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])), cost, edits)

    numbers = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _map_rows(codes, audits, f"{numbers}, audit string").withColumnRenamed("key", key)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(key, place, edit, role, text) for rows of (key, audit, role, text): each conversation's audit, then its turns."""
    edits, last, place, key = iter(""), "", 0, None

    def until_turn() -> Iterator[tuple]:
        """The turns inserted before the next one of the source; leaves that turn's own edit in ``edit``."""
        nonlocal last, place, edit
        for edit in edits:
            if edit != "I":
                return
            role = "assistant" if last == "u" else "user"
            last, place = role[0], place + 1
            yield key, place, edit, role, ""

    edit = ""
    for owner, audit, role, text in rows:
        if audit is not None:
            yield from until_turn()
            edits, last, place, key = iter(audit), "", 0, owner
            continue
        yield from until_turn()
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last, place = role[0], place + 1
            yield key, place, edit, role, text
    yield from until_turn()


def repair(turns: DataFrame, edits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, place, edit, role, text): the turns of every conversation after its ``edits``, which come from :func:`find_edits`.

    Places count from 1. Inserted turns have an empty text. A conversation whose turns are all deleted has no rows. Each
    partition holds whole conversations in order.
    """
    rows = _turns(turns, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select(F.col(key).alias("key"), "audit")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *_ORDER)
    return _map_rows(both.select("key", "audit", "role", "text"), _repaired, "place long, edit string, role string, text string").withColumnRenamed("key", key)


def _digests(repaired: DataFrame, key: str) -> DataFrame:
    """(key, repaired_sha256) over the ``role:text`` lines of each conversation of :func:`repair`, read in order."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for owner, conversation in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text in conversation:
                digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            yield owner, digest.hexdigest()

    return _map_rows(repaired.select(key, "place", "role", "text"), digests, "repaired_sha256 string")


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The rows of :func:`find_edits` with ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines."""
    edits = written(find_edits(turns, key, turn, role, text), "conversation-edits")
    digests = _digests(repair(turns, edits, key, turn, role, text), key)
    return edits.join(digests, key, "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
