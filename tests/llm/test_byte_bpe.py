"""Token ids against the tiktoken library, and the way back to the text."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import functions as F

from panelspark.llm.byte_bpe import decoded, encode, read_ranks
from panelspark.llm.pieces import split_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts():
    rng = random.Random(2)
    parts = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'", "''", "'x", "'S", " ", "  ", "\n", "\n\n", "\t", " ", " ", "a", "the", "re", "l", "é", "字", "12", "½", "٣", "!", "?!", "🙂", "é", "\x00", "\x85", "ordinary"]
    made = [None, "", " ", "'", "'s", "don't we'll they'RE ''s !'s x's"]
    return made + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]


def test_pieces_equal_the_pattern():
    given = texts()
    at, index, words = split_pieces(pa.array(given, pa.string()))
    got = [[words[i].decode() for i in index[a:b]] for a, b in zip(at[:-1], at[1:])]
    assert got == [regex.findall(PATTERN, t or "") for t in given]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    given = texts()[:400] + ["=" * 5001, "a" * 3000, "ab" * 700, " " * 999, "".join(rng.choice("abcdefghij") for _ in range(900)), re.sub("x", "字", "x" * 300)]
    docs = spark.createDataFrame([(i, t, -i) for i, t in enumerate(given)], "doc_id int, text string, pieces int").repartition(3)
    rows = encode(docs, ranks).withColumn("back", decoded(F.col("ids"), ranks)).collect()
    assert len(rows) == len(given)
    for r in rows:
        assert r.ids == library.encode_ordinary(given[r.doc_id] or "")
        assert bytes(r.back).decode() == (given[r.doc_id] or "") and r.pieces == -r.doc_id
    assert encode(docs.limit(0), ranks).count() == 0


def test_ranks_in_any_order(spark):
    rng = random.Random(7)
    tokens = {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))).encode() for _ in range(150)}
    order = [bytes([b]) for b in range(256)] + sorted(tokens)
    rng.shuffle(order)
    ranks = {token: rank for rank, token in enumerate(order)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    given = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 90))) for _ in range(500)]
    rows = encode(spark.createDataFrame(list(enumerate(given)), "doc_id int, text string"), ranks).collect()
    assert all(r.ids == library.encode_ordinary(given[r.doc_id]) for r in rows) and len(rows) == 500


def test_encoding_brings_nothing_to_the_driver_first(spark):
    docs = spark.createDataFrame([(i, "the same words everywhere") for i in range(50)], "doc_id int, text string")
    spark.sparkContext.setJobGroup("before-encoding", "")
    try:
        encode(docs, read_ranks())
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("before-encoding")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
