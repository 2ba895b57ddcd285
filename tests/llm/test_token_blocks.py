"""Packed blocks and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelspark.llm import token_blocks
from panelspark.llm.pieces import split_pieces
from panelspark.llm.token_blocks import pack, read_tokens, token_ids, unpack, write_tokens


@pytest.mark.parametrize("ids", [[], [5], [0] * 128, [7] * 129, [2**32 - 1, 0] * 200, list(range(1000)), [3] * 127 + [2**31]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    blocks = pack(ids)
    assert unpack(blocks)[: len(ids)].tolist() == ids.tolist()
    assert unpack(blocks, 1, 2).tolist() == unpack(blocks)[128:256].tolist()


def test_random_blocks():
    rng = np.random.default_rng(1)
    ids = (rng.pareto(0.4, 50_000) * 50).clip(0, 2**32 - 1).astype(np.uint32)
    assert (unpack(pack(ids))[: len(ids)] == ids).all()


def test_files_hold_what_the_library_encodes(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    words = ["the", " don't", " é", "字", "\n\n", "  ", "!?", " <|endoftext|>", "42", "\t", " thrêe", "'s"]
    rows = [(i, "".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(300)] + [(300, None), (301, "")]
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame(rows + [(None, "left out")], "doc_id long, text string").orderBy("text")
    assert sorted(tuple(r) for r in read_tokens(write_tokens(docs, path)).collect()) == want
    assert read_tokens(write_tokens(docs.limit(0), path)).count() == 0


def test_repeated_keys_a_long_text_and_clashing_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = "many words, <|endoftext|> " * 60_000
    docs = spark.createDataFrame([(1, "a b", 1, 2), (1, "a b", 1, 2), (2, long, 3, 4)], "doc_id long, text string, doc int, part int")
    got = sorted(tuple(r)[:3] for r in read_tokens(write_tokens(docs, path)).collect())
    n = len(Tokenizer.from_file(path).encode(long, add_special_tokens=False).ids) + 1
    assert got == [(1, 0, 3), (1, 3, 3), (2, 6, n)]


def test_splitting_takes_little_memory():
    text = " ".join(f"word{i % 5000}" for i in range(1000))
    texts = pa.array([text] * 250)  # 2 MB
    split_pieces(texts)
    tracemalloc.start()
    try:
        split_pieces(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_remembered_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_blocks, "KNOWN_PIECES", 10)
    tokenizer, known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}
    texts = [" ".join(f"naïve{i}x 字{i}\x00\xad\xa0~\x7f" for i in range(a, a + 200)) for a in range(0, 1000, 200)]
    for text in texts:
        ids, sizes = token_ids(pa.array([text]), tokenizer, known)
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2] and sizes.tolist() == [len(ids)]
        assert len(known) <= 10
