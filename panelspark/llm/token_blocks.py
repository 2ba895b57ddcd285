"""Token ids in files of patched frame-of-reference blocks.

A corpus is one long sequence of ids, documents in ascending order of their key. Each row of the Parquet files
holds a run of documents and their ids in blocks of 128: the block's minimum is subtracted, the rest
packed at the width that suits most of its values, and the upper bits of the few larger ones go to an exception list.
An index of block starts lets a reader unpack any part of a row alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.pieces import split_pieces
from panelspark.llm.tables import written
from panelspark.llm.word_arrays import text_blocks

BLOCK, END_ID = 128, 2
#: Blocks whose values are spread into single bits at once.
SPREAD = 1024
#: Share of a block's values that its width must hold.
FITTING = 0.9
#: Bytes of text in a row of the files, whole documents only.
ROW_BYTES = 2 << 20
#: Distinct pieces whose ids a Python worker remembers, at most.
KNOWN_PIECES = 300_000
#: The visible characters that a byte-level vocabulary writes bytes as.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
#: doc_ids, n_tokens: int64 a document; low: uint32, width: uint8, start: uint32 a block; odd_at, odd: uint32 an exception.
_PARTS = ("doc_ids", "n_tokens", "low", "width", "start", "packed", "odd_at", "odd")
FILE_SCHEMA = "part int, run int, total long, " + ", ".join(f"{name} binary" for name in _PARTS)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The blocks of a sequence of unsigned 32-bit ids; the last one repeats its last id to the full length."""
    rows = np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK)).reshape(-1, BLOCK).astype(np.uint32)
    low = rows.min(axis=1) if len(rows) else rows[:, 0]
    rows = rows - low[:, None]
    typical = np.partition(rows, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    size = width.astype(np.int64) * (BLOCK // 8)
    start = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        every = np.flatnonzero(width == w)
        for chosen in np.split(every, range(SPREAD, len(every), SPREAD)):
            bits = np.unpackbits(rows[chosen].astype("<u4").view(np.uint8), axis=1, bitorder="little").reshape(len(chosen), BLOCK, 32)[:, :, :w]
            packed[start[chosen][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(chosen), -1), axis=1)
    over = rows >> np.minimum(width, 31)[:, None] >> (width > 31)[:, None]
    odd_at = np.flatnonzero(over)
    return {"low": low, "width": width, "start": start.astype(np.uint32), "packed": packed, "odd_at": odd_at.astype(np.uint32), "odd": over.ravel()[odd_at]}


def unpack(blocks: dict[str, np.ndarray], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last``, the latter not included; by default of all."""
    low, width, start = (blocks[k][first:last] for k in ("low", "width", "start"))
    rows = np.zeros((len(low), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        every = np.flatnonzero(width == w)
        for chosen in np.split(every, range(SPREAD, len(every), SPREAD)):
            bits = np.unpackbits(blocks["packed"][start[chosen].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)], axis=1).reshape(len(chosen), BLOCK, w)
            values = np.zeros((len(chosen), BLOCK, 32), np.uint8)
            values[:, :, :w] = bits
            rows[chosen] = np.packbits(values.reshape(len(chosen), -1), axis=1, bitorder="little").view("<u4")
    a, b = np.searchsorted(blocks["odd_at"], [first * BLOCK, (first + len(low)) * BLOCK])
    at = blocks["odd_at"][a:b].astype(np.int64) - first * BLOCK
    rows.ravel()[at] |= blocks["odd"][a:b] << width[at // BLOCK].astype(np.uint32)
    return (rows + low[:, None]).ravel()


@lru_cache(1)
def _worker_tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """A tokenizer and the pieces known so far, kept by a Python worker from task to task."""
    return Tokenizer.from_file(path), {}


def token_ids(texts: pa.Array, tokenizer: Tokenizer, known: dict[bytes, bytes], end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each text closed by ``end_id``, and how many each has.

    The tokenizer must be a byte-level one without a normalizer. Its model encodes a piece alone as it does inside a text,
    so each distinct piece is encoded once, one at a time, which takes little memory.
    A text with the string of a special token is encoded whole, so the string becomes that token, as the library has it.
    ``known`` keeps pieces' ids from call to call; once it has KNOWN_PIECES, which hold the frequent ones, it takes no more.
    """
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    whole = np.zeros(len(texts), bool)
    for content in special:
        whole |= np.asarray(pc.fill_null(pc.match_substring(texts, content), False))
    alone = {i: tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(whole).tolist()}
    at, index, words = split_pieces(pc.if_else(pa.array(whole), "", texts) if alone else texts)
    found, tokenize = list(map(known.get, words)), tokenizer.model.tokenize
    for i in [i for i, ids in enumerate(found) if ids is None]:
        found[i] = array("I", [t.id for t in tokenize(words[i].decode("latin-1").translate(_HIDDEN))]).tobytes()
        if len(known) < KNOWN_PIECES:
            known[words[i]] = found[i]
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    flat = np.frombuffer(b"".join(found), np.uint32)
    first, taken = np.cumsum(size) - size, size[index]
    ends = np.cumsum(taken)
    ids = flat[np.repeat(first[index] - (ends - taken), taken) + np.arange(int(taken.sum()))]
    text_at = np.concatenate([[0], ends])[at]
    more = [[*alone.get(i, ()), end_id] for i in range(len(texts))] if alone else [[end_id]] * len(texts)
    sizes = np.fromiter(map(len, more), np.int64, len(more))
    return np.insert(ids, np.repeat(text_at[1:], sizes), [i for m in more for i in m]), np.diff(text_at) + sizes


def write_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The files of ``FILE_SCHEMA``, written below the checkpoint folder, for all rows of ``docs``.

    A null or empty text is its end id alone. Rows with a null key are left out; repeated keys follow one another.
    Other columns are not read.
    """
    ordered = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null").repartitionByRange("doc").sortWithinPartitions("doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokenizer, known), n = _worker_tokenizer(tokenizer_path), 0
        for batch in batches:
            for a, b in text_blocks(batch.column(1), ROW_BYTES):
                ids, counts = token_ids(batch.column(1).slice(a, b - a), tokenizer, known)
                parts = pack(ids) | {"doc_ids": np.asarray(batch.column(0).slice(a, b - a)), "n_tokens": counts}
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "run": pa.array([n], pa.int32()), "total": [len(ids)],
                    **{k: pa.array([parts[k].tobytes()], pa.binary()) for k in _PARTS}})
                n += 1

    return written(ordered.mapInArrow(run, FILE_SCHEMA), "tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files alone."""
    kinds = {"doc_ids": np.int64, "n_tokens": np.int64, "width": np.uint8, "packed": np.uint8}
    runs = files.select("part", "run", "total")
    before = runs.groupBy("part").agg(F.sum("total").alias("all")).withColumn("before", F.sum("all").over(Window.orderBy("part")) - F.col("all"))  # a row a partition
    starts = runs.withColumn("inside", F.sum("total").over(Window.partitionBy("part").orderBy("run")) - F.col("total")).join(before, "part").select("part", "run", (F.col("before") + F.col("inside")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = {k: np.frombuffer(row[k], kinds.get(k, np.uint32)) for k in _PARTS}
                ids, end = unpack(parts), np.cumsum(parts["n_tokens"])
                begin = end - parts["n_tokens"]
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(parts["doc_ids"]), pa.array([row["part"]] * len(crc), pa.int32()), pa.array([row["run"]] * len(crc), pa.int32()),
                                                  pa.array(begin), pa.array(parts["n_tokens"]), pa.array(crc, pa.int64())], ["doc_id", "part", "run", "inside", "n_tokens", "ids_crc32"])

    read = files.mapInArrow(run, "doc_id long, part int, run int, inside long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "run"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_files_of_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the documents' token ids and returns what the files hold for each document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path))
