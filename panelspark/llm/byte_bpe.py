"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Each task splits its texts into pieces, a block at a time, and encodes the block's distinct pieces together:
a piece starts as single bytes, and the neighbours whose concatenation has the lowest rank merge until none has
a rank. Every text picks its pieces' ids by position. Tasks share the ranks of all pairs of tokens, which depend
on the vocabulary alone. Decoding joins each id's bytes. No text is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.pieces import split_pieces
from panelspark.llm.word_arrays import text_blocks

#: Bytes of text whose distinct pieces are encoded together.
BLOCK_BYTES = 4 << 20
#: The rank of a pair whose concatenation is no token.
_NONE = np.iinfo(np.int32).max


class Merges(NamedTuple):
    """A vocabulary as arrays: what each pair of tokens merges to."""

    single: np.ndarray  # the rank of each byte
    pairs: np.ndarray  # left rank * 2**32 + right rank, ascending
    ranks: np.ndarray  # of each pair's concatenation
    early: np.ndarray  # whether a token of this rank is in a pair of a lower rank


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary ``byte_bpe_50k.tiktoken`` of a tokenizer folder, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges_of(ranks: Mapping[bytes, int]) -> Merges:
    """The pairs of tokens whose concatenation is a token too."""
    found = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    left, right, rank = np.array(found, np.int64).reshape(-1, 3).T
    early = np.zeros(max(ranks.values()) + 1, bool)
    early[left[rank < left]] = early[right[rank < right]] = True
    order = np.argsort(left << 32 | right)
    return Merges(np.array([ranks[bytes([b])] for b in range(256)], np.int64), (left << 32 | right)[order], rank[order], early)


def fold(pieces: Sequence[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces, one piece after another, and how many each has.

    Each round merges the pair of the lowest rank in every piece: at all its places, from the left, unless that could
    make a pair of a lower rank, which would come before the other places.
    """

    def rank_of(at: np.ndarray) -> np.ndarray:
        """The rank of each pair that starts at ``at``; none where its piece ends."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = ids[at] << 32 | ids[after]
        place = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        return np.where((merges.pairs[place] == key) & (piece[at] == piece[after]) & (after > at), merges.ranks[place], _NONE)

    ids = merges.single[np.frombuffer(b"".join(pieces), np.uint8)]
    piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
    rank = rank_of(np.arange(len(ids))) if len(merges.pairs) else np.full(len(ids), _NONE)
    done = [(piece[:0], ids[:0])]
    while len(ids):
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
        going = best != _NONE
        if not going.all():
            done.append((piece[~going], ids[~going]))
            ids, piece, rank, best = ids[going], piece[going], rank[going], best[going]
        at = np.flatnonzero(rank == best)
        # Of places that overlap, each second one stays as it is.
        number = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))
        at = at[np.where(merges.early[rank[at]], np.diff(piece[at], prepend=-1) > 0, (number - run) % 2 == 0)]
        ids[at] = rank[at]
        kept = np.ones(len(ids), bool)
        kept[at + 1] = False
        ids, piece, rank = ids[kept], piece[kept], rank[kept]
        at -= np.arange(len(at))
        rank[at] = rank_of(at)
        before = at[at > 0] - 1
        rank[before] = rank_of(before)
    owner, ids = (np.concatenate(parts) for parts in zip(*done))
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))


def block_ids(texts: pa.Array, ranks: Mapping[bytes, int], merges: Merges) -> pa.ListArray:
    """The token ids of each text. A piece that is a token itself has that id alone."""
    at, index, words = split_pieces(texts)
    whole = np.fromiter((ranks.get(w, -1) for w in words), np.int64, len(words))
    folded, counts = fold([w for w, rank in zip(words, whole.tolist()) if rank < 0], merges)
    size = np.ones(len(words), np.int64)
    size[whole < 0] = counts
    known = np.repeat(whole, size)
    known[known < 0] = folded
    first, taken = np.cumsum(size) - size, size[index]
    ends = np.cumsum(taken)
    ids = known[np.repeat(first[index] - (ends - taken), taken) + np.arange(int(taken.sum()))]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[at], pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids`` in place of ``text``: the token ids of each text.

    ``ranks`` must hold every single byte. A null or empty text has no ids; rows, repeated ones too, and other
    columns stay as they are. ``ids`` must not be a column of ``docs`` other than ``text``.
    """
    others = [f for f in docs.schema if f.name != text]
    shared = docs.sparkSession.sparkContext.broadcast((dict(ranks), merges_of(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(0), BLOCK_BYTES):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], block_ids(part.column(0), *shared.value)], [*(f.name for f in others), ids])

    schema = T.StructType([*others, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(text, *(f.name for f in others)).mapInArrow(run, schema)


def decoded(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; an id without a token adds nothing."""
    tokens: Sequence[str | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    table = F.from_json(F.lit(json.dumps(tokens)), "array<binary>").cast("array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(table, i)), "").cast("binary")


def tokens_of_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the vocabulary; by default it is the folder named by TOKENIZER_DIR.
    """
    ranks = read_ranks(tokenizer_dir)
    docs = encode(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ranks)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
