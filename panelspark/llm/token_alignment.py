"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes. The product of the token-by-byte incidence matrix of one with the transposed
one of the other says which tokens overlap. Where tokens of both end at one byte, the text is cut into groups, and the
product of the token-by-group matrices links all tokens that share a group. Pairs of ids are then counted over the
corpus, which shows what an id of one vocabulary mostly becomes in the other.

Neither tokenizer has a token that goes on past a word into the space before the next, so words are aligned apart, and equal
words of a block once: the links of its documents are the product of the document-by-word and the word-by-pair matrices.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.incidence import Rows, from_entries, product, row_sums, spans, spans_turned
from panelspark.llm.tables import most_counted, written
from panelspark.llm.word_arrays import text_blocks

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned together; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Pairs of ids whose counts every task holds; others are joined.
KNOWN_PAIRS = 1_500_000
#: Pairs that a task counts before it hands them on.
HELD_PAIRS = 2_000_000
_BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")


class Tokenizers(NamedTuple):
    """Two tokenizers of one folder and the bytes of each of their tokens."""

    left: tiktoken.Encoding
    right: sentencepiece.SentencePieceProcessor
    left_bytes: list[bytes]
    right_bytes: list[bytes]


@lru_cache(2)
def read_tokenizers(folder: str) -> Tokenizers:
    """The byte-level vocabulary ``byte_bpe_50k.tiktoken`` (left) and the pieces ``piece_bpe_32k.model`` (right)."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    left_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        left_bytes[rank] = token
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [right.id_to_piece(i) for i in range(right.get_piece_size())]
    if any(re.search("[^▁]▁", p) for p in pieces) or len(left_bytes) * len(pieces) >= 1 << 32:
        raise ValueError(f"the pieces in {folder} reach over words, or there are too many pairs of ids")
    right_bytes = [bytes([int(p[1:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Tokenizers(tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), right, left_bytes, right_bytes)


def encode_both(texts: list[str], tokenizers: Tokenizers) -> list[tuple[list[int], list[int]]]:
    """The left and right ids of each text after one space; none where either doesn't give back these bytes."""
    out = []
    for text, right in zip(texts, tokenizers.right.encode(texts, num_threads=1)):
        raw = b" " + text.encode()
        left = tokenizers.left.encode_ordinary(" " + text)
        same = b"".join([tokenizers.right_bytes[i] for i in right]) == raw == b"".join([tokenizers.left_bytes[i] for i in left])
        out.append((left, right) if same else ([], []))
    return out


class Links(NamedTuple):
    """The aligned tokens of some texts."""

    left: np.ndarray  # ids, texts one after another
    right: np.ndarray
    left_group: np.ndarray  # of each token; groups count through all texts
    right_group: np.ndarray
    group_text: np.ndarray
    pairs: Rows  # texts by pairs of ids, left id * number of right ids + right id; values are numbers of links


def link(ids: list[tuple[list[int], list[int]]], left_sizes: np.ndarray, right_sizes: np.ndarray) -> Links:
    """Aligns the tokens of texts; ``left_sizes`` and ``right_sizes`` are the bytes of each id's token."""
    flat = lambda side: np.fromiter((i for text in ids for i in text[side]), np.int64)
    a, b = flat(0), flat(1)
    overlap = product(spans(left_sizes[a]), spans_turned(right_sizes[b]), max(len(b), 1))
    # Overlapping pairs go up in steps; a step in both tokens at once is an end that they share.
    row = overlap.row_of_entries()
    group = np.cumsum(np.append(False, (np.diff(row) > 0) & (np.diff(overlap.col) > 0))[: len(row)])
    a_group, b_group = group[overlap.start[:-1]], np.zeros(len(b), np.int64)
    b_group[overlap.col] = group
    n_groups = int(group[-1]) + 1 if len(group) else 0
    group_text = np.zeros(n_groups, np.int64)
    group_text[a_group] = np.repeat(np.arange(len(ids)), [len(text[0]) for text in ids])

    # Equal ids of a group are one entry with their number, so that long runs of one token stay small.
    a_ids, b_ids = from_entries(a_group, a, None, n_groups, len(left_sizes)), from_entries(b_group, b, None, n_groups, len(right_sizes))
    owner = a_ids.row_of_entries()
    shared = product(Rows(np.arange(len(owner) + 1), owner, a_ids.value), b_ids, len(right_sizes))
    entry = shared.row_of_entries()
    pair = a_ids.col[entry] * len(right_sizes) + shared.col
    return Links(a, b, a_group, b_group, group_text, from_entries(group_text[owner[entry]], pair, shared.value, len(ids), len(left_sizes) * len(right_sizes)))


def written_groups(links: Links, n_texts: int) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    n_groups = len(links.group_text)
    n_left, n_right = np.bincount(links.left_group, minlength=n_groups), np.bincount(links.right_group, minlength=n_groups)
    # A group's left ids come first, then its right ones.
    ids, mark = np.zeros(len(links.left) + len(links.right), np.int64), np.zeros(len(links.left) + len(links.right), np.int64)
    ids[np.arange(len(links.left)) + (np.cumsum(n_right) - n_right)[links.left_group]] = links.left
    ids[np.arange(len(links.right)) + np.cumsum(n_left)[links.right_group]] = links.right
    end = np.cumsum(n_left + n_right)
    mark[end - n_right - 1], mark[end - 1] = 1, 2
    out = [f"{i}{',|;'[m]}" for i, m in zip(ids.tolist(), mark.tolist())]
    at = np.append(0, end)[np.searchsorted(links.group_text, np.arange(n_texts + 1))].tolist()
    return ["".join(out[a:b])[:-1] for a, b in zip(at[:-1], at[1:])]


def link_documents(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, key, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of every row, written below the checkpoint folder.

    ``pairs`` and ``times`` hold the row's distinct linked pairs of ids and their numbers of links, as 32-bit integers.
    ``row`` tells rows with equal keys apart. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = read_tokenizers(folder)
        sizes = [np.fromiter(map(len, t), np.int64, len(t)) for t in (tokenizers.left_bytes, tokenizers.right_bytes)]
        n_pairs = len(sizes[0]) * len(sizes[1])
        for batch in batches:
            for a, b in text_blocks(batch.column(2), BLOCK_BYTES):
                place: dict[str, int] = {}
                words = [[place.setdefault(w, len(place)) for w in _BEFORE_WORD.split(t)] if t else [] for t in batch.column(2).slice(a, b - a).to_pylist()]
                ids = encode_both(list(place), tokenizers)
                odd = {i for i, (left, _) in enumerate(ids) if not left}
                words = [[] if odd and not odd.isdisjoint(doc) else doc for doc in words]
                links = link(ids, *sizes)
                groups = written_groups(links, len(ids))
                doc = np.repeat(np.arange(b - a), [len(w) for w in words])
                held = from_entries(doc, np.fromiter((i for w in words for i in w), np.int64, len(doc)), None, b - a, len(ids))
                pairs = product(held, links.pairs, n_pairs)
                each = {"n_a": [len(x[0]) for x in ids], "n_b": [len(x[1]) for x in ids], "n_groups": np.bincount(links.group_text, minlength=len(ids)), "n_links": row_sums(links.pairs)}
                cut = lambda values: [values[s:e].astype(np.uint32).tobytes() for s, e in zip(pairs.start[:-1], pairs.start[1:])]
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column(0).slice(a, b - a), "key": batch.column(1).slice(a, b - a),
                    **{name: pa.array(row_sums(held._replace(value=held.value * np.asarray(n, np.int64)[held.col]))) for name, n in each.items()},
                    "groups_sha256": pa.array([hashlib.sha256(";".join([groups[i] for i in w]).encode()).hexdigest() if w else "" for w in words]),
                    "pairs": pa.array(cut(pairs.col), pa.binary()), "times": pa.array(cut(pairs.value), pa.binary())})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text)
    kind = dict(rows.dtypes)["key"]
    return written(rows.mapInArrow(run, f"row long, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"), "token-links")


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit integers of a binary column, and where each row's start and end."""
    held = column.to_pylist()
    return np.frombuffer(b"".join(held), np.uint32).astype(np.int64), np.append(0, np.cumsum([len(x) // 4 for x in held]))


def count_pairs(links: DataFrame, folder: str) -> DataFrame:
    """(left_id, right_id, n_docs): how many rows of :func:`link_documents` hold each pair of ids linked."""
    n_right = len(read_tokenizers(folder).right_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        flat = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])
        for batch in batches:
            new, number = np.unique(_joined(batch.column(0))[0], return_counts=True)
            held = from_entries(np.zeros(len(pairs) + len(new), np.int64), np.append(pairs, new), np.append(times, number), 1, 1 << 32)
            pairs, times = held.col, held.value
            if len(pairs) > HELD_PAIRS:
                yield flat()
                pairs, times = pairs[:0], times[:0]
        yield flat()

    counts = links.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    return counts.select(F.expr(f"pair div {n_right}").cast("int").alias("left_id"), (F.col("pair") % n_right).cast("int").alias("right_id"), "n_docs")


def rate_links(links: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """The rows of :func:`link_documents` with ``n_best`` and ``count_sum`` in place of their pairs.

    ``counts`` comes from :func:`count_pairs`. A link is best if no other pair with its left id has a higher count;
    ``count_sum`` adds up the counts of all links.
    """
    tokenizers = read_tokenizers(folder)
    n_right = len(tokenizers.right_bytes)
    best = np.zeros(len(tokenizers.left_bytes), np.int64)
    highest = counts.groupBy("left_id").agg(F.max("n_docs").alias("highest"))
    for row in highest.collect():  # a row for each left id at most
        best[row["left_id"]] = row["highest"]
    keyed = counts.select((F.col("left_id").cast("long") * n_right + F.col("right_id")).alias("pair"), "left_id", "n_docs")
    known = most_counted(keyed.select("pair", "n_docs"), "n_docs", KNOWN_PAIRS).toPandas().sort_values("pair")
    # The pair past the end stands for all that are not known.
    shared = links.sparkSession.sparkContext.broadcast((np.append(known["pair"].to_numpy(np.int64), 1 << 62), np.append(known["n_docs"].to_numpy(np.int64), 0), best))
    others = [f for f in links.schema if f.name not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, best = shared.value
        for batch in batches:
            (pair, start), (times, _) = _joined(batch.column("pairs")), _joined(batch.column("times"))
            at = np.searchsorted(pairs, pair)
            found = pairs[at] == pair
            count = np.where(found, counted[at], 0)
            rest = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(f.name) for f in others), pa.array(row_sums(Rows(start, pair, times * (found & (count == best[pair // n_right]))))),
                pa.array(row_sums(Rows(start, pair, times * count))), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~found))[start], pa.int32()), rest)],
                [*(f.name for f in others), "n_best", "count_sum", "rest"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    rows = written(links.mapInArrow(run, f"{kinds}, n_best long, count_sum long, rest array<struct<pair: long, times: long>>"), "rated-links")
    # Links of rarer pairs take their counts from the table.
    rare = rows.select("row", F.inline("rest")).join(keyed, "pair").join(highest, "left_id").groupBy("row").agg(
        F.sum(F.when(F.col("n_docs") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n_docs")).alias("more_count"))
    more = lambda name, rest: (F.col(name) + F.coalesce(rest, F.lit(0))).alias(name)
    return rows.join(rare, "row", "left").select(*(f.name for f in others), more("n_best", "more_best"), more("count_sum", "more_count"))


def align_documents(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of both tokenizers in ``folder`` line up in every row of ``docs``.

    Returns the key with the number of left and right tokens (``n_a``, ``n_b``), of groups and of links, the number of links
    that are their left id's most common ones in the corpus, the sum of the links' corpus counts, and a digest of
    the groups. Null or empty texts and texts that a tokenizer alters have zeros and an empty digest. Repeated rows and keys stay
    apart, a null key stays null, and other columns are not read. An empty table gives an empty one.
    """
    links = link_documents(docs, folder, key, text)
    rated = rate_links(links, written(count_pairs(links, folder), "pair-counts"), folder)
    return rated.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def alignment_of_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over all documents; the folder defaults to TOKENIZER_DIR."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
