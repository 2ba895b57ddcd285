"""Groups of texts linked by high Jaccard similarity of their word shingles, exactly.

1. A text is the set of its distinct shingle hashes. Equal sets are one node from the start.
2. Two linked sets differ in a bounded number of shingles. The hash range is cut into more segments than
   that, so linked sets agree on whole segments. A segment's content is a key, and sets that share a key fall
   into one family. Each set emits just as many keys as it must, first those with most rare shingles, by
   counts over all texts in a table of fixed size; the counts change the families' size, never the result.
3. A family's sets are compared in tiles of one size band and bounded bytes. Bitmaps of hashed
   shingles bound each overlap from above; pairs that pass, and are not joined already, get
   an exact intersection of their sorted arrays. A tile returns a forest, not all its pairs.
4. Connected components over the forests give each text its group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.tables import written
from panelspark.llm.word_arrays import mix, span_hashes, split_words, text_blocks, window_hashes

#: Shingles in one side of a tile; a single larger text is a side of its own.
TILE_SHINGLES = 1_000_000
#: What a set counts for in a tile beside its shingles, so that tiles of short texts stay small too.
SET_WEIGHT = 200
#: Shingles of all texts for each part of the keys; a text has fewer keys than shingles.
PART_SHINGLES = 1_000_000
#: Slots of the table that counts shingles.
COUNT_SLOTS = 1 << 20
#: Bits of the map that tells which texts are in a tile.
KEY_SLOTS = 1 << 25
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    w = split_words(texts, lower=True)
    hashes = span_hashes(w.data, w.start, w.end)
    windows = window_hashes(hashes, words)
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= words:
            yield np.unique(windows[a : b - words + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


@lru_cache(1)
def _tops() -> np.ndarray:
    """The largest set size of each band."""
    tops = [8]
    while tops[-1] < 2**40:
        tops.append(tops[-1] * 5 // 4)
    return np.array(tops)


def bands(size: int, percent: int) -> range:
    """The bands in which a set of ``size`` meets every set as large or larger that it can link to."""
    low, high = np.searchsorted(_tops(), [size, size * 100 // percent])
    return range(int(low), int(high) + 1)


def _shingle_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many texts hold a shingle of each slot, over all texts; slots are shared by hash."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.uint32)
        for batch in batches:
            for a, b in text_blocks(batch.column(0)):
                for s in shingle_sets(batch.column(0).slice(a, b - a), words):
                    np.add.at(total, s & np.uint64(COUNT_SLOTS - 1), 1)
        if total.any():
            packed = [zlib.compress(x.tobytes(), 1) for x in np.split(total, parts)]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() // 64] * parts, pa.int32()), pa.array(range(parts), pa.int32()), pa.array(packed)], ["bunch", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(x), np.uint32) for x in table["counts"].to_pylist())
        return pa.table({"bunch": table["bunch"][:1], "part": table["part"][:1], "counts": [zlib.compress(total.astype(np.uint32).tobytes(), 1)]})

    schema = "bunch int, part int, counts binary"
    counted = docs.select(text).mapInArrow(count, schema).groupBy("bunch", "part").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    total = np.zeros((parts, COUNT_SLOTS // parts), np.uint32)
    for row in counted.collect():  # 16 rows, of a fixed size together
        total[row.part] = np.frombuffer(zlib.decompress(row.counts), np.uint32)
    return total.ravel()


def segment_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked, different sets share at least one."""
    found = []
    mixed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    rare = np.concatenate([[0], np.cumsum(~frequent[shingles & np.uint64(len(frequent) - 1)])])
    for band in bands(len(shingles), percent):
        differ = int(2 * _tops()[band]) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # sets this small link only if equal
        n = differ + 1 + differ // 4 + 2
        segment = ((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        edge = np.searchsorted(segment, np.arange(n + 1, dtype=np.uint64))
        keys = mix(mixed[edge[1:]] - mixed[edge[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 40)))
        # All but `differ` segments agree, so one of the first `differ + 1` does, in any order that the
        # contents alone decide: those with most rare shingles say most about a text.
        found.append(keys[np.lexsort((keys, rare[edge[:-1]] - rare[edge[1:]]))[: differ + 1]])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(docs: DataFrame, key: str, text: str, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """(key, n_shingles, set_id, bands, keys) of every row; the set_id of an empty set is null."""
    frequent = docs.sparkSession.sparkContext.broadcast(counts > counts.mean() + 4 * np.sqrt(counts.mean()) + 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                sets = list(shingle_sets(batch.column(1).slice(a, b - a), words))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([list(bands(len(s), percent)) for s in sets], pa.list_(pa.int32())), pa.array([segment_keys(s, frequent.value, percent).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], [key, "n_shingles", "set_id", "bands", "keys"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_shingles long, set_id long, bands array<int>, keys array<long>")


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ _ODD).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def key_links(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key, its smallest set, and the distinct links (set, smallest set) from a key's other sets."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    leader = sets[first][np.cumsum(first) - 1]
    other = sets != leader
    return keys[first], sets[first], np.unique(np.stack([sets[other], leader[other]], axis=1), axis=0)


def _shared(rows: DataFrame, parts: int) -> DataFrame:
    """Links (a, b) that join all sets with a common key.

    Keys are many and travel once, packed in ``parts`` parts. A batch links its own sets first and passes on one
    set for each key, so no task holds all sets of a frequent key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            keys, sets, links = key_links(lists.flatten().to_numpy(), np.repeat(ids, np.diff(lists.offsets.to_numpy())))
            part = keys.view(np.uint64) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            used, at = np.unique(part[order], return_index=True)
            pack = lambda arrays: pa.array([x.tobytes() for x in arrays], pa.binary())
            if len(used):
                yield pa.RecordBatch.from_arrays([
                    pa.array(used.astype(np.int32)), pack(np.split(keys[order], at[1:])), pack(np.split(sets[order], at[1:])), pack(np.array_split(links, len(used))),
                ], ["part", "keys", "sets", "links"])

    def join(table: pa.Table) -> pa.Table:
        keys, sets, links = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("keys", "sets", "links"))
        links = np.concatenate([links.reshape(-1, 2), key_links(keys, sets)[2]])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    packed = rows.where("set_id is not null").select("set_id", "keys").mapInArrow(run, "part int, keys binary, sets binary, links binary")
    return packed.groupBy("part").applyInArrow(join, "a long, b long")


def _contents(docs: DataFrame, tiles: DataFrame, words: int) -> DataFrame:
    """(set_id, tile, side, shingles): the texts of the tiles as sorted hashes, the upper 48 bits of each.

    A bitmap of the tiles' keys, of fixed size, leaves out most texts that are in no tile, so only shingles of the others
    are shuffled; the join drops what the bitmap lets through, and texts of a repeated key with another set.
    """
    slot = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS)) + 1  # Spark's bitmaps count from one
    bitmap = np.zeros((KEY_SLOTS >> 15, 4096), np.uint8)
    marked = tiles.groupBy(F.bitmap_bucket_number(slot("least_key")).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("least_key"))).alias("bits"))
    for row in marked.toLocalIterator():
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((wanted.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0))
            for a, b in text_blocks(batch.column(1)):
                sets = list(shingle_sets(batch.column(1).slice(a, b - a), words))
                packed = [(s >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for s in sets]
                ids = [_set_id(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["least_key", "set_id", "shingles"])

    kind = docs.schema["doc"].dataType.simpleString()
    sets = docs.select("doc", "text", slot("doc")).mapInArrow(run, f"least_key {kind}, set_id long, shingles binary")
    return sets.join(tiles, ["least_key", "set_id"]).select("set_id", "tile", "side", "shingles")


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct values are similar enough."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def tile_forest(ids: list[int], sides: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a tile as all its links would; with two sides, only links across."""
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    side = np.array([sides[i] for i in order])
    size = np.array([len(s) for s in sets])
    width = 1 << max(6, int(size.max()).bit_length())
    bits = np.zeros((len(ids), width // 8), np.uint8)
    for row, s in zip(bits, sets):
        place = (s & np.uint64(width - 1)).astype(np.int64)
        row[:] = np.packbits(np.bincount(place, minlength=width) > 0)
    bits, root, forest = bits.view(np.uint64), np.arange(len(ids)), []
    two_sided = side.min() != side.max()
    for i in range(len(ids) - 1):
        last = np.searchsorted(size, size[i] * 100 // percent, side="right")
        rest = np.arange(i + 1, last)
        rest = rest[(root[rest] != root[i]) & ((side[rest] != side[i]) | (not two_sided))]
        # Each differing bit is a shingle that one set lacks, so this overlap is never too low.
        differ = np.concatenate([np.bitwise_count(bits[part] ^ bits[i]).sum(axis=1, dtype=np.int64)
                                 for part in np.array_split(rest, len(rest) * width // 2**26 + 1)])
        total = size[rest] + size[i]
        most = (total - differ) // 2
        for j in rest[100 * most >= percent * (total - most)].tolist():
            if root[j] != root[i] and linked(sets[i], sets[j], percent):
                forest.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return forest


def _tiles(members: DataFrame) -> DataFrame:
    """(set_id, least_key, tile, side): where each set is compared; large families spread over several tiles.

    A set alone in its family's band has nothing to be compared with there.
    """
    weight = members.groupBy("family", "band").agg(F.sum(F.col("n_shingles") + SET_WEIGHT).alias("weight"), F.count("*").alias("n")).where("n > 1").drop("n")
    blocks = F.ceil(F.col("weight") / TILE_SHINGLES).cast("int")
    placed = members.join(weight, ["family", "band"]).select(
        "family", "band", "set_id", "least_key", F.pmod(F.xxhash64("set_id"), blocks).cast("int").alias("side"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return placed.select("set_id", "least_key", F.xxhash64("family", "band", F.least("side", "other"), F.greatest("side", "other")).alias("tile"), "side")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's key, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Texts are lower-cased in A-Z; a text with fewer than ``words`` words is one shingle; two texts link
    if their shingle sets have a Jaccard similarity of ``percent`` or more. A null or empty
    text links with nothing; so does a row with a null key, whose component is null. Repeated rows
    return as often as they came. Other columns of ``docs`` are not read.
    """
    docs, name = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), key
    key, text = "doc", "text"
    counts = _shingle_counts(docs, text, words)
    rows = written(_sets(docs, key, text, words, percent, counts), "sets")
    families = connected_components(_shared(rows, int(counts.sum()) // PART_SHINGLES + 1))
    size = rows.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.min(key).alias("least_key"))
    members = size.join(families.withColumnsRenamed({"node": "set_id", "component": "family"}), "set_id")
    members = written(members.select("family", "set_id", "least_key", "n_shingles", F.explode("bands").alias("band")), "members")
    tiles = written(_tiles(members), "tiles")

    def compare(table: pa.Table) -> pa.Table:
        cols = table.select(["set_id", "side", "shingles"]).to_pydict()
        once = {s: i for i, s in enumerate(cols["set_id"])}  # repeated rows bring their set several times
        pick = list(once.values())
        forest = tile_forest(list(once), [cols["side"][i] for i in pick], [_unpack(cols["shingles"][i]) for i in pick], percent)
        return pa.table({"a": pa.array([x for x, _ in forest], pa.int64()), "b": pa.array([y for _, y in forest], pa.int64())})

    # One text for each set: equal texts, however many, bring their set once.
    links = _contents(docs, tiles, words).groupBy("tile").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnsRenamed({"node": "set_id"})
    smallest = size.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = smallest.groupBy("component").agg(F.min("least_key").alias("component_id"))
    found = smallest.join(least, "component").select("set_id", "component_id")
    return rows.join(found, "set_id", "left").select(
        F.col(key).alias(name), "n_shingles", F.when(F.col(key).isNotNull(), F.coalesce("component_id", key)).alias("component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose group has a smaller key, columns unchanged.

    One text of each group stays, and every text that is like no other; rows with a null key stay.
    """
    groups = similar_groups(docs, key, text)
    return docs.join(groups.where(F.col(key) > F.col("component_id")).select(key).distinct(), key, "left_anti").select(*docs.columns)


def near_copies_of_documents(spark, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
