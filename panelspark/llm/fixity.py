"""Fixity audit of WARC replicas with Merkle trees.

A record's digest is a leaf. The ordered digests of a run of records, which is a range of offsets in the file, make a
node, and FANOUT such ranges make the next, up to one root a file. Two replicas whose roots agree are equal. Otherwise the
audit descends: at each level only the children of differing nodes are compared, down to the records.

Ranges are cut by record id, and offsets go along as data. So a record that got longer, shorter or lost moves the ones
behind it without making them differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import written

#: Records or ranges under a node, and levels above the records; the last one is the file's root.
FANOUT, LEVELS = 10, 3
RECORDS_PER_FILE = FANOUT**LEVELS


def warc_digests(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """(file, offset, length, record_id, digest) of the WARC response records that ``pages`` make.

    A file takes ``RECORDS_PER_FILE`` consecutive keys in order, equal keys by digest. Null urls and bodies are
    empty; rows with a null key are left out. Only digests are shuffled, not pages.
    """
    content = F.coalesce(F.col(body), F.lit(""))
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")), F.lit("\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))
    rows = pages.where(F.col(key).isNotNull()).select(F.floor(F.col(key) / RECORDS_PER_FILE).alias("file"), F.col(key).alias("record_id"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    order = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("file", (F.sum("length").over(order) - F.col("length")).alias("offset"), "length", "record_id", "digest")


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """(file, node, digest, offset, length) for each level, records first and roots last.

    A node is a record id divided by FANOUT once a level. Records with one id make one leaf, which starts at the first of them.
    """
    place = [F.min("offset").alias("offset"), F.sum("length").alias("length")]
    leaf = F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")
    levels = [written(records.groupBy("file", F.col("record_id").cast("long").alias("node")).agg(leaf, *place), "merkle")]
    for _ in range(LEVELS):
        ordered = F.array_sort(F.collect_list(F.struct("node", "digest")))
        digest = F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x.node, x.digest)), ","), 256).alias("digest")
        above = levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("parent")).agg(digest, *place)
        levels.append(written(above.withColumnRenamed("parent", "node"), "merkle"))
    return levels


def differing_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(file, record_id, state, offset, length, their_offset, their_length) of each record that is ``changed``, ``missing`` or ``extra`` in ``theirs``.

    Both have the columns of ``warc_digests``. Offset and length are null where a replica lacks the record. Several records with one
    id are compared as a whole. Without any records on one side, all of the other are missing or extra; without any on both,
    nothing differs. Rows with a null file, id or digest are left out.
    """
    whole = "file is not null and record_id is not null and digest is not null"
    left, right = merkle_levels(ours.where(whole)), merkle_levels(theirs.where(whole))
    suspects = None
    for mine, other in zip(reversed(left), reversed(right)):
        if suspects is not None:
            parents = suspects.select("file", F.col("node").alias("parent"))
            mine, other = (x.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi").drop("parent") for x in (mine, other))
        other = other.withColumnsRenamed({"digest": "their_digest", "offset": "their_offset", "length": "their_length"})
        suspects = written(mine.join(other, ["file", "node"], "full").where("not digest <=> their_digest"), "suspects")
    state = F.when(F.col("their_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed").alias("state")
    return suspects.select("file", F.col("node").alias("record_id"), state, "offset", "length", "their_offset", "their_length")
