r"""Personal identifiers in text, by their form and by the labels that stand before them.

Emails, IP addresses, card and phone numbers are found by pattern. Beyond those, contextual extraction
is bootstrapped: values of a known form are seeds; the label right before a value (``token = "``,
``phone: ``) is a lexical pattern. Labels and values make a graph, scored in rounds:
a label is as sure as the mean of its values, a value as sure as its best label. Labels that end up
sure and well supported mark every value behind them, of whatever form. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tables import written

# Possessive and start-of-run forms of the plain patterns: the same matches, in linear time and bounded stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A label is a word and a mark; it has _LABEL_SIZE characters at most.
LABEL, _LABEL_SIZE = r"""[\p{L}_-]{2,30}+\x20?[:=#]\x20?["']?""", 34
#: Groups of digits, as in phone and card numbers, which no letter follows; or one word with a digit or an @, dots and plus signs within.
_NUMBER = r"[+(]{0,2}+[0-9]++(?:[\x20().-]{1,3}+[0-9]++(?![A-Za-z_]))*+(?!-?[A-Za-z_@])"
_WORD = r"(?=[A-Za-z_.+-]*+[0-9@])[A-Za-z0-9_-]++(?:[.@+][A-Za-z0-9_-]++)*+"
LABELLED = f"{LABEL}(?:{_NUMBER}|{_WORD})"
#: What a labelled value has: six characters and, among them all, a digit or an @.
_VALUE = "^(?=.*[0-9@]).{6}"
#: Values that seed the labels beside the kinds above: digests and keys in hexadecimal.
KEY_SEED = r"^[0-9a-fA-F]{32,128}$"
ROUNDS, LEAST_SCORE, LEAST_VALUES = 3, 0.5, 3
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<start, hit, before>>: leftmost matches that do not overlap, by code point, and the end of the text between each and the last."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,hit:string,before:string>>")
    return F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, x: F.struct(
            (done.at + F.length(x.gap) + F.coalesce(F.length(x.hit), F.lit(0))).alias("at"),
            F.when(x.hit.isNull(), done.found).otherwise(F.concat(done.found, F.array(F.struct((done.at + F.length(x.gap)).alias("start"), x.hit.alias("hit"), F.right(x.gap, F.lit(_LABEL_SIZE)).alias("before"))))).alias("found")),
        lambda done: done.found)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def _kinds(text: Column) -> dict[str, Column]:
    """Matches of each kind; a cheap test first spares most texts the search."""
    size = lambda x: F.length(_digits(x.hit))
    found = {
        "email": (F.contains(text, F.lit("@")), EMAIL, None),
        "ip": (text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), IP, lambda x: x.hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), CARD, lambda x: F.when(size(x).between(13, 19), _luhn(_digits(x.hit))).otherwise(False)),
        "phone": (F.contains(text, F.lit("+")), PHONE, lambda x: size(x).between(9, 15)),
    }
    return {kind: F.when(may, F.filter(_matches(text, pattern), right) if right else _matches(text, pattern)) for kind, (may, pattern, right) in found.items()}


def _spans(kind: str, matches: Column) -> Column:
    return F.coalesce(F.transform(matches, lambda x: F.struct(
        F.lit(kind).alias("kind"), x.start.alias("start"), (x.start + F.length(x.hit)).alias("end"), F.lower(F.regexp_substr(x.before, F.lit(rf"{LABEL}\z"))).alias("label"), x.hit.alias("value"))),
        F.array().cast("array<struct<kind:string,start:int,end:int,label:string,value:string>>"))


def sure_labels(labelled: DataFrame) -> DataFrame:
    """(label): the labels to trust, from rows (label, value, seed), repeats included."""
    graph = written(labelled.groupBy("label", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "labels")
    values = graph.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        labels = graph.join(values, "value").groupBy("label").agg(F.avg("score").alias("sure"), F.count("*").alias("n_values")).where(F.col("n_values") >= LEAST_VALUES)
        labels = written(labels, "labels")
        values = graph.join(labels, "label", "left").groupBy("value").agg(F.greatest(F.max("seed"), F.max(F.coalesce("sure", F.lit(0.0)))).alias("score"))
    return labels.where(F.col("sure") >= LEAST_SCORE).select("label")


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans) of every row: arrays of (kind, start, end), by code point, end exclusive.

    ``base`` has the kinds email, ip, card and phone, in this order, each by start; ``spans`` adds the
    values behind sure labels, of kind ``labelled``, which no base span covers. A null or empty text has no spans;
    a null key stays null; repeated rows return each for itself. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = F.concat(*(_spans(k, m) for k, m in _kinds(body).items()))
    labelled = F.transform(F.when(body.rlike("[:=#]"), _matches(body, LABELLED)), lambda x: F.struct(
        F.regexp_substr(x.hit, F.lit(f"^{LABEL}")).alias("label"), x.hit.alias("hit"), (x.start + F.length(x.hit)).alias("end")))
    labelled = F.transform(labelled, lambda x: F.struct(F.lower(x.label).alias("label"), F.substring(x.hit, F.length(x.label) + 1, F.length(x.hit)).alias("value"), x.end.alias("end")))
    rows = written(docs.select(F.col(key).alias("id"), kinds.alias("found"), F.filter(labelled, lambda x: x.value.rlike(_VALUE)).alias("labelled")).withColumn(
        "row", F.monotonically_increasing_id()), "identifiers")
    known = rows.select(F.explode("found").alias("x")).where("x.label is not null").select("x.label", "x.value", F.lit(True).alias("seed"))
    values = rows.select("row", "found", F.explode("labelled").alias("x")).select("row", "found", "x.*", (F.col("x.end") - F.length("x.value")).alias("start"))
    values = values.where(~F.exists("found", lambda s: (s.start < F.col("end")) & (s.end > F.col("start")))).drop("found")
    graph = known.unionByName(values.select("label", "value", F.col("value").rlike(KEY_SEED).alias("seed")))
    more = values.join(sure_labels(graph), "label").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(F.lit("labelled").alias("kind"), "start", "end"))).alias("more"))
    base = F.transform("found", lambda s: F.struct(s.kind, s.start, s.end)).alias("base")
    return rows.select("id", "row", base).join(more, "row", "left").select(F.col("id").alias(key), "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("spans"))


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in its text replaced by its kind in angle brackets.

    Rows and other columns stay as they are; null and empty texts stay too.
    """
    texts = docs.select(F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = find_identifiers(texts, "hash").where("size(spans) > 0").groupBy("hash").agg(F.first("spans").alias("spans"))
    # The source's columns stand in one of their own, apart from those added here.
    joined = docs.select(F.struct("*").alias("source"), F.xxhash64(text).alias("hash")).join(found, "hash", "left")
    body, order = F.col("source")[text], F.array_sort(F.transform("spans", lambda s: F.struct(s.start, s.end, s.kind)))
    masked = F.aggregate(
        order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.when(s.start < done.at, F.struct(F.greatest(done.at, s.end).alias("at"), done.out.alias("out"))).otherwise(F.struct(
            s.end.alias("at"), F.concat(done.out, F.substring(body, done.at + 1, s.start - done.at), F.lit("<"), s.kind, F.lit(">")).alias("out"))),
        lambda done: F.concat(done.out, F.substring(body, done.at + 1, F.length(body))))
    return joined.select(*(F.when(F.col("spans").isNull(), body).otherwise(masked).alias(c) if c == text else F.col("source")[c].alias(c) for c in docs.columns))


def identifiers_in_documents(spark, sf_dir: str) -> DataFrame:
    """Counts and digests of the identifiers in every document."""
    found = find_identifiers(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
