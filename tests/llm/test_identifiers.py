"""Identifier spans against Python's regular expressions. All identifiers here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

from panelspark.llm.identifiers import find_identifiers, identifiers_in_documents, mask_identifiers

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, hit):
    digits = [int(c) for c in hit if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text or "") if right(k, m[0])]


def made():
    rng = random.Random(9)
    parts = ["a@b.c", "x.y+z@mail-1.example.org", "@", "a@b", "1.2.3.4", "1.2.3.4.5.6", "300.1.1.1", "0255.001.1.9", "10.0.0.1", "0.0.0.0", "192.168.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "5500005555555559", "+1 (212) 555-0100", "+49 30", "+1", "é", "𝒳", "_d@e.f", "word", ".", "-", " ", "\n", "7", "12345678901234567890123"]
    return [None, "", *("".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 25))) for _ in range(400))]


def test_base_spans_equal_plain_matches(spark):
    texts = made() + ["1 " * 20000, "a" * 60000 + "@", "9" * 60000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in find_identifiers(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [plain(t) for t in texts]


def test_labels_learned_from_seeds_find_new_forms(spark):
    rows = [(i, f'note {i} token = "{i:040x}" end') for i in range(8)] + [(8, 'with token = "AB12-zz-91" set'), (9, "chapter: part2024x and more"), (9, None)]
    docs = spark.createDataFrame(rows, "row long, text string")
    got = {(r.row, len(r.spans), len(r.base)) for r in find_identifiers(docs, "row").collect()}
    assert got == {(i, 1, 0) for i in range(9)} | {(9, 0, 0)}
    masked = [r.text for r in mask_identifiers(docs).orderBy("row", "text").collect()]
    assert masked[8:] == ['with token = "<labelled>" set', None, "chapter: part2024x and more"]
    assert masked[0] == 'note 0 token = "<labelled>" end'


def test_labels_before_every_kind_find_other_forms(spark):
    seeds = [f"{label}{value}, seen" for label, values in {
        "phone: ": ["+1 415 555 0100", "+1 (415) 555-0101", "+49 30 5550 102"], "mail: ": ["ann@x.org", "bo@x.org", "cy@mail.x.org"],
        "host=": ["192.168.10.11", "10.0.0.1", "10.0.0.2"], "card: ": ["4111 1111 1111 1111", "5500005555555559", "4012-8888-8888-1881"]}.items() for value in values]
    new = {"Phone: 415-555-0100.": "Phone: <labelled>.", "phone: (415) 555 0100 at 9": "phone: <labelled> at 9", "phone: 415.555.0100 2nd floor": "phone: <labelled> 2nd floor",
           "mail: dee@localhost": "mail: <labelled>", "host=db-7.internal": "host=<labelled>", "card: 4111 1111 1111 1112\n": "card: <labelled>\n",
           "phone: none, host=unknown": "phone: none, host=unknown", "room: 415-555-0100": "room: 415-555-0100", "room: " + "1 " * 20000: "room: " + "1 " * 20000}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*seeds, *new])], "doc_id int, text string")
    got = [r.text for r in mask_identifiers(docs).orderBy("doc_id").collect()]
    assert got[len(seeds):] == list(new.values())


def test_masks_keep_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "é write to a@b.c or +1 212 555 0100.", 5), (1, "é write to a@b.c or +1 212 555 0100.", 5), (None, "", None)], "doc_id long, text string, spans int")
    assert sorted(map(str, (tuple(r) for r in mask_identifiers(docs).collect()))) == sorted(map(str, [(1, "é write to <email> or <phone>.", 5)] * 2 + [(None, "", None)]))
    assert mask_identifiers(docs.limit(0)).count() == 0


def test_counts_and_digests_of_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = identifiers_in_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
