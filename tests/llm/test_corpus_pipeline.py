"""The corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    text = lambda tag: " ".join(f"{tag}{i}" for i in range(120))
    item = " ".join(f"item{i}" for i in range(30))
    rows = [
        (1, text("a"), "en"), (2, text("a").replace("a60 ", "other "), "en"), (3, "too short", None), (4, text("b") + " " + item, "en"),
        (5, text("c") + " mail x@example.com now", None), (None, text("d"), "en"), (6, None, "en"), (7, "", "en"), (8, "same words again " * 50, "en"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 5, None}
    assert got[1].text == text("a") and got[5].text == text("c") + " mail <email> now"
    assert all(len(r.ids) > 100 for r in got.values())


def test_columns_with_the_names_of_inner_ones_stay(spark, tmp_path):
    schema = "doc_id long, text string, _text string, _spans int, ids int, hash long, source string, item string"
    rows = [(i, f"mail x{i}@example.com " + " ".join(f"t{i}w{n}" for n in range(90)), "kept", 5, 6, 7, "s", "i") for i in range(4)]
    item = "some words that no document holds at all"
    for name, docs in (("full", rows), ("empty", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        got = corpus_pipeline.run(spark, folder)
        assert sorted(got.columns) == sorted(["doc_id", "text", "_text", "_spans", "ids", "hash", "source", "item", "_ids"])
        assert sorted(tuple(r) for r in got.select("doc_id", "_text", "_spans", "ids", "hash", "source", "item").collect()) == [(r[0], *r[2:]) for r in docs]
