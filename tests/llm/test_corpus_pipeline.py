"""The corpus stages one after the other, on documents with odd rows and extra columns. People are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from gavel.llm.storage import saved


def _run(spark, docs, folder):
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = saved(stage(spark, docs, folder), "stage")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert set(before) <= set(docs.columns)
    return docs, kept


def test_each_stage_decides(spark, documents, scratch_dir):
    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    def own(k, n=40):
        return " ".join(f"d{k}w{i}" for i in range(n))

    docs = documents((1, own(1)), (2, own(1)), (3, own(3) + " " + passage), (4, own(4) + " ask ann@mail.example.org"), (5, "short"),
                     (6, None), (7, ""), (None, own(8)), (9, own(9), None))
    docs = docs.select("*", *[F.lit(-1).alias(c) for c in ("size", "_id", "_key", "kept", "boilerplate", "n_words", "vertex", "host")])
    mixed, kept = _run(spark, docs, scratch_dir)
    assert kept["quality rules"] == {1, 2, 3, 4, None, 9}
    assert kept["near duplicates"] == {1, 3, 4, None, 9}
    assert kept["benchmark passages"] == kept["personal data"] == {1, 4, None, 9}
    rows = {r["doc_id"]: r for r in mixed.collect()}
    assert rows.keys() <= {1, 4, None, 9} and all(r["size"] >= 40 and 0 < r["taken"] <= 2 * r["size"] for r in rows.values())
    assert 4 not in rows or rows[4]["text"].endswith("ask [email]") and rows[4]["n_chars"] == len(rows[4]["text"])


def test_no_documents(spark, documents, scratch_dir):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    mixed, _ = _run(spark, documents(), scratch_dir)
    assert mixed.count() == 0


def test_documents_with_the_same_id_are_judged_each_for_itself(spark, documents, scratch_dir):
    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = {k: " ".join(f"d{k}w{i}" for i in range(40)) for k in range(5)}
    docs = documents((None, clean[0]), (None, clean[1] + " " + passage), (None, "short"), (7, clean[2]), (7, clean[3] + " " + passage),
                     (8, clean[4]), (8, clean[4]), (8, clean[4]))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, scratch_dir), "stage")
    assert sorted(r["text"] for r in docs.collect()) == [clean[0], clean[2], clean[4]]


def test_keys_have_the_type_of_stored_keys(documents):
    # Keys of different types are cast to be joined, which shuffles the texts once more.
    keyed = corpus_pipeline._keyed(documents((1, "text")))
    assert saved(keyed, "keyed").schema[corpus_pipeline.KEY].dataType == keyed.schema[corpus_pipeline.KEY].dataType
