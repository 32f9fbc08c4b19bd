"""The stages in a row, over made-up tables."""

from __future__ import annotations

import uuid

from tests.llm.rows import documents, words
from tests.llm.test_toxicity import labelled
from corpus_pipeline import STAGES, run


def test_stages(spark, scratch_dir):
    folder = f"{scratch_dir}/tables-{uuid.uuid4().hex}"
    texts, labels = labelled(300)
    item = " ".join(words(30, 77_777))
    clean = " ".join(words(120, 88_888))
    texts |= {1_001: clean, 1_002: clean, 1_003: clean + " end", 1_004: f"{texts[1]} {item}",
              1_005: None, 1_006: ""}
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        path = f"{scratch_dir}/stage-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "token ids":
            assert docs.columns == documents(spark, []).columns
    toxic = {i for i, mark in labels if mark}
    assert len(kept["toxicity"] & toxic) <= 2 and len(kept["toxicity"]) >= len(texts) - len(toxic) - 2
    assert 1_001 in kept["near duplicates"] and 1_002 not in kept["near duplicates"]
    assert kept["near duplicates"] - kept["benchmark decontamination"] == {1_004}
    share = len(kept["source mixture"]) / len(kept["benchmark decontamination"])
    assert 0.8 < share < 1 and kept["token ids"] == kept["source mixture"]
    assert run(spark, folder).count() == len(kept["token ids"])


CLASHING = ["row_key", "score", "toxic", "fingerprint", "component", "item_id", "owner", "_text", "_document_row",
            "_kept_row", "_tokens", "_epochs", "_domain", "n", "kept"]


def write_tables(spark, folder: str, docs, labels: list, items: list) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_of_odd_rows(spark, scratch_dir):
    """NULLs, repeated rows, a very long text and columns named as the stages'
    own change nothing for the other documents."""
    folder = f"{scratch_dir}/tables-{uuid.uuid4().hex}"
    rows = [(i, " ".join(words(60, i)), "en", "s", 1) for i in range(40)]
    odd = [(None, None, None, None, None), (None, None, None, None, None), (50, "", None, "s", 0),
           (51, " ".join(words(150_000, 51)), "en", None, None), rows[0]]
    docs = spark.createDataFrame(rows + odd, documents(spark, []).schema)
    write_tables(spark, folder, docs.selectExpr("*", *[f"'x' AS {name}" for name in CLASHING]),
                 [(1, 0), (2, None), (None, 1)], [(1, None), (None, ""), (None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = f"{scratch_dir}/stage-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(path)
        assert spark.read.parquet(path).columns == docs.columns
        docs = spark.read.parquet(path)
        if name == "near duplicates":                # one of the two copies, one of the empty texts
            assert sorted(r.doc_id for r in docs.collect()) == [*range(40), 50, 51]
    kept = docs.count()
    assert 30 < kept <= 42 and STAGES[-1][1](spark, docs, folder).count() == kept


def test_empty_tables(spark, scratch_dir):
    folder = f"{scratch_dir}/tables-{uuid.uuid4().hex}"
    write_tables(spark, folder, documents(spark, []), [], [])
    assert run(spark, folder).count() == 0
