"""All stages over one small corpus, each checked on its own. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

STOCK = random.Random(7)
WORDS = ["".join(STOCK.choice("bcdfglmnprst") + STOCK.choice("aeiou") for _ in range(STOCK.randint(1, 4))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `an extra` string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Ordinary documents, and of each kind that a stage looks for one with an id and one without."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, passage = prose("item", 30), prose("passage", 60)
    insult = lambda seed: prose(seed) + " grumblewit snarkfoot drivelhead"
    texts = {i: prose(i) for i in range(300)} | {i: insult(i) for i in range(300, 400)}
    texts |= {500: texts[7], 501: texts[7].upper(), 510: f"{prose(510)} {item} {prose(511)}", 520: f"{prose(520)} {passage}", 521: f"{prose(521)} {passage}", 530: None, 531: ""}
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), "x") for i, text in texts.items()]
    rows += [(None, t, None, None, None, None) for t in (prose("no id"), prose("no id"), insult("no id"), f"{prose(600)} {item} {prose(601)}", None)]
    rows.append(rows[3])
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in range(400) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, item, passage


def test_every_stage_removes_what_it_looks_for_and_keeps_the_rest(spark, corpus):
    folder, texts, _, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        after[name] = docs.collect()
        if name != "piece encoding":
            assert docs.columns == [f.name for f in spark.read.parquet(f"{folder}/documents.parquet").schema]
    ids = {name: [r["doc_id"] for r in rows] for name, rows in after.items()}
    found = lambda name, words: [r for r in after[name] if words in (r["text"] or "")]

    ordinary = set(range(300)) - {3, 7}
    assert not found("quality classifier", "grumblewit") and ordinary <= set(ids["quality classifier"])
    near = ids["near duplicates"]
    assert {7, 500, 501} & set(near) == {7} and near.count(3) == 1
    assert len(found("near duplicates", prose("no id"))) == 2
    assert not found("repeated passages", passage)
    assert {r["text"] for r in after["repeated passages"] if r["doc_id"] == 9} == {texts[9]}
    assert ordinary <= set(ids["piece encoding"])
    assert all(r["n_tokens"] == len(r["ids"]) for r in after["piece encoding"])


def test_contaminated_documents_go_with_or_without_an_id(spark, corpus):
    folder, _, item, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.without_benchmark_items(spark, docs, folder)
    assert left.where(F.contains("text", F.lit(item))).count() == 0
    assert docs.count() - left.count() == 2


def test_an_empty_corpus_stays_empty(spark, corpus):
    folder, *_ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
