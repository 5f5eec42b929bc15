"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; `folder` holds
the tables of labels and benchmark items. All but the last return the columns
of `documents`. `run` writes each stage's result as a table before the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, near_duplicates, piece_encoding, quality_classifier, repeated_passages
from tarmac.llm.jobs import PIECE_MODEL, vocabulary_path
from tarmac.llm.shared import written
from tarmac.sources.tables import read_table


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of `docs`, whatever signs their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Documents without an id, source or language are judged like others, a null
    text like an empty one. Without labels of both kinds all documents stay.
    """
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"))
    return quality_classifier.score(docs, model).where("accepted").select(_columns(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates, and one of repeated rows.

    Documents without an id can't be told apart by it and all stay.
    """
    groups = near_duplicates.near_duplicate_components(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    first = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").select(_columns(docs)).dropDuplicates(["doc_id", "text"])
    return first.unionByName(docs.where("doc_id IS NULL"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that occur elsewhere; a text that is all such passages goes.

    Texts without any are unchanged, but a null text becomes an empty one.
    """
    cut = repeated_passages.remove_repeated(docs)
    text = F.when(F.col("n_removed") == 0, F.decode("kept", "UTF-8")).otherwise(F.decode(repeated_passages.whole_characters("kept"), "UTF-8"))
    left = cut.where("n_removed = 0 OR n_removed < n_bytes").select("document.*", text.alias("text"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(_columns(docs))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; one without an id is told apart by its text."""
    own = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)), F.lit("no text"))
    keyed = docs.withColumn("_document", own)
    leaks = decontamination.find_items(keyed, read_table(spark, folder, "benchmark"), doc_id="_document")
    return keyed.join(leaks.select("_document").distinct(), "_document", "left_anti").select(_columns(docs))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, ready for training; an empty text has none."""
    model = piece_encoding.read_model(spark, vocabulary_path(None, PIECE_MODEL))
    return piece_encoding.document_ids(docs.select("doc_id", "source", "lang", "text"), model).select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
