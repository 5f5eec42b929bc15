"""Ready-to-run text jobs over a folder of Parquet tables.

Each takes a `SparkSession` and the folder that holds `documents`, `pages`,
`benchmark`, `labels`, `conversations` and `embeddings`, works on the whole table and returns
its result as a DataFrame. Jobs that need a tokenizer take the folder with the
vocabulary files, by default from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination, language_id, line_frequency, near_duplicates, piece_encoding, quality_classifier, repeated_passages, sequence_packing, token_counts,
    warc_archives, whitening,
)
from tarmac.llm.shared import written
from tarmac.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_PIECES = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def vocabulary_path(folder: str | None, name: str) -> str:
    """A vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score and verdict for every document, learned from `labels`.

    Good documents are those labelled as of good quality and not toxic.
    """
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"))
    return quality_classifier.score(docs, model).select("doc_id", "quality_score", "accepted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    `held_out` marks the quarter that the profiles have not seen.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    )
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document and whether the quality rules keep it."""
    return line_frequency.apply_rules(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return repeated_passages.removal_report(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    archives = warc_archives.write_archives(read_table(spark, folder, "pages"))
    return warc_archives.archived_pages(warc_archives.read_archives(archives))


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    model = piece_encoding.read_model(spark, vocabulary_path(tokenizers, PIECE_MODEL))
    return piece_encoding.encoding_digests(read_table(spark, folder, "documents"), model)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_components(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many greedy word pieces every document has."""
    vocabulary = token_counts.read_vocabulary(spark, vocabulary_path(tokenizers, WORD_PIECES))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens and an end token, packed into sequences of at most 4096 tokens."""
    tokenizer = sequence_packing.read_tokenizer(spark, vocabulary_path(tokenizers, WORD_TOKENIZER))
    pieces = sequence_packing.token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return sequence_packing.pack_pieces(pieces)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all usable embeddings on their 32 main components, scaled to unit variance.

    Entries are taken in steps of 1/64 and moved up by a million, so that sums are exact whole numbers.
    """
    usable = whitening.usable_vectors(read_table(spark, folder, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    vectors = written(usable.select("vec_id", steps.alias("vector")), "vectors")
    return whitening.component_rows(vectors, whitening.fit(vectors))
