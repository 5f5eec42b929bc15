"""Encoding with a SentencePiece model through a table of distinct words.

Spaces become marks that start a word, and no piece of the model goes on from a
word into the next mark, so words are segmented independently. Each distinct
marked word is segmented once per task and its ids are joined back by position,
which gives the ids that the library gives for the whole text.
"""

from __future__ import annotations

import hashlib
from itertools import chain, islice

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tarmac.llm.shared import map_row_groups

MARK = "▁"

# Distinct words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes, read by Spark from any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class _Places(dict):
    """The place of each distinct word; a new word gets the next one."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class _Lists:
    """Number lists stored end to end, looked up many at a time."""

    def __init__(self, dtype: type) -> None:
        self.values, self.ends = np.empty(0, dtype), np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, lengths: list[int]) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])

    def joined(self, places: np.ndarray) -> np.ndarray:
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        shifts = starts - (np.cumsum(lengths) - lengths)
        return self.values[np.arange(lengths.sum()) + np.repeat(shifts, lengths)]


class WordTableEncoder:
    """Encodes and decodes whole texts with one table of distinct words."""

    def __init__(self, model: bytes, remembered_words: int = REMEMBERED_WORDS) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces) or self.library.normalize(" a  b ") != f"{MARK}{MARK}a{MARK}{MARK}b{MARK}":
            raise ValueError("this model's pieces can span words or its normalisation changes texts, so words can't be encoded one by one")
        self.remembered_words = remembered_words
        numbers = [f"{i}," for i in range(self.library.get_piece_size())]
        self.numbers = _Lists(np.uint8)
        self.numbers.extend(np.frombuffer("".join(numbers).encode(), np.uint8), list(map(len, numbers)))
        self._forget()

    def _forget(self) -> None:
        self.places, self.ids = _Places(), _Lists(np.int32)

    def _learn(self) -> None:
        """Segment the words that have a place but no ids yet, in one call."""
        new = list(islice(self.places, len(self.ids.ends) - 1, None))
        encoded = [ids or [self.library.piece_to_id(MARK)] for ids in self.library.encode(new, num_threads=1)]
        self.ids.extend(np.fromiter(chain.from_iterable(encoded), np.int32), list(map(len, encoded)))

    def _words(self, text: str) -> list[str]:
        """Words without their first mark; joined with spaces they are the text."""
        if "  " not in text and MARK not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ")
        marked = (" " + text).replace(MARK, " ")
        words, start, n = [], 0, len(marked)
        while start < n:
            end = start
            while end < n and marked[end] == " ":
                end += 1
            end = marked.find(" ", end)
            end = n if end < 0 else end
            words.append(marked[start + 1 : end])
            start = end
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.places) > self.remembered_words:
            self._forget()
        words = [np.fromiter(map(self.places.__getitem__, self._words(text)), np.int64) if text else np.empty(0, np.int64) for text in texts]
        self._learn()
        return [self.ids.joined(each) for each in words]

    def listed(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return self.numbers.joined(ids).tobytes()[:-1]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if len(ids) else ""


def document_ids(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Replace the text by `ids` (array of int); a null or empty text has none.

    All rows and other columns are kept; a column named `ids` is replaced.
    """
    others = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c not in (text, "ids")]
    rows = docs.select(text, F.struct(*others).alias("document"))

    def new_function():
        encoder = WordTableEncoder(model)
        return lambda rows: list(zip([document for _, document in rows], encoder.encode([text or "" for text, _ in rows])))

    return map_row_groups(rows, StructType([rows.schema["document"]]).add("ids", ArrayType(IntegerType())), new_function).select("document.*", "ids")


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add `ids` (array of int) and `decoded`, the text that the ids decode to.

    A null or empty text has no ids and decodes to an empty text. All columns
    and rows of `docs` are kept; columns named `ids` or `decoded` are replaced.
    """
    kept = docs.drop("ids", "decoded")
    names = [c for c in kept.columns if c != text]

    def new_function():
        encoder = WordTableEncoder(model)

        def encode(rows: list[tuple]) -> list[tuple]:
            encoded = encoder.encode([row[0] or "" for row in rows])
            return [(*row, ids, encoder.decode(ids)) for row, ids in zip(rows, encoded)]

        return encode

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = ", ".join([f"`{n}` {types[n]}" for n in [text, *names]] + ["ids array<int>", "decoded string"])
    return map_row_groups(kept.select(text, *names), schema, new_function).select(*kept.columns, "ids", "decoded")


def encoding_digests(docs: DataFrame, model: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`doc_id`, `n_tokens` and the digests of the ids and of the decoded text.

    `ids_sha256` is of the decimal ids joined by commas. The digests are taken
    where the ids are made, so that only they leave the task.
    """

    def new_function():
        encoder = WordTableEncoder(model)

        def digest(rows: list[tuple]) -> list[tuple]:
            encoded = encoder.encode([text or "" for text, _ in rows])
            return [
                (i, len(ids), hashlib.sha256(encoder.listed(ids)).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                for (_, i), ids in zip(rows, encoded)
            ]

        return digest

    schema = f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_row_groups(docs.select(text, doc_id), schema, new_function)
