"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost, the sum
of its pieces' squared lengths. Pieces are placed from the longest to the
shortest, each into the open sequence that it suits best among those with room
in every capacity; a new one is opened only if there is none.

Each task packs its own rows, chunk by chunk, so no row moves. Only the pieces
of sequences with much room left are gathered and packed again, until that no
longer saves sequences.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.shared import written

# Pieces packed at a time.
CHUNK_PIECES = 10_000

# Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000

# A sequence is packed again if more than this share of its tokens is free.
MUCH_ROOM = 0.02

# Letters that keep their token boundaries whatever their case, then signs that never join them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


@dataclass(frozen=True)
class Capacities:
    """What one sequence may hold at most; by default documents and attention are bounded by the tokens alone."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


class WordIds(dict):
    """Token ids of each word as little-endian unsigned 32-bit numbers, found when first asked for.

    Tokens of the given tokenizer never span a space, so words can be looked up one by one.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.plain = tokenizer, tokenizer.model, {}

    def _encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if found := _PLAIN_WORD.fullmatch(word):
            letters, signs = found[1].lower(), found[2]
            if letters not in self.plain:
                self.plain[letters] = self._encoded(letters)
            ids = self.plain[letters] + (self[signs] if signs else b"")
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.plain.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _word_ids(definition: bytes) -> WordIds:
    """One table per Python worker, kept from task to task."""
    words = WordIds(Tokenizer.from_str(definition.decode()))
    if words.encode("Two, words") != words._encoded("Two, words"):
        raise ValueError("this tokenizer does not encode words one by one")
    return words


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The tokenizer's definition, read by Spark from any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int = 1, most_tokens: int = 4096, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's token ids with `end_id` behind them, cut into pieces of `most_tokens`.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids_crc32`, the
    checksum of the piece's ids as little-endian 32-bit numbers. A null or empty
    text is a single end id. Repeated rows and null ids are kept as they are.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * most_tokens
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(0)):
                ids = words.encode(value.as_py() or "") + end
                for start in range(0, len(ids), step):
                    cut = ids[start : start + step]
                    rows.append(row)
                    pieces.append((start // step, start // 4, len(cut) // 4, zlib.crc32(cut)))
            numbers = np.array(pieces, np.int64).reshape(-1, 4)
            yield pa.record_batch(
                [batch.column(1).take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)), *map(pa.array, numbers[:, 1:].T)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(text, doc_id).mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, limits: np.ndarray, choice: str = "norm") -> np.ndarray:
    """The sequence of each piece, numbered from 0.

    Among the open sequences with room in all capacities, `choice` "norm" takes
    the one that the piece leaves with the smallest norm of free shares, and
    "dot" the one whose free shares point most in the piece's own direction.
    A piece over a capacity gets a sequence of its own.
    """
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / limits
    order = np.argsort(-lengths, kind="stable")
    smallest = needs[order[-1]] if len(order) else None
    free, numbers = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)
    result, opened, n_open = np.empty(len(lengths), np.int64), 0, 0
    for at in order:
        need = needs[at][:, None] - 1e-12
        left = free[:, :n_open] - need
        fits = np.flatnonzero(left.min(axis=0) >= 0) if n_open else ()
        if len(fits):
            score = (left[:, fits] ** 2).sum(axis=0) if choice == "norm" else -(free[:, fits] * need).sum(axis=0)
            place = fits[score.argmin()]
        else:
            place, n_open = n_open, n_open + 1
            free[:, place], numbers[place], opened = 1.0, opened, opened + 1
        result[at] = numbers[place]
        free[:, place] -= needs[at]
        if (free[:, place] < smallest - 1e-12).any():
            n_open -= 1
            free[:, place], numbers[place] = free[:, n_open], numbers[n_open]
    return result


def _packed(pieces: DataFrame, capacities: Capacities, attempt: int, choice: str) -> DataFrame:
    """Pack the rows of each task by themselves; adds `sequence_id`, `offset` and `room`, the sequence's free tokens."""
    limits = capacities.limits()

    def pack(table: pa.Table, first: int) -> tuple[pa.Table, int]:
        lengths = table["length"].to_numpy()
        sequence = best_fit(lengths, limits, choice)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        used = np.bincount(sequence, lengths).astype(np.int64)
        offsets = np.empty(len(lengths), np.int64)
        offsets[order] = ends - lengths[order] - (np.cumsum(used) - used)[sequence[order]]
        for name, values in (("sequence_id", sequence + first), ("offset", offsets), ("room", capacities.tokens - used[sequence])):
            table = table.append_column(name, pa.array(values))
        return table, first + len(used)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers are unique: 8 bits for the attempt, 23 for the task, 32 for the sequence.
        next_id = (attempt << 55) | (TaskContext.get().partitionId() << 32)
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += len(batch)
            if size >= CHUNK_PIECES:
                table, next_id = pack(pa.Table.from_batches(chunk), next_id)
                yield from table.to_batches()
                chunk, size = [], 0
        if size:
            yield from pack(pa.Table.from_batches(chunk), next_id)[0].to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(run, f"{schema}, sequence_id long, offset long, room long")


def pack_pieces(pieces: DataFrame, capacities: Capacities = Capacities(), choice: str = "norm") -> DataFrame:
    """Put every piece into a sequence: adds `sequence_id` and its `offset` there.

    `pieces` needs a `length` of 1 token or more and none of the three names
    `sequence_id`, `offset` and `room`. Pieces of a sequence lie behind each
    other without gaps. Writes the packed pieces when called.
    """
    done, names = [], [*pieces.columns, "sequence_id", "offset"]
    packed = written(_packed(pieces, capacities, 0, choice), "packed")
    sequences = None
    for attempt in range(1, 256):
        roomy = packed.where(F.col("room") > MUCH_ROOM * capacities.tokens)
        found = roomy.agg(F.count(F.lit(1)), F.count_if(F.col("offset") == 0)).first()
        if found[1] < 2 or (sequences is not None and found[1] > 0.9 * sequences):
            break
        done.append(packed.where(F.col("room") <= MUCH_ROOM * capacities.tokens))
        sequences = found[1]
        again = roomy.select(*pieces.columns).repartition(-(-found[0] // CHUNK_PIECES))
        packed = written(_packed(again, capacities, attempt, choice), "packed")
    return functools.reduce(DataFrame.unionByName, done, packed).select(*names)
