"""Counts of greedy longest-match word pieces, in one pass over a word.

A trie holds the vocabulary. Each of its nodes has a failure link and the
number of pieces that are complete once the link is taken: those that greedy
matching cuts off the node's text before it goes on with the rest. A word's
count then takes one step per byte, with no backing up and no piece built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows

WORD_MARK = b" "

# Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class Automaton:
    """Node 0 is the root. `steps` maps node * 256 + byte to a node.

    `fail` has -1 where no piece fits; `popped` counts the pieces that taking
    the failure link completes.
    """

    steps: dict[int, int]
    fail: list[int]
    popped: list[int]

    def count(self, word: bytes) -> int:
        """Pieces of a word; a word that the vocabulary can't spell is one unknown piece."""
        steps, fail, popped = self.steps, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (following := steps.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return 1
                total += popped[node]
                node = fail[node]
            node = following
        while node:
            if fail[node] < 0:
                return 1
            total += popped[node]
            node = fail[node]
        return total


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """The automaton of a set of pieces; empty pieces are ignored."""
    steps: dict[int, int] = {}
    is_piece = [False]
    parent: list[tuple[int, int]] = [(-1, 0)]
    for piece in vocabulary:
        node = 0
        for byte in piece:
            key = node << 8 | byte
            if key not in steps:
                steps[key] = len(parent)
                parent.append((node, byte))
                is_piece.append(False)
            node = steps[key]
        is_piece[node] = bool(piece)
    depth = [0] * len(parent)
    for node in range(1, len(parent)):
        depth[node] = depth[parent[node][0]] + 1
    fail, popped = [-1] * len(parent), [0] * len(parent)
    for node in sorted(range(1, len(parent)), key=depth.__getitem__):
        if is_piece[node]:
            fail[node], popped[node] = 0, 1
            continue
        above, byte = parent[node]
        total, at = popped[above], fail[above]
        while at >= 0 and (at << 8 | byte) not in steps:
            total += popped[at]
            at = fail[at]
        if at >= 0:
            fail[node], popped[node] = steps[at << 8 | byte], total
    return Automaton(steps, fail, popped)


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its rank on each line."""
    return [base64.b64decode(r[0]) for r in spark.read.text(path).select(F.split("value", " ")[0]).where("value <> ''").collect()]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text", doc_id: str = "doc_id", word_mark: bytes = WORD_MARK) -> DataFrame:
    """`doc_id`, `n_words` and `n_tokens` for every row of `docs`.

    Words are cut at ASCII white space and matched behind `word_mark`, which
    starts the vocabulary's word-initial pieces. A null text has no words;
    repeated rows and null ids keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def new_function():
        count = shared.value.count
        known: dict[bytes, int] = {}

        def tokens(i, text: bytes | None) -> tuple:
            words = (text or b"").split()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                known[word] = count(word_mark + word)
            return i, len(words), sum(map(known.__getitem__, words))

        return tokens

    schema = f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, n_words long, n_tokens long"
    return map_rows(docs.select(doc_id, F.col(text).cast("binary")), schema, new_function)
