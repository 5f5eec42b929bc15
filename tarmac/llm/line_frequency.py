"""Quality rules on a document's own words and on lines that many documents share.

Boilerplate such as menus, notices and cookie banners repeats over the pages
of a host. Lines are normalised and hashed, the distinct documents of a host
that hold a line are counted, and lines above a limit are taken out. A document
of which too little is left is rejected.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import map_rows, written

MAX_DOCUMENTS_PER_LINE = 20
MIN_SHARE_LEFT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = b"#*$%&|<>"
_NOT_IN_LINE_KEY = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x7F))
_DIGITS = bytes.maketrans(b"123456789", b"0" * 9)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(n, bool)
    for offset in range(3):
        covered[starts + offset] = True
    return int(covered.sum())


def line_key(line: bytes) -> int:
    """Hash of a line in lower case, without ASCII punctuation, digits as zeros, single spaces."""
    plain = b" ".join(line.lower().translate(_DIGITS, _NOT_IN_LINE_KEY).split())
    return xxhash.xxh64_intdigest(plain or b" ".join(line.split())) - (1 << 63)


def _measure(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    n_duplicates, lines, seen = 0, Counter(), set()
    for line in text.split(b"\n"):
        if n := len(line.split()):
            n_duplicates += line in seen
            seen.add(line)
            lines[line_key(line)] += n
    letters = b"".join(words)
    return (
        len(words), len(letters.decode()), len(text) - len(text.translate(None, SYMBOLS)), n_duplicates, repeated_words(words),
        xxhash.xxh64_intdigest(text) - (1 << 63), [{"key": k, "words": n} for k, n in lines.items()],
    )


def apply_rules(
    docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id",
    max_documents_per_line: int = MAX_DOCUMENTS_PER_LINE, min_share_left: float = MIN_SHARE_LEFT,
    min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """One row per document with its counts, `words_left`, `base_failed` and `kept`.

    A document fails the base rules with fewer than `min_words` words or with
    over `max_repeated_percent` of them in repeated 3-word windows. It is
    depleted if less than `min_share_left` of its words are left without lines
    that more than `max_documents_per_line` documents of its host hold. Exact
    copies of a text count as one document there: they are left to
    deduplication, and one popular text must not be lost with its copies.

    A null text has no words; a null host is a host of its own. Repeated rows
    and null ids each keep their row.
    """
    measured = map_rows(
        docs.select(doc_id, host, F.col(text).cast("binary"))
        .select(F.struct(F.col(doc_id).alias("doc_id"), F.col(host).alias("host")).alias("of"), text),
        f"of struct<doc_id: {dict(docs.dtypes)[doc_id]}, host: {dict(docs.dtypes)[host]}>, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, content long, lines array<struct<key: long, words: long>>",
        lambda: lambda of, text: (of, *_measure(text)),
    )
    measured = written(measured.select("of.*", *measured.columns[1:]).withColumn("row", F.monotonically_increasing_id()), "line-keys")
    lines = measured.select("row", "host", "content", F.explode("lines").alias("line")).select("row", "host", "content", "line.*")
    frequent = (
        lines.groupBy("host", "key", "content").agg(F.lit(1).alias("one"))
        .groupBy("host", "key").agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents_per_line)
        .select(F.col("host").alias("at_host"), F.col("key").alias("at_key"))
    )
    removed = (
        lines.join(frequent, F.col("host").eqNullSafe(F.col("at_host")) & (F.col("key") == F.col("at_key")))
        .groupBy("row").agg(F.sum("words").alias("removed"))
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        F.col("doc_id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= min_share_left * F.col("n_words"))).alias("kept"), left.alias("words_left"),
    )
