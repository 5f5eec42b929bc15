"""Removal of long passages that occur more than once in a corpus.

Every byte is removed that lies in a string of `length` bytes which also starts
somewhere else, in another document or in the same one.

Texts are parsed into phrases at triggers of a rolling hash, as in prefix-free
parsing. The trigger of a start position is where the hash is smallest within
the `length` bytes from there, so equal strings have their trigger at the same
place, and every string has one. A phrase is a run of start positions at a
similar distance from one trigger, with all bytes that their strings cover. The
bytes that these strings have in common are the phrase's core.

In corpus order, suffixes that share their first `length` bytes stand next to
each other. Only these ties matter here, so phrases and their suffixes are
ranked by hashes of what they hold down to that depth, and equal ranks counted:

1. Phrases whose core occurs once hold no repeated string and leave here.
2. The dictionary lists the other phrases once each, with how often the parse
   uses them. One used twice repeats at all its start positions.
3. Where different phrases share a core, the suffixes of the dictionary's
   phrases are ranked too, counted as often as the parse uses the phrase. This
   finds the edges of repeated passages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.shared import map_rows, written

LENGTH = 200
TRIGGER_BYTES = 32

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Hasher:
    """Hashes of any byte ranges of a text, after one pass over it."""

    def __init__(self) -> None:
        self.codes = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            self.powers, self.inverses = (_powers(base, 2 * len(data) + 1) for base in (_BASE, pow(_BASE, -1, 2**64)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def fixed(self, prefixes: np.ndarray, length: int, starts: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Hashes of the strings of `length` bytes at the given starts."""
        if isinstance(starts, slice):
            sums = prefixes[length:] - prefixes[:-length]
            hashes = sums * self.inverses[: len(sums)]
        else:
            hashes = (prefixes[starts + length] - prefixes[starts]) * self.inverses[starts]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        return hashes ^ (hashes >> np.uint64(29))


def _phrases(text: bytes, hasher: _Hasher, length: int, trigger_bytes: int) -> tuple[np.ndarray, ...]:
    """First and last start position of each phrase, and the hash of its core."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    prefixes = hasher.prefixes(data)
    hashes = hasher.fixed(prefixes, trigger_bytes)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    window, span = length - trigger_bytes + 1, 1
    while 2 * span <= window:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if window > span:
        smallest = np.minimum(smallest[: -(window - span)], smallest[window - span :])
    trigger = (smallest & low).astype(np.int64)
    half = -(-window // 2)
    is_far = trigger - np.arange(len(trigger)) >= half
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (is_far[1:] != is_far[:-1])]))
    last = np.append(first[1:], len(trigger)) - 1
    nearest = np.where(is_far[first], half, 0)
    farthest = np.where(is_far[first], window, half) - 1
    begin, end = trigger[first] - nearest, trigger[first] - farthest + length
    return first, last, (prefixes[end] - prefixes[begin]) * hasher.inverses[begin]


def _parse(length: int, trigger_bytes: int) -> Callable:
    """Gives a text's distinct phrases with their number of uses.

    Phrases used twice in the text are listed once; where they repeat is given
    as `repeats`, so that periodic text takes few rows.
    """
    hasher = _Hasher()

    def parse(text: bytes, row: int) -> tuple:
        first, last, core = _phrases(text, hasher, length, trigger_bytes)
        whole = [xxhash.xxh3_64_intdigest(text[a : b + length]) - (1 << 63) for a, b in zip(first.tolist(), last.tolist())]
        uses = Counter(whole)
        repeats = merged([(a, b + length) for a, b, w in zip(first.tolist(), last.tolist(), whole) if uses[w] > 1]) if len(uses) < len(whole) else []
        listed = {w: i for i, w in enumerate(whole)}
        at = np.fromiter(listed.values(), np.int64, len(listed))
        phrases = {"first": first[at], "last": last[at], "core": core[at].view(np.int64), "whole": list(listed), "uses": [uses[w] for w in listed]}
        return row, [{"start": a, "end": b} for a, b in repeats], *(list(map(int, column)) for column in phrases.values())

    return parse


def _suffixes(length: int) -> Callable:
    hasher = _Hasher()

    def rank(text: bytes, row: int, phrases: list[dict]) -> tuple:
        prefixes = hasher.prefixes(np.frombuffer(text, np.uint8))
        starts = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in phrases])
        uses = np.repeat([p["uses"] for p in phrases], [p["last"] + 1 - p["first"] for p in phrases])
        return row, starts.tolist(), hasher.fixed(prefixes, length, starts).view(np.int64).tolist(), uses.tolist()

    return rank


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted disjoint spans that cover the same positions; touching ones join."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(text: bytes | None, rest: tuple, spans: list[dict] | None) -> tuple:
    text = text or b""
    removed = merged([(s["start"], s["end"]) for s in spans or ()])
    edges = [0, *(edge for span in removed for edge in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return rest, kept, len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in removed]


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH, trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Every row of `docs` as `document` with its `kept` bytes, `n_bytes`, `n_removed` and `spans`.

    `document` holds all columns of `docs` but the text; `kept` is binary, as a
    cut can fall inside a character. A null text is empty. Repeated rows are
    copies of each other like any other texts; null ids do no harm.
    """
    rest = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != text]
    rows = docs.select(
        F.col(text).cast("binary").alias("text"), F.struct(*rest).alias("document"), F.xxhash64(*rest, text).alias("row")
    )
    parsed = map_rows(
        rows.where(F.octet_length("text") >= length).select("text", "row"),
        "row long, repeats array<struct<start: int, end: int>>, first array<int>, last array<int>, core array<long>, whole array<long>, uses array<int>",
        lambda: _parse(length, trigger_bytes),
    )
    phrases = parsed.select("row", F.explode(F.arrays_zip("first", "last", "core", "whole", "uses")).alias("p")).select("row", "p.*")
    shared_cores = phrases.groupBy("core").agg(F.sum("uses").alias("n")).where("n > 1").select("core")
    suspects = written(phrases.join(shared_cores, "core"), "phrases")

    dictionary = suspects.groupBy("core", "whole").agg(F.sum("uses").alias("uses"), F.min(F.struct("row", "first", "last")).alias("at"))
    repeated = dictionary.where("uses > 1").select("core", "whole")
    copied = suspects.join(repeated, ["core", "whole"]).select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    several = dictionary.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    edges = dictionary.join(several, "core").groupBy("at.row").agg(F.collect_list(F.struct("at.first", "at.last", "uses")).alias("phrases"))
    ranked = map_rows(
        rows.select("text", "row").join(edges, "row").select("text", "row", "phrases"),
        "row long, start array<int>, suffix array<long>, uses array<long>", lambda: _suffixes(length),
    )
    suffixes = written(ranked.select("row", F.explode(F.arrays_zip("start", "suffix", "uses")).alias("s")).select("row", "s.*"), "suffixes")
    ties = suffixes.groupBy("suffix").agg(F.sum("uses").alias("n")).where("n > 1").select("suffix")
    shared = suffixes.where("uses = 1").join(ties, "suffix").select("row", "start", (F.col("start") + length).alias("end"))

    within = parsed.select("row", F.explode("repeats").alias("r")).select("row", "r.*")
    spans = copied.unionByName(shared).unionByName(within).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = StructType.fromDDL("kept binary, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>")
    return map_rows(rows.join(spans, "row", "left").select("text", "document", "spans"), StructType([rows.schema["document"], *cut]), lambda: _cut)


def whole_characters(kept: str) -> Column:
    """The binary column `kept` without the halves of characters that cuts left behind."""
    return F.encode(F.regexp_replace(F.call_function("make_valid_utf8", F.col(kept).cast("string")), "\ufffd", ""), "UTF-8")


def removal_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` and the digest of what is kept."""
    cut = remove_repeated(docs.select(doc_id, text), text)
    return cut.select(
        F.col(f"document.{doc_id}"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
