"""Finds benchmark items inside documents.

Documents are looked at through windows of as many words as an item has. Each
window gets a SimHash fingerprint of its five-word shingles. Fingerprints are
indexed by blocks: with one block more than the search radius has bits, two
fingerprints within the radius agree in at least one whole block. Candidates
within the radius are then judged by the exact similarity of their shingles,
each weighted by how often it occurs.

A window without any shingle of an item has similarity zero to all items, so
fingerprints are only made where an item's shingle lines up with a window.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Shingle sets that are 80 % alike differ in 10 of 64 bits on average; at this
# radius fewer than one such pair in a thousand is missed.
RADIUS = 19

# More item shingles than this are joined with a shuffle instead of a broadcast.
BROADCAST_ROWS = 500_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of `size` words; none for shorter texts."""
    return F.expr(
        f"if(size({words}) < {size}, array(), transform(sequence(1, size({words}) - {size - 1}), i -> xxhash64(slice({words}, i, {size}))))"
    ).cast("array<long>")


def _fingerprint(shingles: str) -> Column:
    """SimHash: a bit is set where over half of the hashes have it."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (print, bit) -> print | "
        f"if(2 * size(filter({shingles}, x -> getbit(x, bit) = 1)) > size({shingles}), shiftleft(1L, bit), 0L))"
    )


def _weighted(shingles: str) -> Column:
    """The shingles as a set in which the n-th repeat of one is an element of its own."""
    return F.expr(f"transform(array_sort({shingles}), (x, i) -> xxhash64(x, i - array_position(array_sort({shingles}), x)))")


def _blocks(radius: int) -> Column:
    """Numbered blocks of the column `fingerprint`, one more than the radius has bits."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    values = [f"struct({i} AS block, shiftrightunsigned(fingerprint, {a}) & {(1 << b - a) - 1}L AS value)" for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return F.explode(F.expr(f"array({', '.join(values)})"))


def _bounded(df: DataFrame) -> DataFrame:
    """Broadcast a table only once it has been counted and found small."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id", item_text: str = "text",
    min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document and item found in it.

    Returns `doc_id`, `item_id`, `similarity` (the best window's), `start_word`
    (where that window starts, from 0) and `n_words`. Null texts and items of
    fewer than `shingle_words` words match nothing. Repeated rows of either
    table give one row.
    """
    item = (
        items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words")).distinct()
        .select("item_id", F.size("words").alias("n_words"), _shingles("words", shingle_words).alias("shingles")).where(F.size("shingles") > 0)
    )
    item = written(item.select("item_id", "n_words", _fingerprint("shingles").alias("fingerprint"), _weighted("shingles").alias("item_set"), "shingles"), "items")
    anchors = item.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row"))
    places = rows.select("row", _words("text").alias("words")).select("row", F.posexplode(_shingles("words", shingle_words)).alias("position", "shingle"))
    windows = written(
        places.join(_bounded(anchors), "shingle").select("row", "n_words", (F.col("position") - F.col("offset")).alias("start_word")).distinct()
        .groupBy("row").agg(F.collect_list(F.struct("start_word", "n_words")).alias("windows")), "windows",
    )
    cut = (
        rows.join(windows, "row").select("doc_id", _words("text").alias("words"), F.explode("windows").alias("w"))
        .select("doc_id", "w.*", F.expr("slice(words, greatest(w.start_word, 0) + 1, w.n_words + least(w.start_word, 0))").alias("words"))
        .select("doc_id", "start_word", "n_words", _shingles("words", shingle_words).alias("shingles"))
        .select("doc_id", "start_word", "n_words", _fingerprint("shingles").alias("fingerprint"), _weighted("shingles").alias("window_set"))
    )
    cut = written(cut.distinct(), "fingerprints")
    candidates = (
        cut.select("doc_id", "start_word", "n_words", "fingerprint", _blocks(radius).alias("b")).select("*", "b.*").drop("b")
        .join(_bounded(item.select("item_id", "n_words", F.col("fingerprint").alias("item_print"), _blocks(radius).alias("b")).select("*", "b.*").drop("b")), ["n_words", "block", "value"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("doc_id", "start_word", "n_words", "fingerprint", "item_id", "item_print").distinct()
    )
    same_window = [F.col(f"c.{k}").eqNullSafe(F.col(f"w.{k}")) for k in ("doc_id", "start_word", "n_words", "fingerprint")]
    same_item = [F.col(f"c.{k}").eqNullSafe(F.col(f"i.{v}")) for k, v in (("item_id", "item_id"), ("n_words", "n_words"), ("item_print", "fingerprint"))]
    shared = F.size(F.array_intersect("window_set", "item_set"))
    return (
        candidates.alias("c").join(cut.alias("w"), same_window).join(item.alias("i"), same_item)
        .select("c.doc_id", "c.item_id", "c.start_word", "c.n_words", (shared / (F.size("window_set") + F.size("item_set") - shared)).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start_word"), "n_words")).alias("best"))
        .select(F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id), "best.similarity", (-F.col("best.col2")).alias("start_word"), "best.n_words")
    )
