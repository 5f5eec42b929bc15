"""Near duplicates by SimHash fingerprints, with a pigeonring candidate search.

The 64 bits of a fingerprint are cut into d + 1 segments that stand in a ring,
where d is the largest distance that links two texts. If two fingerprints
differ in at most d bits, then from some segment on every chain of k segments
differs in at most k * d / (d + 1) bits: none in the first segment, one in the
first two together, two in the first three, and so on. The search keys hold the
first segment whole and the second without one of its parts, which finds every
chain that keeps the first two budgets; the later budgets and then the whole
distance are checked on the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shared import map_rows, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# A bucket of more fingerprints than this is compared in blocks of about this
# size, each pair of blocks in a group of its own.
BLOCK = 1_024

_PARTS = 4


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = b"".join([digest(b" ".join(s), SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and the signed `fingerprint` of every row."""
    return map_rows(
        docs.select(doc_id, F.col(text).cast("binary")), f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, fingerprint long",
        lambda: lambda i, t: (i, fingerprint(t, shingle_words)),
    )


def _segments(max_distance: int) -> list[int]:
    """Bit masks of the ring's segments, from the highest bits to the lowest."""
    cuts = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [((1 << 64 - a) - 1) & ~((1 << 64 - b) - 1) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _key_masks(max_distance: int) -> list[int]:
    """What a search key keeps of a fingerprint: one segment and the next without a part."""
    ring = _segments(max_distance)
    if len(ring) == 1:
        return ring
    masks = []
    for i, segment in enumerate(ring):
        following = ring[(i + 1) % len(ring)]
        low = (following & -following).bit_length() - 1
        size = following.bit_count()
        for part in range(_PARTS):
            left_out = sum(1 << low + b for b in range(size * part // _PARTS, size * (part + 1) // _PARTS))
            masks.append(segment | following & ~left_out)
    return masks


def _links(max_distance: int):
    """Links within each bucket of rows (bucket, fingerprint) that come sorted by bucket.

    Returns for each bucket links that connect what is linked in it, one fewer
    than the fingerprints of each connected part.
    """
    ring = _segments(max_distance)
    chains = [
        [np.uint64(sum(ring[(i + k) % len(ring)] for k in range(length))) for length in range(1, len(ring))]
        for i in range(len(ring))
    ]

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differing = a ^ b
        in_budget = np.zeros(len(differing), bool)
        for chain in chains:
            keeps = np.ones(len(differing), bool)
            for k, mask in enumerate(chain, 1):
                keeps &= np.bitwise_count(differing & mask) <= k * max_distance // len(ring)
            in_budget |= keeps
        if not chains[0]:
            in_budget[:] = True
        found = np.flatnonzero(in_budget)
        return found[np.bitwise_count(differing[found]) <= max_distance]

    def connect(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = prints
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                start = reached.pop()
                near = linked(left, start)
                if len(near):
                    yield np.full(len(near), start), left[near]
                    reached.extend(left[near])
                    left = np.delete(left, near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            buckets = np.concatenate([waiting[0], batch["bucket"].to_numpy()])
            prints = np.concatenate([waiting[1], batch["fingerprint"].to_numpy().view(np.uint64)])
            last = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0
            yield from emit(buckets[:last], prints[:last])
            waiting = (buckets[last:], prints[last:])
        yield from emit(*waiting)

    def emit(buckets: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else np.empty(0, int)
        sizes = np.diff(np.append(starts, len(buckets)))
        pairs = starts[sizes == 2]
        near = pairs[linked(prints[pairs], prints[pairs + 1])]
        found = [(prints[near], prints[near + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.extend(connect(prints[start : start + size]))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        if len(a):
            yield pa.record_batch({"a": a, "b": b})

    return run


def link_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints within `max_distance` bits.

    Not every such pair is returned, but any two of them are connected through
    returned links, each of which keeps the distance.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("key"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(_key_masks(max_distance))])
    keyed = distinct.select("fingerprint", F.explode(masks).alias("m")).select(
        F.xxhash64("m.key", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("search_key"), "fingerprint"
    )
    sizes = keyed.groupBy("search_key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    dealt = (
        keyed.join(sizes, "search_key")
        .select("search_key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select(F.xxhash64("search_key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint")
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(max_distance), "a long, b long")


def near_duplicate_components(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row of `docs`.

    Documents link when their fingerprints differ in at most `max_distance`
    bits; `component_id` is the smallest id that a document reaches over links.
    Texts without words (null ones too) all have fingerprint zero. Repeated
    rows keep their rows. A null id never names a component while another id is
    in reach.
    """
    prints = written(
        fingerprints(docs, text, doc_id, shingle_words).withColumnRenamed(doc_id, "doc_id"), "fingerprints"
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    placed = written(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "placed",
    )
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
