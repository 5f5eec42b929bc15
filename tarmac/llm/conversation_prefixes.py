"""The tree of all conversation beginnings, from adaptive radix trees over turn ids.

A turn's id is a digest of its role and text, always 16 bytes long, and a
conversation's key is the ids of its turns in order. A radix tree over such keys
may branch at any byte, but only places where a turn ends are beginnings that
conversations share, so only these become nodes.

Equal conversations are merged first. The distinct keys are then sorted over all
tasks and each task builds a tree for every `TREE_KEYS` keys that follow each
other. Only nodes on the way to a tree's first or last key can go on in another
tree; they are few and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.radix_tree import RadixTree
from tarmac.llm.shared import written

TURN_BYTES = 16
TREE_KEYS = 50_000

# Conversation ids are listed in ranges of this many, so that no task holds all ids of a frequent conversation.
IDS_TOGETHER = 100_000

WORD = r"[^\x20\x09-\x0D]+"

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_KEYS = "key binary, words array<int>, n_convs long, conv_id long, ends_sha256 string"
_NODES = (
    "open boolean, node binary, parent binary, above array<binary>, depth int, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words int, ends_sha256 string"
)


def conversation_keys(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: `conv_id`, its `key` and the number of `words` of each turn.

    Turns are taken by `turn`, null first, then by role and text; a null role or
    text counts as empty. `ids` may name further conversations, without turns.
    Turns without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * TURN_BYTES)
    order = [F.col("turn").isNotNull(), F.col("turn"), role, text]
    numbered = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("place"),
        digest.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    keys = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "id", "words"))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words")
    )
    if ids is None:
        return keys
    empty = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(keys, "conv_id", "left_anti")
    return keys.unionByName(empty.select("conv_id", F.lit(b"").alias("key"), F.array().cast("array<int>").alias("words")))


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """Each key once, in order over all tasks, with its conversations' number, smallest id and digest of all ids."""
    listed = keys.groupBy("key", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
    )
    # Written, since the ranges of keys are found from a sample first.
    ordered = written(listed, "conversation-keys").repartitionByRange("key").sortWithinPartitions("key", "range")
    schema = pa.schema([("key", pa.binary()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, rows = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if last and row["key"] == last["key"]:
                    last["n_convs"] += row["n_convs"]
                    digest.update(b"," + row["ids"].encode())
                    continue
                if last:
                    rows.append(last | {"ends_sha256": digest.hexdigest()})
                last, digest = row, hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
        if last:
            yield pa.RecordBatch.from_pylist([last | {"ends_sha256": digest.hexdigest()}], schema)

    return ordered.select("key", "words", "n_convs", "conv_id", "ids").mapInArrow(run, _KEYS)


@dataclass(slots=True)
class _Beginning:
    """A node under construction. `first` and `last` are the places of the first and last key below it.

    Of an open node, `n_children`, `n_leaves` and `saved_tokens` count only what closed nodes below it give.
    """

    depth: int
    key: bytes
    first: int
    last: int
    conv_id: int
    n_convs: int
    words: int
    ends_sha256: str
    open: bool = False
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


def _prefix_digests(key: bytes) -> list[bytes]:
    """A digest for every beginning of the key, from the empty one to the whole key."""
    running, found = hashlib.sha256(), [hashlib.sha256().digest()[:TURN_BYTES]]
    for at in range(0, len(key), TURN_BYTES):
        running.update(key[at : at + TURN_BYTES])
        found.append(running.digest()[:TURN_BYTES])
    return found


def tree_nodes(keys: list[dict]) -> Iterator[tuple]:
    """All nodes of sorted distinct keys, in the columns of `_NODES`; those that other trees may share are open."""
    tree = RadixTree()
    for place, row in enumerate(keys):
        tree.insert(row["key"], place)
    digests = {place: _prefix_digests(keys[place]["key"]) for place in (0, len(keys) - 1)}

    def named(node: _Beginning) -> list[bytes]:
        """Digests from the root down to an open node."""
        return digests[0 if node.first == 0 else len(keys) - 1][: node.depth + 1]

    def emitted(node: _Beginning, parent: _Beginning | None) -> tuple:
        above = named(node) if node.open else None
        inside = parent is not None and not parent.open
        return (
            node.open, above[-1] if above else None, named(parent)[-1] if parent and parent.open else None, above, node.depth, node.conv_id,
            parent.conv_id if inside else None, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens, node.words, node.ends_sha256,
        )

    # For every radix node still without its parent: the topmost beginnings below it.
    tops: dict[int, list[_Beginning]] = {}
    for node, end in tree.bottom_up():
        below = [top for _, branch in node.branches.items() for top in tops.pop(id(branch))]
        start = end - len(node.path)
        depths = range(end // TURN_BYTES, start // TURN_BYTES, -1) if node is not tree.root else (0,)
        for depth in depths:
            here = node.value if node.value is not None and depth * TURN_BYTES == end else None
            own = keys[here] if here is not None else None
            first = min([top.first for top in below] + ([here] if own else []))
            last = max([top.last for top in below] + ([here] if own else []))
            row = own or keys[first]
            made = _Beginning(
                depth, row["key"], first, last, min([top.conv_id for top in below] + ([own["conv_id"]] if own else [])),
                sum(top.n_convs for top in below) + (own["n_convs"] if own else 0), row["words"][depth - 1] if depth else 0, own["ends_sha256"] if own else _NO_ENDS,
            )
            made.open = depth == 0 or first == 0 or last == len(keys) - 1
            for top in below:
                made.n_leaves += top.n_leaves
                made.saved_tokens += top.saved_tokens
                made.n_children += not top.open
                yield emitted(top, made)
            if not made.open:
                made.n_leaves = made.n_leaves or 1
                made.saved_tokens += (made.n_convs - 1) * made.words
            below = [made]
        tops[id(node)] = below
    for root in tops[id(tree.root)]:
        yield emitted(root, None)


def _trees(keys: DataFrame) -> DataFrame:
    """The nodes of a tree for every `TREE_KEYS` keys of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _NODES.split(", ")]
        types = [pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.int32(), *[pa.int64()] * 6, pa.int32(), pa.string()]

        def built(rows: list[dict]) -> Iterator[pa.RecordBatch]:
            found = []
            for node in tree_nodes(rows):
                found.append(node)
                if len(found) == 10_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                    found = []
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        rows: list[dict] = []
        for batch in batches:
            rows += batch.to_pylist()
            if len(rows) >= TREE_KEYS:
                yield from built(rows)
                rows = []
        if rows:
            yield from built(rows)

    return keys.mapInArrow(run, _NODES)


def _joined_up(open_nodes: DataFrame) -> DataFrame:
    """Open nodes of all trees, each once, with complete counts."""
    parts = open_nodes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("words").alias("words"),
        # At most one tree holds the node's own key.
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
    children = parts.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("open_children"))
    nodes = written(
        parts.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0))).drop("open_children"), "shared-nodes"
    )
    below = nodes.select(
        F.explode("above").alias("node"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    ).groupBy("node").agg(F.sum("leaf").alias("open_leaves"), F.sum("saved").alias("open_saved"))
    return nodes.join(below, "node").withColumn("n_leaves", F.col("n_leaves") + F.col("open_leaves")).withColumn("saved_tokens", F.col("saved_tokens") + F.col("open_saved"))


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    `turns` has `conv_id`, `turn`, `role` and `text`; see `conversation_keys` for
    nulls, ties and `ids`. Returns

    - `conv_id`: the smallest id of the conversations that begin so, and `n_convs`, their number,
    - `depth`: turns of the beginning, and `parent_conv_id`, the `conv_id` of the node one turn shorter,
    - `n_children` and, in the whole subtree, `n_leaves`,
    - `saved_tokens`: words that need not be processed again if each beginning of the subtree is processed once,
    - `ends_sha256`: digest of the ids of the conversations that end here, rising and joined by commas.

    An empty table has no nodes. Writes intermediate tables when called.
    """
    nodes = written(_trees(_distinct_keys(conversation_keys(turns, ids))), "prefix-nodes")
    shared = written(_joined_up(nodes.where("open")), "shared-nodes")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hanging = nodes.where("NOT open AND parent IS NOT NULL").drop("parent_conv_id").join(parents, "parent")
    return (
        nodes.where("NOT open AND parent IS NULL").select(*names)
        .unionByName(hanging.select(*names)).unionByName(shared.join(parents, "parent", "left").select(*names))
        .withColumn("depth", F.col("depth").cast("long"))
    )
