"""Packing, whitening and the tree of conversation beginnings against brute force. All rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import conversation_prefixes, jobs, sequence_packing, whitening
from tarmac.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn long, role string, text string, node string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return jobs.vocabulary_path(None, jobs.WORD_TOKENIZER)


def check_sequences(pieces, tokens):
    """Pieces of a sequence follow each other without gaps; returns the number of sequences."""
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= tokens
    return len(sequences)


def test_packed_pieces_hold_all_tokens_in_few_sequences(spark, tokenizer_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Red", "it's", "brücke,", "x9!?", "..."]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " \n", "a\r\nb\tc", "<|endoftext|>x", "ΣΑΣ İd é", "word " * 5_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i != 7 else None, t, "x") for i, t in enumerate(texts)], "id long, text string, room string")
    with open(tokenizer_path, "rb") as f:
        pieces = sequence_packing.token_pieces(docs.repartition(5), f.read(), most_tokens=256, doc_id="id")
    packed = sequence_packing.pack_pieces(pieces, sequence_packing.Capacities(256)).collect()
    library = Tokenizer.from_file(tokenizer_path)
    expected = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i if i != 7 else None, k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())) for k in range(0, len(ids), 256)]
    key = lambda row: [-1 if v is None else v for v in row]
    assert sorted((tuple(p)[:5] for p in packed), key=key) == sorted(expected, key=key)
    total = sum(row[3] for row in expected)
    assert -(-total // 256) <= check_sequences(packed, 256) <= 1.02 * total / 256 + 1
    assert sequence_packing.pack_pieces(pieces.where("false")).collect() == []


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_every_capacity_holds(choice):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 2_000)
    capacities = sequence_packing.Capacities(tokens=200, documents=5, attention=9_000)
    sequence = sequence_packing.best_fit(lengths, capacities.limits(), choice)
    assert np.bincount(sequence, lengths).max() <= 200
    assert np.bincount(sequence).max() <= 5
    # A piece of over 94 tokens exceeds the attention capacity even alone; all others keep it.
    costs, counts = np.bincount(sequence, lengths**2), np.bincount(sequence)
    assert ((costs <= 9_000) | (counts == 1)).all()
    bound = max(lengths.sum() / 200, len(lengths) / 5, (lengths**2).sum() / 9_000)
    assert sequence.max() + 1 <= 1.25 * bound


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 1_000_000
    x[:130] = x[0]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, vector array<long>, `a b` string").repartition(7)
    model = whitening.fit(rows, components=4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    got = whitening.whiten(rows, model).orderBy("vec_id").collect()
    found, expected = np.array([r["whitened"] for r in got]), centred @ vectors / np.sqrt(values)
    assert abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-6
    assert got[0]["a b"] == "x" and model.identity_error < 1e-9
    report = whitening.component_rows(rows, model).where("vec_id = 5").collect()
    sums = [int(s) for s in x.sum(axis=0)]
    assert {r["deviation"] for r in report} == {sum((len(x) * int(a) - s) ** 2 for a, s in zip(x[5], sums))}
    assert [r["component"] for r in report] == [1, 2, 3, 4]


def test_odd_vectors_are_left_out_and_constant_directions_have_no_component(spark):
    vectors = [[1.0, 2.0], [3.0, 2.0], None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<float>")
    usable = whitening.usable_vectors(rows, "vector")
    assert {r["vec_id"] for r in usable.collect()} == {0, 1, 8}
    model = whitening.fit(usable)
    assert model.components.shape == (2, 1) and model.explained.tolist() == [1.0]
    same = usable.where("vec_id <> 1")
    assert whitening.component_rows(same, whitening.fit(same)).collect() == []
    nothing = whitening.usable_vectors(rows.where("false"), "vector")
    assert whitening.fit(nothing) is None and whitening.component_rows(nothing, None).collect() == []


def test_radix_tree_keeps_all_keys_in_compressed_nodes():
    rng = random.Random(4)
    keys = [bytes(rng.randrange(rng.choice([2, 60, 256])) for _ in range(rng.randrange(7))) for _ in range(3_000)]
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    found, waiting, layouts = {}, [(tree.root, b"")], set()
    while waiting:
        node, key = waiting.pop()
        branches = list(node.branches.items())
        layouts.add(type(node.branches).__name__)
        assert node is tree.root or node.value is not None or len(branches) > 1
        if node.value is not None:
            found[key] = node.value
        waiting += [(below, key + below.path) for _, below in branches]
    assert found == {key: i for i, key in enumerate(keys)}
    assert layouts == {"SortedBranches", "IndexedBranches", "DirectBranches"}


def prefixes_by_hand(turns, ids):
    conversations = {c: [] for c in ids if c is not None}
    for c, turn, role, text, _ in turns:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members = collections.defaultdict(list)
    for c, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if sequences[c] == node)
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("keys_a_tree", [1, 3, 10_000])
def test_prefix_nodes_equal_a_count_by_hand(spark, monkeypatch, keys_a_tree):
    rng = random.Random(5)
    texts = ["a b", "a  b\tc", "", None, "ab"]
    turns = [
        (c, rng.choice([t, t, t, None]), rng.choice(["user", "bot", None]), rng.choice(texts), "x") for c in [*range(-5, 60), None] for t in range(rng.choice([1, 2, 3, 9]))
    ]
    turns += [(c, t, "user", "same", "x") for c in range(100, 140) for t in range(3)] + turns[:4]
    ids = [*range(200, 203), 5, None]
    # Small trees and ranges of ids, so that nodes and lists go on from one to the next.
    monkeypatch.setattr(conversation_prefixes, "TREE_KEYS", keys_a_tree)
    monkeypatch.setattr(conversation_prefixes, "IDS_TOGETHER", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(keys_a_tree))
    try:
        got = conversation_prefixes.prefix_nodes(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == prefixes_by_hand(turns, ids)


def test_no_conversations_have_no_nodes(spark):
    assert conversation_prefixes.prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []
