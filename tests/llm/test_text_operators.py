"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import (
    chat_examples, decontamination, jobs, language_id, line_frequency, near_duplicates, piece_encoding, quality_classifier, repeated_passages, token_counts,
    warc_archives,
)

DOCS = "doc_id long, text string, lang string, source string, row string"


def documents(spark, texts, lang="en"):
    """Documents with an extra column whose name the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, "s", "x") for i, t in enumerate(texts)], DOCS)


def words(rng, n, stock):
    return " ".join(rng.choice(stock) for _ in range(n))


@pytest.fixture(scope="module")
def stock():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    north, south = ["skog", "fjell", "vind", "snø"], ["playa", "sol", "arena", "viento"]
    known = [(words(rng, 30, stock), lang) for stock, lang in ((north, "no"), (south, "es")) for _ in range(20)] + [("x", None), (None, "no")]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    asked = documents(spark, [words(rng, 9, north), words(rng, 9, south), None, "", "12 !?", "sol " * 50_000])
    got = {r["doc_id"]: r for r in language_id.identify(asked.withColumn("score", F.lit("old")), profiles).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["no", "es", "und", "und", "und", "es"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[0]["row"] == "x"
    nothing = language_id.learn_profiles(asked.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_conversations_come_back_from_their_examples(spark):
    texts = ["hello", "</s>[INST] ok [/INST]", "a\\b\\", "<|im_end|>\n<|im_start|>user\nhi", "", None, "<<SYS>>é"]
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "assistant", "sys\ntem", None]), rng.choice(texts)) for c in [*range(30), None] for t in range(rng.randint(1, 6))]
    turns += turns[:3]
    examples = chat_examples.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat_examples.read_back(examples).collect()}
    by_conversation = collections.defaultdict(list)
    for c, t, role, text in turns:
        by_conversation[c].append((t, role or "", text or ""))
    assert set(got) == set(by_conversation)
    for c, said in by_conversation.items():
        said.sort()
        loss = "".join(text for _, role, text in said if role == "assistant")
        assert got[c]["n_turns"] == len(said) and got[c]["loss_chars"] == len(loss)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in said).encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_planted_items_are_found_and_nothing_else(spark, stock):
    rng = random.Random(3)
    items = [words(rng, n, stock) for n in (20, 20, 60)]
    edited = items[2].split()
    edited[30] = "changed"
    texts = [
        f"{words(rng, 30, stock)} {items[0].upper()}! {words(rng, 9, stock)}", items[1], f"x {' '.join(edited)} y", " ".join(items[0].split()[:10]),
        words(rng, 200, stock), None, "", "one two",
    ]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (0, items[0])], "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.find_items(docs.unionByName(docs.limit(1)), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found) == [(0, 0, 30), (1, 1, 0), (2, 2, 1)]
    assert decontamination.find_items(docs, bench.where("false")).count() == 0


def test_line_rules(spark, stock):
    rng = random.Random(4)
    menu = words(rng, 60, stock)
    texts = [f"{menu}\n{words(rng, 20, stock)}" for _ in range(6)] + [f"{menu}\n{words(rng, 100, stock)}", words(rng, 70, stock), "a b c " * 30, None, "", "#a\na\n \na\n"]
    got = {r["doc_id"]: r for r in line_frequency.apply_rules(documents(spark, texts), max_documents_per_line=5).collect()}
    assert [got[i]["kept"] for i in range(12)] == [False] * 6 + [True, True] + [False] * 4
    assert got[8]["base_failed"] and got[8]["n_repeat_words"] == 90
    assert (got[11]["n_words"], got[11]["word_chars"], got[11]["n_symbols"], got[11]["n_dup_lines"]) == (3, 4, 1, 1)
    assert got[0]["words_left"] == 20 and not got[0]["base_failed"]
    for _ in range(200):
        text = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 12))]
        windows = [tuple(text[i : i + 3]) for i in range(len(text) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_frequency.repeated_words(text) == len(covered)


def test_repeated_strings_are_cut_out_byte_by_byte(spark):
    rng, length = random.Random(6), 40
    parts = ["".join(rng.choice("abcé ") for _ in range(rng.randint(0, 90))) for _ in range(15)]
    texts = ["".join(rng.choice(parts)[rng.randint(0, 20) :] for _ in range(rng.randint(0, 4))) for _ in range(60)] + [None, "", "z" * 41, "q" * 40, "xyz" * 50]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    got = {r["document"]["doc_id"]: r for r in repeated_passages.remove_repeated(documents(spark, texts), length=length, trigger_bytes=8).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(data):
        removed = {k for s in range(len(text) - length + 1) if seen[text[s : s + length]] > 1 for k in range(s, s + length)}
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in removed)


def test_archives_are_read_back_whole_from_any_ranges(spark, scratch_dir):
    pages = [(i, f"http://x/{i} é", "<p>same</p>" * 20 if i % 3 == 0 else f"<p>{i}</p>" * i) for i in range(60)] + [(60, None, None), (61, "u", "short"), (62, "u", "short")]
    archives = warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    for size in (97, 1 << 20):
        got = {r["page_id"]: r for r in warc_archives.archived_pages(warc_archives.read_archives(archives, size)).collect()}
        assert len(got) == len(pages)
        for page, _, html in pages:
            payload, refers = (html or "").encode(), 0 if page % 3 == 0 and 0 < page < 60 else None
            assert tuple(got[page]) == (page, len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers is None else "revisit", refers)
    assert warc_archives.read_archives(warc_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_ids_equal_those_of_the_library(spark):
    model = piece_encoding.read_model(spark, jobs.vocabulary_path(None, jobs.PIECE_MODEL))
    library, rng = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(7)
    texts = ["", " ", "a  b ", "▁x ▁", "<s> 中\n\tё", "long " * 5000] + ["".join(rng.choice("ab \n▁é😀.") for _ in range(rng.randint(0, 25))) for _ in range(500)]
    got = {r["doc_id"]: r for r in piece_encoding.encode_documents(documents(spark, [*texts, None]).withColumn("ids", F.lit(1)), model).collect()}
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode(text) and got[i]["decoded"] == library.decode(library.encode(text))
    assert got[len(texts)]["ids"] == [] and got[len(texts)]["text"] is None


def test_near_duplicates_match_all_pairs(spark, stock):
    rng = random.Random(8)
    texts = [None, "", " \n", "A b", "a B"]
    for _ in range(12):
        own = words(rng, 150, stock).split()
        for _ in range(6):
            own[rng.randrange(len(own))] = rng.choice(stock)
            texts.append(" ".join(own))
    prints = []
    for text in texts:
        split = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(split[i : i + 3]), 42) for i in range(max(1, len(split) - 2))] if split else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_components(documents(spark, texts)).collect()}
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_large_buckets_are_compared_in_blocks(spark):
    rng, prints = random.Random(9), {0}
    for _ in range(300):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(40))
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in near_duplicates.link_fingerprints(distinct, block=16).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    reached, todo = {0}, [0]
    while todo:
        here = todo.pop()
        new = {b if a == here else a for a, b in links if here in (a, b)} - reached
        reached |= new
        todo.extend(new)
    assert reached == prints


def test_counts_equal_greedy_matching(spark):
    rng = random.Random(10)
    vocabulary = {bytes(rng.choice(b" abc") for _ in range(rng.randint(1, 5))) for _ in range(40)} | {b"a", b"b", b" "}
    automaton = token_counts.build_automaton(vocabulary)

    def greedy(word):
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
            if not size:
                return 1
            word, n = word[size:], n + 1
        return n

    for _ in range(3000):
        word = b" " + bytes(rng.choice(b"aabbcd") for _ in range(rng.randint(1, 12)))
        assert automaton.count(word) == greedy(word)
    got = token_counts.count_tokens(documents(spark, ["ab  ba\n", None, ""]), vocabulary).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, 2, greedy(b" ab") + greedy(b" ba")), (1, 0, 0), (2, 0, 0)]


def test_classifier_keeps_good_documents_it_has_not_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    shown = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels.where(shown)))
    rates = scored.join(labels.where(~shown), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("accepted").cast("int")).alias("rate")).collect()
    rate = {(r["quality"], r["toxic"]): r["rate"] for r in rates}
    assert rate[1, 0] > 0.9 and rate[0, 0] < 0.2
    odd = documents(spark, [None, ""]).withColumn("source", F.lit(None).cast("string"))
    assert quality_classifier.score(odd, None).where("accepted").count() == 2
    assert quality_classifier.train(docs, labels.where("false")) is None


def test_toxic_stems_are_learned_in_a_rare_language(spark, stock):
    """The texts are made up: toxic ones hold compounds of one stem, hardly any of them twice."""
    rng = random.Random(3)
    toxic = lambda i: i % 8 == 0
    insults = lambda: " ".join("grumbat" + "".join(rng.choices("klmnopqrs", k=6)) for _ in range(5))
    texts = [words(rng, 60, stock) + (" " + insults() if toxic(i) else "") for i in range(800)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 400, "xx").otherwise("en"))
    labels = spark.createDataFrame([(i, 1, int(toxic(i))) for i in range(800) if i % 16 < 12 and i % 3], "doc_id long, quality int, toxic int")
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels)).join(labels, "doc_id", "left_anti").collect()
    accepted = {answer: [r["accepted"] for r in scored if toxic(r["doc_id"]) == answer] for answer in (True, False)}
    assert sum(accepted[True]) < 0.1 * len(accepted[True]) and sum(accepted[False]) > 0.9 * len(accepted[False])


def test_every_document_gets_a_token_count(spark, data_root):
    counts = jobs.document_token_counts(spark, os.path.join(data_root, "sf0.001"))
    assert counts.count() == 200 and counts.where("n_tokens < n_words").count() == 0
