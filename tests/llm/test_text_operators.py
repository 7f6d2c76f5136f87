"""The text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sirengrid.llm import (
    byte_bpe,
    chat,
    near_duplicates,
    private_data,
    quality_model,
    quality_rules,
    sharding,
    source_mixing,
    toxicity,
    vector_search,
)

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ro", "sa", "ti") for b in ("nd", "rt", "ss", "lk", "m", "ppe")]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


DOCS = "doc_id long, text string, source string, note string"
ODD = [(1, None, None, "a"), (2, "", "x", None), (3, " \n\t ", "x", "b"), (4, "é", "y", "c"), (5, "一二 三\n" * 9000, "y", "d")]


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_operators_accept_odd_rows(spark, rows):
    docs = frame(spark, rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ids = sorted(r[0] for r in rows)
    ranks = byte_bpe.default_rank_file()
    for result in (
        byte_bpe.encode_texts(docs, ranks),
        source_mixing.mix_sources(docs),
        sharding.shuffle_into_shards(docs, ["doc_id"], 3),
        near_duplicates.near_duplicate_classes(docs),
        private_data.mask_private_data(docs),
        quality_rules.judge_documents(docs, labels.select("doc_id")),
        quality_model.score_quality(docs, labels),
        toxicity.score_toxicity(docs, labels),
    ):
        assert sorted(r.doc_id for r in result.select("doc_id").collect()) == ids


def test_bpe_equals_tiktoken_and_decodes(spark):
    texts = ["it's 12 cats", "naïve  \n\n x　\u0085 y\x1c z", "👩‍🚀é" * 3, " " * 50 + "a", "aaaaaaaaaaaaaaa", "", prose(1)]
    ranks = byte_bpe.default_rank_file()
    bpe = byte_bpe.vocabulary(ranks)
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    known = tiktoken.Encoding(
        "known", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(bpe.token_bytes)}, special_tokens={}
    )
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        text = texts[row.doc_id]
        assert row.input_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        for token, start, end in zip(row.input_ids, row.token_start, row.token_end):
            assert bpe.token_bytes[token] in text[start:end].encode()


def test_chat_reads_back_from_masked_output(spark):
    said = ["</s>[INST] ok", "<|end|><||text|><|", "", "\n\n 'll é👩‍🚀", "<|endoftext|>"]
    turns = [(7, i, "assistant" if i % 2 else "user<|", t) for i, t in enumerate(said)] + [(8, None, None, None)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for size in (chat.BLOCK_CHARS, 1):  # one block, and one for each turn
        blocks = chat.format_conversations(turns, chat.read_vocabulary(), block_chars=size)
        found = {r.conv_id: r for r in chat.conversation_digests(blocks).collect()}
        all_turns = "".join(f"{'assistant' if i % 2 else 'user<|'}\n{t}\n" for i, t in enumerate(said))
        assert found[7].n_turns == 5 and found[7].turns_sha256 == hashlib.sha256(all_turns.encode()).hexdigest()
        assert found[7].loss_sha256 == hashlib.sha256((said[1] + said[3]).encode()).hexdigest()
        assert found[8].n_turns == 1 and found[8].loss_chars == 0


def test_mix_meets_targets_within_limits(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 80), rng.choice("abcd") if i % 3 else "a", None) for i in range(2000)]
    mixed = source_mixing.mix_sources(frame(spark, rows + [(9999, "w " * 500, None, None)])).collect()
    total = sum(r["size"] for r in mixed)
    by_source = {r.source: (r.target, r.source_size) for r in mixed}
    assert sum(t for t, _ in by_source.values()) == pytest.approx(total)
    for source, (target, size) in by_source.items():
        assert target <= 3 * size + 1e-6
        taken = sum(r.copies * r["size"] for r in mixed if r.source == source)
        assert taken == pytest.approx(target, rel=0.01) or source is None
    assert all(0 <= r.copies <= 3 for r in mixed)


def test_shards_are_exact_and_gapless(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = sharding.shuffle_into_shards(docs, ["doc_id"], 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(len(v) in (143, 144) and v == list(range(len(v))) for v in slots.values())
    draws = [sharding.draw_hypergeometric(np.random.default_rng(s), 6 * 10**9, 4 * 10**9, 10**6) for s in range(200)]
    assert np.mean(draws) == pytest.approx(600_000, abs=150) and 350 < np.std(draws) < 650


def test_near_duplicates_find_copies_and_spare_others(spark):
    text = prose(3, 200).split()
    edited = [*text[:100], "changed", *text[101:]]
    rows = [prose(i, 200) for i in range(40, 60)] + [" ".join(text), " ".join(edited), " ".join(text)]
    found = near_duplicates.near_duplicate_classes(frame(spark, [(i, t, None, None) for i, t in enumerate(rows)])).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: min(i, 20) for i in range(23)}


def test_near_duplicates_agree_with_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for family in range(6):  # small families beside a large one, all around the same passage
        passage = prose(900, 150).split()
        own = prose(100 + family, 130).split()
        for _ in range(40 if family == 0 else 3):
            words = passage + own
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    found = near_duplicates.near_duplicate_classes(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    # Rare shingles weigh more, so pairs close to the limit may fall on either side of it.
    assert all(classes[a] == classes[b] for (a, b), s in alike.items() if s >= 0.88)
    for a, own in classes.items():
        partners = [s for pair, s in alike.items() if a in pair and classes[pair[0]] == classes[pair[1]] == own]
        assert not partners or max(partners) >= 0.74


def test_near_duplicates_meet_behind_a_common_passage(spark):
    passage = prose(901, 240)
    texts = [f"{passage} {prose(2000 + i, 50)}" for i in range(300)]
    for i in range(0, 300, 25):  # a few pairs of near copies among many texts that quote the passage
        words = texts[i].split()
        words[245] = words[255] = words[265] = words[275] = "changed"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_classes(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert classes == {i: i if i < 300 else 25 * (i - 300) for i in range(312)}


def test_quality_counts_equal_brute_force(spark):
    texts = ["a b c a b c\nx\nx\n \n #1 $ a b", prose(1), "one " * 90, "p q"]
    none = spark.createDataFrame([], "doc_id long")
    rows = quality_rules.judge_documents(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), none).collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if twice[g] > 1 for k in range(3)}
        assert (row.quality.n_words, row.quality.n_repeat_words) == (len(words), len(covered))
        assert row.quality.word_chars == sum(map(len, words))
        assert row.quality.kept == (row.doc_id == 1)


def test_all_good_documents_are_trusted(spark):
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 6 > 0).cast("int").alias("quality"))
    assert quality_rules.trusted_documents(labels.union(labels)).count() == 25_000


def test_models_tell_held_out_texts_apart(spark):
    docs, labels = [], []
    for i in range(400):
        text = prose(i, 80)
        poor, toxic = i % 5 == 0, i % 4 == 1
        if poor:
            text = " ".join(f"{w.upper()}%%%" for w in text.split())
        if toxic:
            text = text.replace(" ", " blasted ", 3)
        docs.append((i, text, None, None))
        labels.append((i, int(not poor), int(toxic)))
    docs, labels = frame(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column in ((quality_model.score_quality(docs, labels), "quality"), (toxicity.score_toxicity(docs, labels), "toxic")):
        rows = scores.join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id"))).collect()
        right = np.mean([(r.score >= 0.5) == (r[column] == 1) for r in rows])
        assert right > 0.9, column


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[50:120] = vectors[50]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 6), (1002, [None])]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float))
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in own] == [(i, int(scores[i])) for i in order]


def test_private_data_learns_contexts(spark):
    # Made-up identifiers: keys of a known form teach the context, others are found by it.
    rng = random.Random(1)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [f"{prose(i, 5)} badge no {key()} and mail x{i}@b.example.org" for i in range(40)]
    rows.append("badge no QX-9911-7782-Z now, call +1 (212) 555-0100")
    masked = private_data.mask_private_data(frame(spark, [(i, t, None, None) for i, t in enumerate(rows)]))
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0].endswith("badge no <identifier> and mail <email>")
    assert texts[40] == "badge no <identifier> now, call <phone>"


def test_long_runs_of_digits_are_read_once():
    text = "7" * 1_000_000
    assert private_data.fixed_forms(f"{text} 10.0.0.1 {'0' * 5000}.1.1.1") == [
        ("ip", 1_000_001, 1_000_009), ("ip", 1_000_010, 1_005_016)
    ]


def test_private_data_equals_plain_patterns():
    # Made-up strings of the characters that addresses and numbers are written with.
    rng = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    for _ in range(5000):
        text = "".join(rng.choice("12.5@a- +(b") for _ in range(40))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
        assert [s for s in private_data.fixed_forms(text) if s[0] != "card"] == sorted(want, key=lambda s: (s[1], private_data.KINDS.index(s[0])))


def test_clashing_columns_do_no_harm(spark):
    docs = frame(spark, [(1, prose(1), "x", "a"), (2, None, None, None)])
    for name in ("quality", "_words", "shard", "slot", "_order", "_key", "_spans", "_digest"):
        docs = docs.withColumn(name, F.lit("clash"))
    judged = quality_rules.judge_documents(docs, spark.createDataFrame([], "doc_id long"))
    assert {r.doc_id: (r.quality.n_words, r._words) for r in judged.collect()} == {1: (120, "clash"), 2: (0, "clash")}
    assert sorted(r.slot for r in sharding.shuffle_into_shards(docs, ["doc_id"], 1).collect()) == [0, 1]
    assert {r._spans for r in private_data.mask_private_data(docs).collect()} == {"clash"}


def test_cache_of_pieces_keeps_its_limit(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 50)
    monkeypatch.setattr(byte_bpe, "LOOKED_UP", 40)
    bpe = byte_bpe.ByteBpe(byte_bpe.default_rank_file())
    texts = [prose(k, 300) for k in range(5)]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert bpe.decode(ids).decode() == text and len(bpe.cache) <= 50
