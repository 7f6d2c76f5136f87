"""Suffix arrays and the removal of repeated text against brute force, on text made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from sirengrid.llm import repeated_text, suffix_array


@pytest.mark.parametrize("few", [1000, 0], ids=["by bucket", "one by one"])
def test_suffix_array_equals_sorted_suffixes(monkeypatch, few):
    monkeypatch.setattr(suffix_array, "_FEW_SYMBOLS", few)
    for seed in range(300):
        rng = np.random.default_rng(seed)
        symbols = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0)
        want = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert suffix_array.suffix_array(symbols).tolist() == want
        length = int(rng.integers(2, 8))
        shared = suffix_array.shares_prefix(symbols, np.array(want), length)
        for a, b in zip(want, want[1:]):
            first, second = symbols[a : a + length].tolist(), symbols[b : b + length].tolist()
            assert shared[b] == (first == second and len(first) == length)


def without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        found.append((len(text), sum(gone), runs, bytes(b for b, out in zip(text, gone) if not out)))
    return found


@pytest.mark.parametrize("most", [2000, 3], ids=["one array", "crowded anchors"])
def test_repeats_equal_brute_force(spark, most):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice(["ab", "cde", "é", "fgh", "i", "jk"]) for _ in range(n))
    quote = words(60)
    texts = [None, "", "a" * 500, quote, words(100), "b" * 80, words(3000)]
    texts += [words(30) + quote[rng.randrange(50) :] + words(30) for _ in range(40)]
    texts += [texts[7], texts[7][:100] + "x" + texts[7][101:]]
    ids = [None, 1, 1, *range(3, len(texts))]
    rows = [(i, t, "clash", "clash") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, spans string")
    found = repeated_text.remove_repeats(docs, length=50, gram=12, most=most).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    want = [(i, *rest) for i, rest in zip(ids, without_repeats([(t or "").encode() for t in texts], 50))]
    assert Counter(got) == Counter(want)


def test_long_texts_are_searched_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    long = bytes(rng.integers(97, 123, 5000, dtype=np.uint8)).decode()
    raw, offsets = np.frombuffer((long * 2).encode(), np.uint8), np.array([0, 10_000])
    first, size, *_ = repeated_text.find_stretches(raw, offsets, 200, 32)
    assert size.sum() == 10_000 - 199 and first[0] == 0
    monkeypatch.setattr(repeated_text, "BLOCK", 700)
    docs = spark.createDataFrame([(1, long), (2, long[1000:1400]), (3, "short")], "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert bytes(found[1].kept) == (long[:1000] + long[1400:]).encode() and found[2].kept == b"" and found[3].removed == []


def test_no_texts_have_no_repeats(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
