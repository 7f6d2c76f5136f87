"""Phrase mining against brute force, on text made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from sirengrid.llm import phrases

ROWS = "doc_id long, lang string, text string, phrase string, n long"


def mined(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 6):
                counts[lang or "und"].update(zip(*(own[k:] for k in range(size))))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inner = {
            p[i : i + size]
            for p, a in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if a >= frequent[p[i : i + size]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    sets = ["red Green tea", "to be or not to be", "x", "É é", "tea x red", "cold\tWATER", "or"]
    text = lambda: "".join(rng.choice(sets) + rng.choice([" ", " ", ". ", "\n", " , "]) for _ in range(rng.randint(0, 60)))
    rows = [(i, rng.choice(["en", "fr", None]), text(), "clash", 0) for i in range(150)]
    return [*rows, rows[0], (None, None, None, None, None), (900, "en", "", None, 1), (901, "en", "red green tea " * 3000, None, 1)]


def test_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    found = phrases.mine_phrases(spark.createDataFrame(rows, ROWS), least_count=12, top=25).collect()
    assert sorted(tuple(r) for r in found) == mined(rows, 12, 25)


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], ROWS)).collect() == []


def test_small_tries_spill_and_burst_without_loss(spark):
    rows = made_up_rows()
    texts = spark.createDataFrame([(r[1] or "und", r[2]) for r in rows], "lang string, text string")
    whole = {tuple(r) for r in phrases.count_phrases(texts, range(0, 3)).collect()}
    assert {tuple(r) for r in phrases.count_phrases(texts, range(0, 3), trie_size=7).collect()} == whole
    words, trie = phrases._Words(), phrases.PhraseTrie(burst_size=2)
    runs = phrases.word_runs(" ".join(r[2] or "" for r in rows).encode(), words, 4)
    for part in (runs[:500], runs[500:]):
        trie.add(part)
    taken = [trie.spill(trie.size // 2), trie.spill()]
    found = Counter()
    for own, counts in taken:
        for run, n in zip(own.tolist(), counts.tolist()):
            found[tuple(run)] += n
    assert found == Counter(map(tuple, runs.tolist())) and trie.size == 0
