"""Conversation repair against a search over all edits, on damaged chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest

from sirengrid.llm import repair

FITS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROWS = "conv_id long, turn long, role string, text string, at string, fault string"


def cheapest(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        sound = "" if visible and visible[-1] in ".!?" else "truncated"
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else sound)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, said = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, new[0], (*said, f"{new}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, said))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, new[0], (*said, f"{new}:{text}")))
                if role[:1] and role[:1] in FITS[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*said, f"{role}:{text}")))
    turns = {t for t, *_ in rows if t is not None}
    count = Counter(faults)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(said).encode()).hexdigest()
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit, digest)


@pytest.mark.parametrize("chunk_rows", [100_000, 9], ids=["one chunk", "many chunks"])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(repair, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(6)
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
    text = lambda i: rng.choice(["Yes.", f"Is it {i}?\n", f"It is {i}", f"No {i}!", " ", "", None, f"Well {i}. "])
    turn = lambda i: rng.choice([i // 2, i, None]) if rng.random() < 0.2 else i
    rows = [(c, turn(i), role(), text(i)) for c in range(60) for i in range(rng.randint(1, 9))]
    rows += [(100, i, role(), text(i)) for i in range(150)]  # spans many chunks
    rows += [(101, 0, "user", "Same.")] * 80  # nothing to decide after the first
    rows += [(102, i, "assistant" if i % 2 else "user", f"{i}.") for i in range(60)]
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS)
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(repair.repair_conversations(turns)).collect()}
    assert found == {c: cheapest([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_turns_need_no_repair(spark):
    assert repair.repair_report(repair.repair_conversations(spark.createDataFrame([], ROWS))).collect() == []
