"""Phrases of two to five words that occur together far more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends, and a phrase lies within
one piece.  Every task counts its phrases in a :class:`PhraseTrie`, which hands
its largest subtrees on as sorted runs when it is full; Spark merges the runs
of each prefix.  A first pass counts words and word pairs.  The second counts
longer phrases, but only runs in which every pair of neighbours is frequent: no
other phrase can be frequent.  The frequent pairs reach the tasks as a bit table of
limited size.  Where pairs share a bit, some rare phrases are counted in vain, and
the result is the same.

Null and empty texts have no words.  Texts without a language count as ``und``.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table, slices, texts_of
from sirengrid.operators.joins import freeze

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANG = 2000

# A container that outgrows this many phrases is burst, and a trie that outgrows
# the second number gives up half of them.
BURST_SIZE = 20_000
TRIE_SIZE = 800_000
# A word gets a container of its own once it comes up so often in one batch.
OWN_CONTAINER = 6

# Bits for each frequent pair of words, and in all.
BITS_PER_PAIR = 32
MAX_BITS = 1 << 26

# Breaks between pieces become line ends.
_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


class _Words(dict):
    """Numbers words from 1 in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


class PhraseTrie:
    """Counts runs of word numbers: hash containers under a shallow trie.

    The first word leads to a container that counts what follows it.  Where too much
    follows one word, its container bursts into one for each next word.  Words that
    come up only now and then share a container, which counts their whole runs.
    """

    def __init__(self, burst_size: int = BURST_SIZE):
        self.root: dict[int, dict] = {}
        self.shared: Counter = Counter()
        self.burst_size = burst_size
        self.size = 0

    def add(self, runs: np.ndarray) -> None:
        """Count the rows of ``runs``, one word number per column; 0 fills up short runs."""
        if not len(runs):
            return
        runs = runs[np.argsort(runs[:, 0].astype(np.int64) << 32 | runs[:, 1], kind="stable")]
        rests = np.ascontiguousarray(runs[:, 1:]).view(f"V{4 * (runs.shape[1] - 1)}").ravel().tolist()
        starts = np.flatnonzero(np.diff(runs[:, 0], prepend=-1))
        sizes, firsts = np.diff(starts, append=len(runs)), runs[starts, 0]
        own = (sizes >= OWN_CONTAINER) | np.fromiter(map(self.root.__contains__, firsts.tolist()), bool, len(firsts))
        for word, a, size in zip(firsts[own].tolist(), starts[own].tolist(), sizes[own].tolist()):
            self.root[word] = self._count(self.root.get(word), rests[a : a + size])
        others = np.ascontiguousarray(runs[np.repeat(~own, sizes)]).view(f"V{4 * runs.shape[1]}").ravel()
        before = len(self.shared)
        self.shared.update(others.tolist())
        self.size += len(self.shared) - before

    def _count(self, node: dict | None, rests: list[bytes]) -> dict:
        if node is None:
            node = Counter()
        if isinstance(node, Counter):
            before = len(node)
            node.update(rests)
            self.size += len(node) - before
            return self._burst(node) if len(node) > self.burst_size and len(rests[0]) > 4 else node
        for head, own in groupby(rests, lambda rest: rest[:4]):
            node[head] = self._count(node.get(head), [rest[4:] for rest in own])
        return node

    @staticmethod
    def _burst(container: Counter) -> dict:
        node: dict[bytes, Counter] = {}
        for rest, n in container.items():
            node.setdefault(rest[:4], Counter())[rest[4:]] = n
        return node

    def _entries(self, node: dict, before: bytes = b"") -> Iterator[tuple[bytes, int]]:
        if isinstance(node, Counter):
            for rest, n in node.items():
                yield before + rest, n
        else:
            for head, child in node.items():
                yield from self._entries(child, before + head)

    def _size_of(self, node: dict) -> int:
        return len(node) if isinstance(node, Counter) else sum(map(self._size_of, node.values()))

    def spill(self, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees, the largest first, until ``left`` runs remain; return their runs and counts.

        The shared container goes first.  A run may come up twice, from there and from a word's own container.
        """
        shared, self.shared = self.shared, Counter()
        self.size -= len(shared)
        sizes = [(self._size_of(node), word) for word, node in self.root.items()]
        if left:
            sizes.sort(reverse=True)
        words, rests, counts = [], [], []
        for size, word in sizes:
            if self.size <= left:
                break
            node = self.root.pop(word)
            if isinstance(node, Counter):
                rests += node
                counts += node.values()
            else:
                for rest, n in self._entries(node):
                    rests.append(rest)
                    counts.append(n)
            words.append((word, size))
            self.size -= size
        parts = []
        if shared:
            parts.append(np.frombuffer(b"".join(shared), dtype=np.int32).reshape(len(shared), -1))
        if words:
            first = np.repeat(*np.array(words, dtype=np.int64).T).astype(np.int32)
            parts.append(np.column_stack([first, np.frombuffer(b"".join(rests), dtype=np.int32).reshape(len(rests), -1)]))
        runs = np.concatenate(parts) if parts else np.empty((0, 2), np.int32)
        return runs, np.array([*shared.values(), *counts], dtype=np.int64)


def word_runs(text: bytes, words: _Words, longest: int) -> np.ndarray:
    """The word numbers from each word on, up to ``longest`` of one piece; 0 where the piece has ended."""
    text = text.lower().translate(_BREAKS)
    found = text.split()
    numbers = np.fromiter(map(words.__getitem__, found), dtype=np.int32, count=len(found))
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])[: len(inside)])
    piece = np.cumsum(raw == 10)[starts]
    runs = np.zeros((len(found), longest), dtype=np.int32)
    for k in range(min(longest, len(found))):
        end = len(found) - k
        runs[:end, k] = np.where(piece[k:] == piece[:end], numbers[k:], 0)
    return runs


def pair_bit(lang, first, second, bits: int):
    """The bit of a pair of words, from the CRC-32 of each text; works on columns and on arrays."""
    return (lang * 0x1F3D5B79 + first * 0x1B873593 + second * 0x165667B1) % bits


def drop_rare_pairs(runs: np.ndarray, lang: str, checks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """End each run before the first pair that can't be frequent, and keep runs of three words or more."""
    bits = np.uint64(64 * len(table))
    known = np.ones(len(runs), dtype=bool)
    crc = np.uint64(zlib.crc32(lang.encode()))
    runs = runs.copy()
    for k in range(1, runs.shape[1]):
        bit = pair_bit(crc, checks[runs[:, k - 1]], checks[runs[:, k]], bits)
        known &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        runs[~known, k] = 0
    return runs[runs[:, 2] > 0] if runs.shape[1] > 2 else runs[:0]


def sorted_run(runs: np.ndarray, counts: np.ndarray, words: _Words, lengths: Iterable[int]) -> tuple[pa.Array, np.ndarray]:
    """The phrases of the given lengths that the runs begin with, in order, and their counts.  Length 0 counts all runs."""
    texts = pa.array([b"", *words], pa.binary())
    rank = np.empty(len(texts), dtype=np.int32)
    rank[pc.sort_indices(texts).to_numpy()] = np.arange(len(texts), dtype=np.int32)
    order = np.lexsort(rank[runs].T[::-1])
    runs, counts = runs[order], counts[order]
    phrases, sums = [], []
    for length in lengths:
        if length == 0:
            phrases.append(pa.array([""]))
            sums.append([counts.sum()])
            continue
        head = runs[:, :length]
        starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]).any(axis=1)))
        total = np.add.reduceat(counts, starts)
        whole = runs[starts, length - 1] > 0
        columns = [texts.take(pa.array(c)) for c in head[starts[whole]].T]
        phrases.append(pc.binary_join_element_wise(*columns, b" ").cast(pa.string()) if whole.any() else pa.array([], pa.string()))
        sums.append(total[whole])
    return pa.concat_arrays(phrases), np.concatenate(sums).astype(np.int64)


def count_phrases(texts: DataFrame, lengths: range, pairs: np.ndarray | None = None, trie_size: int = TRIE_SIZE) -> DataFrame:
    """(``lang``, ``phrase``, ``n``): how often each phrase of the given lengths occurs in ``texts`` (``lang``, ``text``).

    With ``pairs``, a bit table of frequent pairs, phrases that hold another pair are left out.
    """
    longest = lengths[-1]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries = _Words(), {}

        def spilled(left: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                runs, counts = trie.spill(left // len(tries))
                if len(runs):
                    phrases, sums = sorted_run(runs, counts, words, lengths)
                    for start in range(0, len(phrases), 100_000):
                        part = phrases.slice(start, 100_000)
                        own = pa.array([lang] * len(part), pa.string())
                        yield pa.RecordBatch.from_arrays([own, part, pa.array(sums[start : start + 100_000])], ["lang", "phrase", "n"])

        for batch in slices(batches, "text"):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text")):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                runs = word_runs("\n".join(own).encode(), words, longest)
                if pairs is not None:
                    checks = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
                    runs = drop_rare_pairs(runs, lang, np.append(np.uint64(0), checks), pairs)
                tries.setdefault(lang, PhraseTrie()).add(runs)
            if len(words) > trie_size:
                yield from spilled(0)
                words, tries = _Words(), {}
            elif sum(trie.size for trie in tries.values()) > trie_size:
                yield from spilled(trie_size // 2)
        yield from spilled(0)

    runs = texts.mapInArrow(count, "lang string, phrase string, n long")
    # The runs of a prefix meet in one task.  It has all words of the shortest phrases, or two at
    # least, so a frequent first word is spread over many tasks.
    if longest <= 2:
        return runs.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    prefix = F.substring_index("phrase", " ", lengths[0]).alias("prefix")
    merged = runs.select("lang", prefix, "phrase", "n").repartition("lang", "prefix")
    return merged.groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")).drop("prefix")


def frequent_pair_table(counts: DataFrame) -> np.ndarray:
    """A bit table of the two-word phrases in ``counts`` (``lang``, ``phrase``), 8 MB at most."""
    pairs = counts.where(F.size(F.split("phrase", " ")) == 2)
    bits = 1 << min(MAX_BITS.bit_length() - 1, max(10, (pairs.count() * BITS_PER_PAIR).bit_length()))
    sides = [F.col("lang"), F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)]
    bit = pair_bit(*(F.crc32(side.cast("binary")) for side in sides), bits)
    places = pairs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("place"))
    found = places.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("held")).toPandas()
    table = np.zeros(bits // 64, dtype=np.uint64)
    table[found["place"].to_numpy(np.int64)] = found["held"].to_numpy(np.int64).astype(np.uint64)
    return table


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least_count`` times, and the number of words per language."""
    short = freeze(count_phrases(texts, range(0, min(longest, 2) + 1)).where((F.col("n") >= least_count) | (F.col("phrase") == "")))
    totals, found = short.where("phrase = ''").select("lang", F.col("n").alias("words")), short.where("phrase != ''")
    if longest > 2:
        longer = count_phrases(texts, range(3, longest + 1), frequent_pair_table(found))
        found = found.union(freeze(longer.where(F.col("n") >= least_count)))
    return found, totals


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score each phrase of two words or more by the cut at which its parts belong together least.

    The score is ``floor(1000 * a * n / (l * r))`` for a phrase that occurs ``a`` times in ``n`` words, and parts
    that occur ``l`` and ``r`` times.  Both parts of a frequent phrase are frequent, so ``phrases`` has them.
    """
    words = F.split("phrase", " ")
    cuts = phrases.where(F.size(words) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    )
    halves = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    known = (
        halves.join(phrases.toDF("lang", "left", "l"), ["lang", "left"])
        .join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
        .join(F.broadcast(totals), "lang")
    )
    # 38 digits hold the products exactly; the quotient is at most 10 times the number of words.
    score = F.expr(
        "(cast(1000 as decimal(38,0)) * cast(a as decimal(38,0)) * cast(words as decimal(38,0)))"
        " div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))"
    )
    cut = F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("cut")
    return known.groupBy("lang", "phrase", "a").agg(cut, F.first("words").alias("n")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def drop_parts(scored: DataFrame) -> DataFrame:
    """Leave out phrases that only ever occur inside one and the same longer phrase."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice(words, at, length), " ")),
        )
    )
    parts = scored.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return scored.join(longest, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")


def mine_phrases(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    top: int = PHRASES_PER_LANG,
) -> DataFrame:
    """The ``top`` collocations of each language, by ``rank``, with the counts behind their score."""
    lang = F.coalesce(F.col(lang_column), F.lit("und"))
    phrases, totals = frequent_phrases(docs.select(lang.alias("lang"), F.col(text_column).alias("text")), longest, least_count)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_parts(freeze(weakest_cuts(phrases, totals))).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents."""
    found = mine_phrases(read_table(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
