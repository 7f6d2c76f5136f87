"""Near-duplicate documents by consistent weighted sampling.

A document is a set of five-word shingles weighted by TF-IDF.  Improved
consistent weighted sampling draws one shingle per hash function, so that two
documents draw the same one with a chance equal to their weighted Jaccard
similarity.  The samples are joined to bands; documents that share a band are
candidates, and a pair is a link only if the weighted Jaccard similarity of its
full texts reaches the threshold.  Linked documents form a class.

Equal texts share a class from the start, and only one of them is compared, so
groups of copies cost nothing more.  Within a band's group, all members are
compared with one leader, at first the member that shares the most bands with
others.  It then leaves the group, and members that stay apart meet up to
``LATER_LEADERS`` others in each further round, drawn from different classes, so
that a few documents beside a large class get their turn.  Groups end when they
are one class or have no one left to lead.  These ``LEADER_ROUNDS`` rounds merge large
classes with work that grows with a group, not its square.

Groups that are still mixed then are searched in full.  Two texts that are similar
enough share at least one of their rarest shingles, those that make up just over
``1 - similarity`` of a text's weight.  So each group is split by these, and all pairs
of different classes that remain are compared, in blocks of ``BLOCK`` documents.
A passage that many texts quote is not rare, so it brings no pairs together.

Document frequencies are counted over all documents, in a table of
``FREQUENCY_BUCKETS`` hashed shingles.  Rarity makes up a third of a weight at
most: boilerplate counts less, yet large groups of near copies, whose shingles
are frequent for that reason alone, still find each other.

Null texts are empty texts, and all empty texts are equal.  Texts that differ
but have equal words are near duplicates.  A class is named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table, slices
from sirengrid.llm.shingles import distinct, mix, shingles, word_hashes
from sirengrid.operators.joins import freeze, join_dimension

SIMILARITY = 0.8
BANDS, BAND_ROWS = 8, 2
FREQUENCY_BUCKETS = 1 << 18
RARITY_SHARE = 1 / 3
LATER_LEADERS = 4
LEADER_ROUNDS = 2
BLOCK = 256
_SLICE = 1_000_000


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return distinct(*shingles(*word_hashes(texts)))


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """The rarity, from 0 to 1, of each hash bucket of shingles over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64), 0
        for batch in slices(batches, "text", _SLICE):
            hashes, _, _ = _text_shingles(batch.column("text"))
            found += np.bincount(_bucket(hashes), minlength=FREQUENCY_BUCKETS)
            documents += batch.num_rows
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(buckets, -1)), pa.array(np.append(found[buckets], documents))], ["bucket", "n"]
        )

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    frequency = np.zeros(FREQUENCY_BUCKETS + 1)
    frequency[table["bucket"]] = table["n"]  # the last place, -1, has the number of documents
    documents = frequency[-1] + 1
    return np.clip(np.log(documents / (frequency[:-1] + 1)) / np.log(documents + 1), 0, 1).astype(np.float32)


def _weights(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts * (1 - RARITY_SHARE + RARITY_SHARE * rarity[_bucket(hashes)])


def sample_shingles(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw one weighted shingle of each row for every hash function.

    For weight S, a shingle's own random r, c (Gamma(2, 1)) and b (uniform) give
    t = floor(ln S / r + b); the least ln c - r (t - b + 1) wins, and the sample is
    the shingle together with t.  Returns the rows that have shingles and their samples.
    """
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    log_weight = np.log(weights).astype(np.float32)
    samples = np.empty((functions, len(starts)), dtype=np.uint64)
    unit, r_values = np.float32(2.0**-32), _gamma_table()
    for k in range(functions):
        bits = hashes * np.uint64(((2 * k + 1) * 0xD1B54A32D192ED03) % 2**64)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x94D049BB133111EB)
        r = r_values[bits.view(np.uint16)[3::4]]
        b = bits.view(np.uint16)[2::4] * np.float32(2.0**-16)
        bits ^= bits >> np.uint64(29)
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        halves = (bits >> np.uint64(7)).view(np.uint32).astype(np.float32)
        halves += np.float32(1)
        halves *= unit
        c = -np.log(halves[::2] * np.minimum(halves[1::2] * np.float32(128), np.float32(1)))
        t = np.floor(log_weight / r + b)
        value = np.log(np.maximum(c, np.float32(1e-12))) - r * (t - b + np.float32(1))
        won = np.flatnonzero(value == np.minimum.reduceat(value, starts)[own])
        first = won[np.append(True, own[won[1:]] != own[won[:-1]])]
        samples[k] = mix(hashes[first] + t[first].astype(np.int64).astype(np.uint64))
    return rows[starts], samples


@lru_cache(maxsize=1)
def _gamma_table() -> np.ndarray:
    """Gamma(2, 1) values at 65,536 evenly spaced quantiles."""
    x = np.linspace(0, 40, 2_000_001)
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def band_keys(texts: DataFrame, rarity: np.ndarray, bands: int, band_rows: int) -> DataFrame:
    """(``id``, ``copy``, ``keys``): a key for each band; documents without words have none."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            hashes, rows, counts = _text_shingles(batch.column("text"))
            keys = np.zeros((batch.num_rows, bands), dtype=np.int64)
            lengths = np.zeros(batch.num_rows, dtype=np.int64)
            if len(hashes):
                own, samples = sample_shingles(hashes, rows, _weights(hashes, counts, rarity), bands * band_rows)
                joint = np.zeros((bands, len(own)), dtype=np.uint64)
                for k, sample in enumerate(samples):
                    joint[k % bands] = mix(joint[k % bands] * np.uint64(3) + sample)
                keys[own], lengths[own] = joint.T.astype(np.int64), bands
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), keys[lengths > 0].ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy"), lists], ["id", "copy", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "copy", "text").mapInArrow(sketch, f"id {kind}, copy string, keys array<long>")


def similar_pairs(pairs: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Keep the pairs whose texts (``text_a``, ``text_b``) are similar enough, without the texts."""
    names = pairs.drop("text_a", "text_b").columns

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", _SLICE), "text_b", _SLICE):
            sides = [_text_shingles(batch.column(c)) for c in ("text_a", "text_b")]
            hashes, rows, weights = (
                np.concatenate(x) for x in zip(*((h, r, _weights(h, n, rarity)) for h, r, n in sides))
            )
            order = np.lexsort((hashes, rows))
            hashes, rows, weights = hashes[order], rows[order], weights[order]
            shared = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
            common = np.bincount(rows[shared], np.minimum(weights[shared], weights[shared + 1]), batch.num_rows)
            total = np.bincount(rows, weights, batch.num_rows)
            alike = common >= similarity * (total - common) - 1e-9
            yield batch.select(names).filter(pa.array(alike))

    return pairs.mapInArrow(compare, pairs.select(names).schema)


def rare_shingles(members: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """A row for each of the rarest shingles of ``text``, up to just over ``1 - similarity`` of its weight.

    Texts without one in common share less than ``similarity`` of the weight of one of them.
    """
    names = members.drop("text").columns
    rank = -shingle_rarity(members)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            hashes, rows, counts = _text_shingles(batch.column("text"))
            order = np.lexsort((hashes, rank[_bucket(hashes)], rows))
            weights = _weights(hashes, counts, rarity).astype(np.float64)[order]
            hashes, rows = hashes[order], rows[order]
            total = np.bincount(rows, weights, batch.num_rows)
            before = np.cumsum(weights) - weights - (np.cumsum(total) - total)[rows]
            rare = np.flatnonzero(before <= (1 - similarity + 1e-6) * total[rows])
            kept = batch.select(names).take(pa.array(rows[rare]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(hashes[rare].view(np.int64))], [*names, "shingle"])

    schema = members.select(*names, F.lit(0).cast("long").alias("shingle")).schema
    return members.mapInArrow(choose, schema)


def rare_pairs(members: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """All pairs of different classes that share a group and a rare shingle.

    ``members`` has (``id``, ``class``, ``groups``, ``text``).  A shingle of many documents
    is dealt out as pairs of blocks, so no task gets all of its pairs.
    """
    found = freeze(rare_shingles(members, rarity, similarity))
    holders = found.groupBy("shingle").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    mixed = freeze(holders.where("low < high").select("shingle", "blocks"))
    dealt = (
        join_dimension(found, mixed, ["shingle"], "inner")
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "class", "groups", "own", "shingle", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))
    )
    others = dealt.toDF("other", "other_class", "other_groups", "other_own", "shingle", "i", "j")
    # Members of one block meet only where it is paired with itself.
    return (
        dealt.join(others, ["shingle", "i", "j"])
        .where((F.col("id") < F.col("other")) & (F.col("class") != F.col("other_class")))
        .where((F.col("own") != F.col("other_own")) | (F.col("i") == F.col("j")))
        .where(F.arrays_overlap("groups", "other_groups"))
        .select("id", "other", F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b"))
        .distinct()
    )


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join linked classes, each under its smallest name.

    ``classes`` has (``id``, ``class``), ``links`` has pairs of classes (``a``, ``b``).
    Every member of a class moves with it, also those that no link names.
    """
    both = freeze(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = both.select("a", F.col("a").alias("name")).distinct()
    while True:
        least = both.join(names.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        moved = freeze(
            names.join(least, "a").select("a", F.least("name", "near").alias("name"), (F.col("near") < F.col("name")).alias("moved"))
        )
        names = moved.select("a", "name")
        if moved.where("moved").isEmpty():
            break
    merged = join_dimension(classes, names.withColumnRenamed("a", "class"), ["class"])
    return freeze(merged.select("id", F.coalesce("name", "class").alias("class")))


def mixed_members(shared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(``id``, ``class``, ``groups``, ``text``) of the documents whose groups hold several classes."""
    grouped = shared.join(classes, "id")
    mixed = grouped.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = grouped.join(mixed.select("band", "key"), ["band", "key"])
    members = rest.groupBy("id", "class").agg(F.collect_list(F.xxhash64("band", "key")).alias("groups"))
    return freeze(members.join(texts, "id"))


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``copy_id``, the smallest id with the same text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.md5(text.cast("binary")).alias("copy"))
    rarity = shingle_rarity(texts)
    sketches = freeze(band_keys(texts, rarity, bands, band_rows))
    firsts = sketches.groupBy("copy").agg(F.min("id").alias("id"), F.min_by("keys", "id").alias("keys"))
    members = firsts.select("id", F.posexplode("keys").alias("band", "key"))
    groups = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(groups, ["band", "key"])
    # The documents that share many bands with many others lie in the middle of their groups.
    centrality = shared.groupBy("id").agg(F.sum("n").alias("central"))
    shared = freeze(shared.select("id", "band", "key").join(centrality, "id"))
    classes = freeze(centrality.select("id", F.col("id").alias("class")))
    candidates = freeze(join_dimension(texts.select("id", "text"), classes.select("id"), ["id"], "inner"))

    def linked(pairs: DataFrame) -> DataFrame:
        with_texts = pairs.join(candidates.toDF("id", "text_a"), "id").join(candidates.toDF("other", "text_b"), "other")
        return freeze(similar_pairs(with_texts, rarity, similarity).select("a", "b").distinct())

    for turn in range(LEADER_ROUNDS):
        leaders = 1 if turn == 0 else LATER_LEADERS
        draw, tie = (F.xxhash64(c, "key", F.lit(turn)) for c in ("class", "id"))
        order = F.struct(draw, tie, "id") if turn else F.struct("central", F.xxhash64("id", "band"))
        chosen = [
            F.max_by(F.struct("id", "class"), F.when(F.pmod(draw, F.lit(leaders)) == k, order)) for k in range(leaders)
        ]
        grouped = shared.join(classes, "id")
        led = grouped.groupBy("band", "key").agg(
            F.array_compact(F.array(*chosen)).alias("leaders"), F.min("class").alias("low"), F.max("class").alias("high")
        )
        met = freeze(grouped.join(led.where("low < high").drop("low", "high"), ["band", "key"]))
        if met.isEmpty():
            break
        pairs = (
            met.select("id", "class", F.explode("leaders").alias("leader"))
            .where(F.col("class") != F.col("leader.class"))
            .select(
                F.least("id", "leader.id").alias("id"),
                F.greatest("id", "leader.id").alias("other"),
                F.least("class", "leader.class").alias("a"),
                F.greatest("class", "leader.class").alias("b"),
            )
            .distinct()
        )
        links = linked(pairs)
        # A leader has met the whole group, so the rest goes on without it.
        shared = met.where(~F.array_contains("leaders.id", F.col("id"))).select("id", "band", "key", "central")
        classes = merge_classes(classes, links)
    else:
        classes = merge_classes(classes, linked(rare_pairs(mixed_members(shared, classes, candidates), rarity, similarity)))

    by_copy = firsts.select("copy", F.col("id").alias("copy_id"))
    named = by_copy.join(classes.withColumnRenamed("id", "copy_id"), "copy_id", "left")
    return sketches.select("id", "copy").join(named, "copy").select(
        F.col("id").alias(id_column), F.coalesce("class", "copy_id").alias("class_id"), "copy_id"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
