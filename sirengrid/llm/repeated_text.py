"""Remove text that also stands elsewhere: every byte inside a string of 200 bytes that starts at a second place.

Each window of 200 bytes is filed under its anchor, the 32-byte gram in it with the
smallest hash, so equal windows have equal anchors wherever they stand.  Neighbouring
windows with one anchor form a stretch.  Only stretches whose anchor occurs twice
or more can repeat; equal ones are combined and counted.  The stretches of an anchor
then meet in one suffix array of limited size, and windows with a common
prefix of 200 bytes are repeats.  Anchors with too many different stretches for one
array (a passage that many texts quote, each time in other words) are filed
again under longer grams, until they fit.

Matches never cross documents.  Null and empty texts have nothing to remove.  Copies
of a row repeat each other, so both lose their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table, slices
from sirengrid.llm.shingles import column_bytes, hash_runs
from sirengrid.llm.suffix_array import shares_prefix, suffix_array
from sirengrid.operators.joins import freeze, join_dimension

LENGTH = 200
GRAM = 32

# Windows hashed at a time, the text of one suffix array, and the most stretches of one anchor.
BLOCK = 1 << 21
ARRAY_BYTES = 1_000_000
STRETCHES = 2_000

# Windows of a crowded anchor that stay together: fewer each time, at last one.
FINER = (24, 4, 1)

_STRETCH = "anchor long, stretch long, lead int, size int"


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_stretches(raw: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: first window, number of windows, bytes from there to the anchor, and hashes of anchor and text."""
    edges = np.zeros(len(raw) + 1, dtype=np.int8)
    whole = np.diff(offsets) >= length
    np.add.at(edges, offsets[:-1][whole], 1)
    np.add.at(edges, offsets[1:][whole] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))
    if not len(windows):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    places = np.arange(len(raw) - gram + 1)
    grams = hash_runs(raw, places, places + gram)
    low = np.uint64((1 << 24) - 1)  # the place in the block decides between equal hashes
    anchor = (least_in_windows((grams & ~low) | places.astype(np.uint64), length - gram + 1) & low).astype(np.int64)[windows]
    starts = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(windows) != 1)))
    first, size = windows[starts], np.diff(np.append(starts, len(windows)))
    text = hash_runs(raw, first, first + size + length - 1)
    return first, size, anchor[starts] - first, grams[anchor[starts]].view(np.int64), text.view(np.int64)


def anchored_stretches(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(``id``, ``start``, ``anchor``, ``stretch``, ``lead``, ``size``) of all windows in ``texts`` (``id``, ``text``)."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            raw, offsets = column_bytes(batch.column("text"))
            for low in range(0, max(len(raw) - length + 1, 0), BLOCK):
                part = raw[low : low + BLOCK + length - 1]
                first, size, lead, anchor, text = find_stretches(part, np.clip(offsets - low, 0, len(part)), length, gram)
                row = np.searchsorted(offsets, first + low, side="right") - 1
                columns = [first + low - offsets[row], anchor, text, lead.astype(np.int32), size.astype(np.int32)]
                ids = batch.column("id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "start", "anchor", "stretch", "lead", "size"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {kind}, start long, {_STRETCH}")


def stretch_texts(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Cut the bytes of the ``wanted`` stretches (``id``, ``start`` and others) out of their texts."""
    names = [c for c in wanted.columns if c not in ("id", "start")]
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("start", *names)).alias("wanted"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            raw, offsets = column_bytes(batch.column("text"))
            rows, found = pc.list_parent_indices(batch.column("wanted")).to_numpy(), batch.column("wanted").flatten()
            columns = dict(zip([f.name for f in found.type], found.flatten()))
            first = offsets[rows] + columns["start"].to_numpy()
            ends = first + columns["size"].to_numpy() + length - 1
            whole = raw.tobytes()
            own = pa.array([whole[a:b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(columns[n] for n in names), own], [*names, "text"])

    schema = wanted.select(*names, F.lit(b"").alias("text")).schema
    return texts.join(lists, "id").select("text", "wanted").mapInArrow(cut, schema)


def repeats_in_arrays(stretches: DataFrame, length: int) -> DataFrame:
    """(``anchor``, ``stretch``, ``low``, ``high``): the ranges of windows in each stretch that stand at two places or more.

    ``stretches`` has (``anchor``, ``stretch``, ``n``, ``text``), each text once, with the number of its places.
    """
    size = stretches.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = stretches.select("anchor", "stretch", "n", "text").repartition(1 + size // ARRAY_BYTES, "anchor")

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        lengths = np.array([len(text) for *_, text in rows])
        ends = np.cumsum(lengths + 1)
        # Each text ends with a 1, and the array with a 0.
        symbols = np.ones(ends[-1] + 1, dtype=np.int16)
        inside = np.ones(len(symbols), dtype=bool)
        inside[ends - 1] = inside[-1] = False
        symbols[inside] = np.frombuffer(b"".join(text for *_, text in rows), np.uint8) + np.int16(2)
        symbols[-1] = 0
        array = suffix_array(symbols)
        like_last = shares_prefix(symbols, array, length)[array]
        # A window with 200 bytes left in its text can only share them with other such windows.
        repeated = np.zeros(len(symbols), dtype=bool)
        repeated[array] = like_last | np.append(like_last[1:], False)
        begins = ends - 1 - lengths
        row = np.repeat(np.arange(len(rows)), lengths - length + 1)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths - length + 1) - (lengths - length + 1), lengths - length + 1)
        held = repeated[begins[row] + place] | (np.array([n for _, _, n, _ in rows]) > 1)[row]
        row, place = row[held], place[held]
        starts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(place) != 1))[: len(row)])
        last = np.append(starts[1:], len(row)) - 1
        keys = [pa.array([rows[r][k] for r in row[starts].tolist()], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [*keys, pa.array(place[starts].astype(np.int32)), pa.array(place[last[: len(starts)]].astype(np.int32) + 1)],
            ["anchor", "stretch", "low", "high"],
        )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield compare(rows)

    return dealt.sortWithinPartitions("anchor").mapInArrow(search, "anchor long, stretch long, low int, high int")


def repeated_windows(stretches: DataFrame, length: int, most: int = STRETCHES, finer: tuple[int, ...] = FINER) -> DataFrame:
    """As :func:`repeats_in_arrays`, for any number of stretches of one anchor."""
    crowded = freeze(stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > most).select("anchor"))
    if not finer or crowded.isEmpty():
        return repeats_in_arrays(stretches, length)
    width = finer[0]
    found = repeats_in_arrays(stretches.join(F.broadcast(crowded), "anchor", "left_anti"), length)
    # Windows are dealt into cells by their distance from the anchor.  All windows of a cell share the
    # text from the last one's start to the first one's end, which becomes their new anchor.
    cells = F.sequence(F.floor(-F.col("lead") / width), F.floor((F.col("size") - 1 - F.col("lead")) / width))
    dealt = stretches.join(F.broadcast(crowded), "anchor").withColumn("cell", F.explode(cells))
    low = F.greatest(F.lit(0), F.col("lead") + F.col("cell") * width).cast("int")
    high = F.least(F.col("size"), F.col("lead") + (F.col("cell") + 1) * width).cast("int")
    core = F.substring("text", (F.col("lead") + (F.col("cell") + 1) * width).cast("int"), F.lit(length - width + 1))
    parts = dealt.withColumns({"low": low, "high": high}).select(
        F.col("anchor").alias("own_anchor"), F.col("stretch").alias("own_stretch"), "low", "n",
        F.xxhash64("anchor", "cell", core).alias("anchor"),
        (F.col("lead") - F.col("low")).cast("int").alias("lead"), (F.col("high") - F.col("low")).cast("int").alias("size"),
        F.substring("text", F.col("low") + 1, F.col("high") - F.col("low") + length - 1).alias("text"),
    )
    parts = freeze(parts.withColumn("stretch", F.xxhash64("text", "lead")))
    distinct = parts.groupBy("anchor", "stretch", "lead", "size").agg(F.sum("n").alias("n"), F.first("text").alias("text"))
    inner = freeze(repeated_windows(freeze(distinct), length, most, finer[1:])).toDF("anchor", "stretch", "from", "to")
    back = join_dimension(parts.select("own_anchor", "own_stretch", "low", "anchor", "stretch"), inner, ["anchor", "stretch"], "inner")
    return found.union(
        back.select("own_anchor", "own_stretch", (F.col("low") + F.col("from")).cast("int"), (F.col("low") + F.col("to")).cast("int"))
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, most: int = STRETCHES) -> DataFrame:
    """(``id``, ``spans``): the ranges of windows in each text that stand at two places or more, for texts that have any."""
    found = anchored_stretches(texts, length, gram)
    twice = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("anchor")
    likely = freeze(join_dimension(found, freeze(twice), ["anchor"], "inner"))
    counted = likely.groupBy("anchor", "stretch", "lead", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start")).alias("sample")
    )
    wanted = counted.select("sample.id", "sample.start", "anchor", "stretch", "lead", "size", "n")
    stretches = freeze(stretch_texts(texts, wanted, length))
    repeats = freeze(repeated_windows(stretches, length, most))
    places = join_dimension(likely.select("id", "start", "anchor", "stretch"), repeats, ["anchor", "stretch"], "inner")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return places.groupBy("id").agg(F.collect_list(span).alias("spans"))


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, gram: int = GRAM, most: int = STRETCHES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, the ``removed`` byte ranges, and the ``kept`` bytes.

    What is kept is binary, as a repeat may begin or end within a character.
    """
    plain = docs.select(F.col(id_column).alias("own"), F.col(text_column).alias("text"))
    # Ids may be null or repeated, so rows get numbers of their own, stored with the texts.
    texts = freeze(plain.withColumn("id", F.monotonically_increasing_id()))
    found = texts.join(repeated_spans(texts.select("id", "text"), length, gram, most), "id", "left")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            raw, offsets = column_bytes(batch.column("text"))
            kept, removed = [], []
            for start, end, spans in zip(offsets.tolist(), offsets[1:].tolist(), batch.column("spans").to_pylist()):
                ranges = []
                for span in sorted(spans or [], key=lambda s: s["low"]):
                    if ranges and span["low"] <= ranges[-1]["end"]:
                        ranges[-1]["end"] = max(ranges[-1]["end"], span["high"] + length - 1)
                    else:
                        ranges.append({"start": span["low"], "end": span["high"] + length - 1})
                edges = [0, *(edge for own in ranges for edge in (own["start"], own["end"])), end - start]
                kept.append(b"".join(raw[start + a : start + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                removed.append(ranges)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("own"), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_bytes", "removed", "kept"])

    own = plain.schema["own"].dataType.simpleString()
    return found.select("own", "text", "spans").mapInArrow(
        remove, f"`{id_column}` {own}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without text that also stands elsewhere: counts and a digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
