"""Shuffle rows uniformly into shards of exact size.

The rows are dealt into blocks by a hash.  How many rows each block sends to each
shard is one draw from the multivariate hypergeometric distribution, the law of
these counts when a uniform permutation is cut into shards.  Given the counts,
each block permutes its rows and hands them out in that order, and each shard
permutes what it gets.  Together this is a uniform permutation, made without
sorting all rows in one place, and shard sizes differ by one row at most.

Only the number of rows per block reaches the Spark driver.  A shard is itself
permuted in cells (ranges of its random keys), so it may outgrow one task.

Rows that are equal in all key columns count as rows of their own; which of them
goes where can't be told apart.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table
from sirengrid.operators.joins import freeze, join_dimension

SHARDS = 40
BLOCK_ROWS = 1_000_000
LEAST_BLOCKS = 64
_EXACT_BELOW = 10**9  # numpy draws hypergeometric numbers for populations up to this


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, for populations of any size.

    Very large populations use the ratio of uniforms: points under the root of
    the density are accepted, with the density from log-gamma values.
    """
    if good + bad < _EXACT_BELOW:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    low, high = max(0, drawn - bad), min(good, drawn)
    share = good / (good + bad)
    spread = math.sqrt(drawn * share * (1 - share) * (good + bad - drawn) / (good + bad - 1) + 0.5)

    def log_density(k: int) -> float:
        parts = (k, good - k, drawn - k, bad - drawn + k)
        return -sum(math.lgamma(part + 1) for part in parts)

    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    top, width = log_density(mode), 1.7155277699214135 * spread + 0.8989161620588988
    while low < high:
        u, v = 1 - rng.random(), rng.random()
        k = math.floor(drawn * share + 0.5 + width * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= log_density(k) - top:
            return k
    return low


def communication_matrix(block_rows: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for block, rows in enumerate(block_rows):
        left, open_room = rows, sum(room)
        for shard in range(shards):
            open_room -= room[shard]
            sent = draw_hypergeometric(rng, room[shard], open_room, left) if left else 0
            matrix[block, shard] = sent
            room[shard] -= sent
            left -= sent
    return matrix


def shuffle_into_shards(rows: DataFrame, key_columns: Sequence[str], shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    They replace columns of these names.
    """
    rows = rows.drop("shard", "slot")
    spark, names = rows.sparkSession, rows.columns
    # Numbered names can't clash with those used below.
    columns = [f"c{number}" for number in range(len(names))]
    key_columns = [columns[names.index(key)] for key in key_columns]
    rows = rows.toDF(*columns)
    keys = [F.xxhash64(*key_columns, F.lit(f"{seed} {use}")) for use in ("block", "order", "slot")]
    keyed = freeze(rows.select("*", *(k.alias(n) for k, n in zip(keys, ("_block", "_order", "_key")))))
    blocks = LEAST_BLOCKS + keyed.count() // BLOCK_ROWS
    keyed = keyed.withColumn("_block", F.pmod("_block", F.lit(blocks)))
    counts = sorted((r["_block"], r["count"]) for r in keyed.groupBy("_block").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = spark.createDataFrame(
        [(block, ends.tolist()) for (block, _), ends in zip(counts, matrix.cumsum(axis=1))],
        "_block long, _ends array<long>",
    )

    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order", *key_columns))
    sent = join_dimension(keyed.withColumn("_place", place), bounds, ["_block"])
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_place")))
    cells = 1 + keyed.count() // (shards * BLOCK_ROWS)
    # The key's upper bits choose the cell, so cells follow each other in key order.
    cell = F.floor((F.col("_key") / 2.0**64 + 0.5) * cells)
    dealt = freeze(sent.select(*columns, "_key", shard.alias("shard"), F.least(cell, F.lit(cells - 1)).alias("_cell")))

    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = freeze(
        dealt.groupBy("shard", "_cell")
        .count()
        .select("shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key", *key_columns)) - 1
    return join_dimension(dealt.withColumn("_within", within), offsets, ["shard", "_cell"]).select(
        *columns, "shard", (F.col("_offset") + F.col("_within")).cast("long").alias("slot")
    ).toDF(*names, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, next to its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
