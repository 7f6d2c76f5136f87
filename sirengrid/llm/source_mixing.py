"""Mix document sources to target shares of words, by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  The
rates are the closest to one copy each, in relative entropy, that give every
source its target number of words and no document more than ``max_copies``.
The optimum has the form ``min(max_copies, exp(tilt * size))`` with one tilt for
each source, the root of the dual's gradient.  Newton steps find all tilts at
once; a bracket around each root catches steps that overshoot.  The steps sum
over a table of distinct (source, size) pairs, not over the documents.

Rates then become whole copies.  Documents of a source are ordered by size and
the fractions of their rates carried forward, so that rounding errors cancel
between documents of like size.  Large sources are split into blocks by document
id, each rounded for itself, so no source has to fit in one task.  In the end
each source gets or loses a copy of the one document that brings it closest to
its target.

Null sources form one source, ordered last.  Null and empty texts have size 0
and stay in the result, with one copy and no words.  An empty table gives an
empty mix.  Equal inputs give equal mixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table
from sirengrid.operators.joins import freeze, join_dimension

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 40
BLOCK_ROWS = 20_000
BROADCAST_SOURCES = 100_000
_UNIT = 1_000_000  # fractions of copies are whole millionths, so that sums are exact


def source_targets(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """One row per source: its documents, size, and target.

    Sources in code-point order take the weights in turn and share the total
    size by them.  A target stops at ``max_copies`` times its source's size, and
    the others share what it leaves by weight.  So the targets are
    ``min(max_copies * size, level * weight)`` with one common level, which
    sources in the order of ``size / weight`` reach one after the other.
    """
    by_source = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = by_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    # The level if all earlier sources are full and this one and later ones aren't.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # It holds from the first source on that stays below its limit.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("ratio", "source", "level"))
    open_level = F.min(fits).over(everything)["level"]
    return (
        weighted.withColumn("level", level)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("open", open_level)
        .withColumn("target", F.least("most", F.coalesce(F.col("open") * F.col("weight"), F.col("most"))))
        .select("source", "docs", "source_size", "target")
    )


def _rate(tilt: Column, x: Column, max_copies: int) -> Column:
    """exp(tilt * x), up to the limit; the exponent is cut where exp would overflow."""
    return F.least(F.lit(float(max_copies)), F.exp(F.least(tilt * x, F.lit(50.0))))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _newton_step(state: Column, pairs: Column, mean_size: Column, target: Column, max_copies: int) -> Column:
    """One step for one source: sum its words and their slope over the (size, documents) pairs."""

    def add(sums: Column, pair: Column) -> Column:
        x = pair["size"] / mean_size
        words = pair["n"] * pair["size"] * _rate(state["tilt"], x, max_copies)
        slope = F.when(state["tilt"] * x < F.log(F.lit(float(max_copies))), words * x).otherwise(0.0)
        return F.struct((sums["words"] + words).alias("words"), (sums["slope"] + slope).alias("slope"))

    def move(sums: Column) -> Column:
        excess = sums["words"] - target
        low = F.when(excess <= 0, state["tilt"]).otherwise(state["low"])
        high = F.when(excess >= 0, state["tilt"]).otherwise(state["high"])
        newton = state["tilt"] - excess / F.nullif(sums["slope"], F.lit(0.0))
        tilt = F.when(newton.between(low, high), newton).otherwise((low + high) / 2)
        return F.struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"))

    zero = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))
    return _with(F.aggregate(pairs, zero, add), move)


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``mean_size`` and ``tilt`` to the targets, null for sources without words.

    A rate is the exponential of tilt times size over mean size.  Each source's
    equation has one unknown, so all sources take their steps side by side, each
    over its distinct sizes: as many as its longest text has words at most, for
    any number of documents.
    """
    pairs = sizes.where("size > 0").groupBy("source", F.col("size").cast("double").alias("size")).count()
    solved = (
        pairs.groupBy(F.col("source").alias("_source"))
        .agg(
            F.array_sort(F.collect_list(F.struct("size", F.col("count").cast("double").alias("n")))).alias("pairs"),
            (F.sum(F.col("size") * F.col("count")) / F.sum("count")).alias("mean_size"),
            F.min("size").alias("least_size"),
        )
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
    )
    highest = F.log(F.lit(float(max_copies))) * F.col("mean_size") / F.col("least_size")
    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), highest.alias("high"))
    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        start,
        lambda state, _: _newton_step(state, F.col("pairs"), F.col("mean_size"), F.col("target"), max_copies),
    )
    tilts = solved.select("_source", "mean_size", state["tilt"].alias("tilt"))
    return targets.join(tilts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _few(by_source: DataFrame) -> DataFrame:
    """Broadcast a stored table with a row per source if its checked size allows."""
    return F.broadcast(by_source) if by_source.count() <= BROADCAST_SOURCES else by_source


def round_copies(rated: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Turn ``rate`` into whole ``copies`` whose words add up to nearly the same for each source."""
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.ceil(F.col("docs") / block_rows))
    by_size = Window.partitionBy("source", "block").orderBy(F.col("size").desc(), F.xxhash64("doc_id"), "doc_id")
    carried = F.sum("part").over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = _UNIT // 2
    steps = F.floor((F.col("carried") + half) / _UNIT) - F.floor((F.col("carried") - F.col("part") + half) / _UNIT)
    return (
        rated.withColumn("block", block)
        .withColumn("units", F.round(F.col("rate") * _UNIT).cast("long"))
        .withColumn("part", F.col("units") % _UNIT)
        .withColumn("carried", carried)
        .withColumn("copies", F.floor(F.col("units") / _UNIT) + steps)
        .drop("block", "units", "part", "carried")
    )


def settle_sources(rounded: DataFrame, max_copies: int) -> DataFrame:
    """Add or take one copy of one document per source where that brings its words closer to the target."""
    missing = freeze(
        rounded.groupBy(F.col("source").alias("_source")).agg(
            (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
        )
    )
    null_safe = F.col("source").eqNullSafe(F.col("_source"))
    able = F.when(F.col("missing") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    left_over = F.abs(F.abs(F.col("missing")) - F.col("size"))
    choice = (
        rounded.join(_few(missing), null_safe)
        .where(able & (left_over < F.abs("missing")))
        .groupBy("_source")
        .agg(F.min_by(F.struct("doc_id", F.signum("missing").alias("step")), F.struct(left_over, "doc_id")).alias("c"))
        .select(F.col("c.doc_id").alias("doc_id"), F.col("c.step").cast("long").alias("step"))
    )
    return join_dimension(rounded, freeze(choice), ["doc_id"]).withColumn(
        "copies", F.col("copies") + F.coalesce("step", F.lit(0))
    ).drop("step")


def mix_sources(docs: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (its source's), ``rate`` and ``copies``."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = freeze(docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size")))
    targets = freeze(source_targets(sizes, weights, max_copies))
    solved = freeze(solve_tilts(sizes, targets, max_copies).withColumnRenamed("source", "_source"))
    rate = _rate(F.col("tilt"), F.col("size") / F.col("mean_size"), max_copies)
    rated = (
        sizes.join(_few(solved), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("rate", F.when(F.col("tilt").isNull(), 1.0).otherwise(rate))
        .drop("_source", "tilt", "mean_size")
    )
    return settle_sources(freeze(round_copies(rated)), max_copies).drop("docs")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
