"""Distributed 0-based ordinals over a global sort order.

A window ``row_number()`` with no partition moves every row to one task.
Instead the rows are range-partitioned and sorted, each row is tagged with
its partition and its position inside the partition, and a table of
per-partition offsets (one row per partition, so its size is bounded by the
partition count) is broadcast back.  The result is exactly the rank a single
global sort would give, computed by all executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirengrid.operators.joins import freeze

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_RECORD_BITS = 33


def with_ordinal(df: DataFrame, order_by: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    Rows equal in the sort key get distinct consecutive ordinals.
    """
    columns = df.columns
    tagged = freeze(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + local).cast("long").alias(name)
    )


def balanced_folds(df: DataFrame, folds: int, name: str = "fold") -> DataFrame:
    """Assign every row to one of ``folds`` parts whose sizes differ by at most one.

    The fold is the row's ordinal in the order of a hash of all its columns,
    mod ``folds``, so the split does not follow the input's file order, and
    copies of a row spread over all folds.  The row's position breaks ties, so
    a row repeated many times is sorted by several tasks.
    """
    keyed = df.withColumn("_order", F.xxhash64(*[F.col(c) for c in df.columns])).withColumn(
        "_tie", F.monotonically_increasing_id()
    )
    indexed = with_ordinal(keyed, ["_order", "_tie"], "_ordinal")
    return indexed.withColumn(name, F.pmod(F.col("_ordinal"), F.lit(folds)).cast("int")).drop(
        "_order", "_tie", "_ordinal"
    )


def with_shuffled(df: DataFrame, columns: Sequence[str], seed: int = 41, prefix: str = "shuffled_") -> DataFrame:
    """Add a copy of each of ``columns`` whose values are dealt out anew among the rows, each used exactly as often.

    The rows are put in a random order once.  Each column then takes its value from a row a
    fixed way ahead in that order, another way for each column, so one shuffle moves all values.
    """
    row = F.monotonically_increasing_id()
    mixed = with_ordinal(df.withColumn("_tie", row).withColumn("_order", F.xxhash64("_tie", F.lit(seed))), ["_order", "_tie"], "_place")
    mixed = mixed.drop("_order", "_tie")
    rows = mixed.count()
    steps = [max(1, rows * (k + 1) // (len(columns) + 1)) for k in range(len(columns))]
    moved = [
        F.struct(F.pmod(F.col("_place") + step, F.lit(max(rows, 1))).alias("_place"), *(F.col(c) if c == own else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns))
        for own, step in zip(columns, steps)
    ]
    values = mixed.select(F.inline(F.array(*moved))).groupBy("_place").agg(*(F.max(c).alias(prefix + c) for c in columns))
    return mixed.join(values, "_place").drop("_place")
