"""Joins against dimension tables, broadcast only after a size check.

A broadcast copies a table to every executor, so it is only safe when the
table's size is known to be bounded.  ``join_dimension`` counts the
dimension rows first (callers pass a stored or checkpointed table, so the
count is cheap) and broadcasts under the limit.  Above it the join shuffles,
and the fact side is salted: each fact row gets a random salt in
``0..buckets-1`` and the dimension rows are replicated once per salt, so a
hot key (even a third of all facts) is spread over ``buckets`` tasks instead
of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for broadcasting a dimension table.  Two million narrow rows
# (a date key, a zone and a few numbers) is a few tens of megabytes per
# executor, well inside any executor's memory.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Salt buckets for the shuffle fallback: a hot key is split this many ways,
# and the (already large) dimension side is replicated this many times.
DEFAULT_SALT_BUCKETS = 16


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "left", buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Shuffle join that spreads every key over ``buckets`` partitions.

    The salt of a fact row is random: any salt finds the dimension row,
    because the dimension is replicated to every salt, so the result does not
    depend on it (a retried task may pick other salts and still joins
    correctly).  The replication uses ``explode``; no Cartesian product.
    """
    salted_facts = facts.withColumn("_salt", F.floor(F.rand(17) * buckets).cast("int"))
    salted_dim = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_facts.join(salted_dim, [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join facts to a keyed dimension table: broadcast when its checked row
    count allows, otherwise a salted shuffle join."""
    if dimension.count() <= max_broadcast_rows:
        return facts.join(F.broadcast(dimension), keys, how)
    return salted_join(facts, dimension, keys, how, buckets)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small derived tables that are counted and then joined: the
    upstream scan runs once, and a lost executor re-reads the checkpoint
    instead of recomputing the plan.
    """
    from sirengrid.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
