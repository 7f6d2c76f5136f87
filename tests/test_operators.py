"""Metrics, baselines, correlations, ordinals, folds and ranking."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sirengrid.operators.indexing import balanced_folds, with_ordinal


def test_ordinals_follow_global_order(spark):
    values = [f"v{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(6)
    got = {r.s: r.ordinal for r in with_ordinal(df, ["s"]).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


def test_balanced_folds(spark):
    df = spark.range(1003).repartition(5)
    sizes = [r["count"] for r in balanced_folds(df, 7).groupBy("fold").count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_salted_fallback_equals_broadcast_join_with_a_hot_key(spark):
    from collections import Counter

    from sirengrid.operators.joins import join_dimension

    # a third of the facts share one key; some keys have no dimension row
    facts = [(1, i) for i in range(300)] + [(k % 40, i) for k, i in zip(range(600), range(300, 900))]
    facts += [(99, 1000), (None, 1001)]
    dim = [(k, f"v{k}") for k in range(40)]
    f = spark.createDataFrame(facts, "k int, i int")
    d = spark.createDataFrame(dim, "k int, v string")
    broadcast = join_dimension(f, d, ["k"], "left", max_broadcast_rows=1000)
    salted = join_dimension(f, d, ["k"], "left", max_broadcast_rows=0, buckets=7)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "Generate" in plan
    assert Counter(map(tuple, broadcast.select("k", "i", "v").collect())) == Counter(
        map(tuple, salted.select("k", "i", "v").collect())
    )
    assert salted.count() == len(facts)


def test_crash_count_join_salted_path_matches(spark, tiny):
    from collections import Counter

    from sirengrid.operators.frame import join_crash_counts
    from sirengrid.plans import chain

    calls = chain.enriched_calls(spark, tiny, with_event_code=False)
    counts = chain.crash_counts(spark, tiny)
    cols = [*calls.columns, "accident_count"]
    broadcast = join_crash_counts(calls, counts).select(*cols)
    salted = join_crash_counts(calls, counts, max_broadcast_rows=0).select(*cols)
    assert Counter(map(tuple, broadcast.collect())) == Counter(map(tuple, salted.collect()))
