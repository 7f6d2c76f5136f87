"""Resumable tuning, importance, backtests and the accuracy report, with a small tuning grid."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sirengrid.operators.indexing import with_shuffled


def test_shuffled_values_are_used_as_often(spark):
    df = spark.range(500).select("id", (F.col("id") % 7).alias("a"), F.lit(3).alias("b"), (F.col("id") / 3).alias("c"))
    rows = with_shuffled(df, ["a", "b", "c"]).collect()
    for c in ("a", "b", "c"):
        assert Counter(r[c] for r in rows) == Counter(r[f"shuffled_{c}"] for r in rows)
    assert len({r.id for r in rows}) == 500 and all(r.a == r.id % 7 for r in rows)
    assert sum(r.c == r.shuffled_c for r in rows) < 50 and with_shuffled(df.limit(0), ["a"]).collect() == []
