"""The training table: enriched calls with same-day zone crash counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.operators.calls import SLOW_LIMIT_MINUTES
from sirengrid.operators.joins import DEFAULT_BROADCAST_ROWS, freeze, join_dimension


def join_crash_counts(
    calls: DataFrame, counts: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add ``accident_count`` for the call's date and zone, 0 when there were none.

    The counts have at most one row per day and zone.  They are broadcast
    when the checked row count allows; beyond it the join shuffles on
    (date, zone) with salted keys, so a hot day and zone is split over
    several tasks.
    """
    side = freeze(counts.select("date", "zone", "accident_count"))
    joined = join_dimension(calls, side, ["date", "zone"], "left", max_broadcast_rows)
    return joined.withColumn("accident_count", F.coalesce(F.col("accident_count"), F.lit(0)).cast("long"))


def build_feature_frame(enriched: DataFrame, counts: DataFrame, slow_limit: int = SLOW_LIMIT_MINUTES) -> DataFrame:
    """Enriched calls under the slow limit, with crash counts and an event class."""
    fast = enriched.where(F.col("response_time_in_minutes") < slow_limit)
    framed = join_crash_counts(fast, counts)
    return framed.withColumn("event_type_value", event_class("typ_desc"))


def scored_rows(frame: DataFrame) -> DataFrame:
    """Frame rows a model can score: rain and temperature both known."""
    return frame.where(F.col("prcp").isNotNull() & F.col("tavg").isNotNull())
