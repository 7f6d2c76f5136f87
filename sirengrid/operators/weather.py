"""Daily weather: one row per date from several stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.parsing import iso_date
from sirengrid.operators.joins import DEFAULT_BROADCAST_ROWS, freeze, join_dimension


def mean_temperature(tmin: str = "tmin", tmax: str = "tmax"):
    """Midpoint of the daily minimum and maximum; null if either is missing."""
    return (F.col(tmin) + F.col(tmax)) / F.lit(2.0)


def daily_weather(weather: DataFrame) -> DataFrame:
    """Reduce station rows to one row per date.

    Exact repeats count once; every station weighs the same.  ``prcp`` is
    the mean of the stations' rain, ``tavg`` the mean of their
    (tmin + tmax) / 2 (the reported mean is mostly absent and is ignored),
    and ``stations`` the number of stations reporting that day.
    """
    parsed = weather.dropDuplicates().select(
        iso_date("date").alias("date"),
        F.col("station"),
        F.col("prcp"),
        mean_temperature().alias("_tmid"),
    )
    return (
        parsed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.avg("prcp").alias("prcp"),
            F.avg("_tmid").alias("tavg"),
            F.count_distinct("station").cast("int").alias("stations"),
        )
    )


def join_weather(
    calls: DataFrame, daily: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Attach ``prcp`` and ``tavg`` of each call's date; days without weather give nulls.

    ``daily`` has one row per date, so every call appears exactly once.  It is
    checkpointed, counted and broadcast when small (a date-keyed table grows by
    one row a day), so the call rows are never shuffled for this join; a
    larger table falls back to a salted shuffle join.
    """
    side = freeze(daily.select("date", "prcp", "tavg"))
    return join_dimension(calls, side, ["date"], "left", max_broadcast_rows)
