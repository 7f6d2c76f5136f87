"""Cleaning crash reports and counting them per day and zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.parsing import us_date

# Drop reasons in the order they are tested; "kept" rows are counted.
CRASH_REASONS = ("missing", "before_2018", "zero_latitude", "outside_grid", "kept")

# Crashes before this date predate the call history and are not counted.
FIRST_CRASH_DATE = dt.date(2018, 1, 1)


def crash_outcome(
    grid: DegreeGrid = DEFAULT_GRID, first_date: dt.date = FIRST_CRASH_DATE, day: Column | None = None
) -> Column:
    """Name of the first rule a crash report fails, or ``kept``.

    ``day`` is the parsed crash date when the caller has already parsed it.
    """
    day = us_date("crash_date") if day is None else day
    missing = day.isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    return (
        F.when(missing, F.lit("missing"))
        .when(day < F.lit(first_date), F.lit("before_2018"))
        .when(F.col("latitude") == 0, F.lit("zero_latitude"))
        .when(~grid.inside("latitude", "longitude"), F.lit("outside_grid"))
        .otherwise(F.lit("kept"))
    )


def counted_crashes(crashes: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Crash reports that count: (date, zone) of every kept report.

    The null and range checks are written on the raw columns so the Parquet
    scan prunes to three columns and receives them as pushed filters; the
    date is parsed once into its own column.
    """
    present = F.col("crash_date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    parsed = crashes.select("crash_date", "latitude", "longitude").where(
        present & grid.bounding_box("latitude", "longitude")
    ).withColumn("date", us_date("crash_date"))
    kept = crash_outcome(grid, day=F.col("date")) == "kept"
    counted = F.struct(F.col("date").alias("date"), grid.zone("latitude", "longitude").alias("zone"))
    # Flat map (see label_calls): a kept report yields one row, others none,
    # and the date is parsed once rather than again in a pushed-down filter.
    return parsed.select(F.inline(F.when(kept, F.array(counted))))


def count_by_day_zone(kept: DataFrame) -> DataFrame:
    """``accident_count`` per (date, zone); pairs without crashes are absent.

    Partial counts are combined map-side, so the shuffle carries at most one
    row per (date, zone) per task, however many reports share a corner.
    """
    return kept.groupBy("date", "zone").agg(F.count(F.lit(1)).alias("accident_count"))
