"""Linking crashes to the calls that report them: the nearest call in time.

Calls and crashes are merged in time order, so each crash sees the last call before
it and the first one after it.  A day in a busy zone is cut into slices that hold at
most one moment a second; what the neighbouring slices end and begin with is
handed on separately.  There is no range join, and no task holds a whole busy day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.parsing import response_minutes, us_date, wall_clock_seconds
from sirengrid.operators.crashes import crash_outcome
from sirengrid.operators.joins import freeze, join_dimension
from sirengrid.operators.zoning import assign_zone

VEHICLE_ACCIDENT = 1
SLICE_SECONDS = 900


def timed_crashes(reports: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Counted crashes, each once, with their zone and wall-clock second ``at`` (null if the time doesn't parse)."""
    dated = reports.dropDuplicates(["collision_id"]).withColumn("date", us_date("crash_date"))
    kept = dated.where(crash_outcome(grid, day=F.col("date")) == "kept")
    clock = F.col("crash_time").rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z")
    hour, minute = (F.split("crash_time", ":")[k].try_cast("int") for k in (0, 1))
    return kept.select(
        "collision_id",
        "date",
        grid.zone("latitude", "longitude").alias("zone"),
        "number_of_persons_injured",
        F.when(clock, F.unix_date("date").cast("long") * 86_400 + hour * 3600 + minute * 60).alias("at"),
    )


def accident_calls(raw: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Vehicle-accident calls inside the grid, each once, by the second ``at`` at which they came in."""
    accidents = assign_zone(raw.where(event_class("typ_desc") == VEHICLE_ACCIDENT), grid).dropDuplicates(["cad_evnt_id"])
    minutes = response_minutes("disp_ts", "arrivd_ts")
    return accidents.select(
        "cad_evnt_id",
        us_date(F.substring("add_ts", 1, 10)).alias("date"),
        "zone",
        wall_clock_seconds("add_ts").alias("at"),
        F.when(minutes > 0, minutes).alias("response_time_in_minutes"),
    ).where("at IS NOT NULL")


def match_nearest_call(crashes: DataFrame, calls: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add the call nearest in time of the same date and zone, and ``gap_seconds`` from the crash to it.

    Of equally near calls, the earlier one is taken, then the one with the lower id.
    """
    place = ["date", "zone"]
    call = F.struct("at", "cad_evnt_id", "response_time_in_minutes")
    # One call and one crash stand for all of their second.
    moments = calls.groupBy(*place, "at").agg(F.min(call).alias("call"), F.lit(False).alias("crash"))
    asked = crashes.where("at IS NOT NULL").groupBy(*place, "at").agg(F.lit(None).cast(moments.schema["call"].dataType).alias("call"), F.lit(True).alias("crash"))
    events = moments.union(asked).withColumn("slice", F.floor(F.col("at") / slice_seconds))
    within = Window.partitionBy(*place, "slice")
    near = events.withColumns(
        {"before": F.max("call").over(within.orderBy("at")), "after": F.min("call").over(within.orderBy(F.desc("at")))}
    )
    # The calls next to each slice, from the slices around it.
    ends = events.groupBy(*place, "slice").agg(F.min("call").alias("first"), F.max("call").alias("last"))
    around, others = Window.partitionBy(*place), (Window.unboundedPreceding, -1)
    ends = ends.select(
        *place,
        "slice",
        F.max("last").over(around.orderBy("slice").rowsBetween(*others)).alias("earlier"),
        F.min("first").over(around.orderBy(F.desc("slice")).rowsBetween(*others)).alias("later"),
    )
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    nearer = F.when(after.isNull() | (F.col("at") - before["at"] <= after["at"] - F.col("at")), before).otherwise(after)
    matches = near.where("crash").join(ends, [*place, "slice"]).select(*place, "at", nearer.alias("call"))
    found = join_dimension(crashes, freeze(matches), [*place, "at"])
    return found.select(
        *crashes.columns,
        F.col("call.cad_evnt_id"),
        (F.col("call.at") - F.col("at")).alias("gap_seconds"),
        F.col("call.response_time_in_minutes"),
    )
