"""Cleaning and labelling of the raw dispatch export.

A call is usable when its incident date, description, dispatch and arrival
times and position are all present and parse.  Its label is the whole
number of minutes from dispatch to arrival.  ``call_outcome`` names the first
rule a row fails, so the drop accounting, the quarantine table and the
labelled calls all come from the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.parsing import us_date, wall_clock_seconds

# Drop reasons in the order they are tested; "kept" rows reach the feature frame.
CALL_REASONS = ("missing", "not_positive", "outside_grid", "too_slow", "kept")

# Labels are whole minutes strictly between 0 and this limit.
SLOW_LIMIT_MINUTES = 10

# What labelling reads of the raw export.
RAW_LABEL_COLUMNS = ("cad_evnt_id", "incident_date", "typ_desc", "disp_ts", "arrivd_ts", "latitude", "longitude")

LABELLED_COLUMNS = (
    "cad_evnt_id",
    "incident_date",
    "typ_desc",
    "latitude",
    "longitude",
    "response_time_in_minutes",
)


def _present_coordinate(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add the parsed incident date and wall-clock dispatch and arrival times.

    Each text field is parsed exactly once into its own column; the label and
    the drop reasons are then cheap expressions over those columns, which keeps
    the generated code small and fast.
    """
    return raw.withColumns(
        {
            "_incident": us_date("incident_date"),
            "_dispatched": wall_clock_seconds("disp_ts"),
            "_arrived": wall_clock_seconds("arrivd_ts"),
        }
    )


def _complete() -> Column:
    ok = (
        F.col("_incident").isNotNull()
        & F.col("typ_desc").isNotNull()
        & F.col("_dispatched").isNotNull()
        & F.col("_arrived").isNotNull()
        & _present_coordinate(F.col("latitude"))
        & _present_coordinate(F.col("longitude"))
    )
    return F.coalesce(ok, F.lit(False))


def _minutes() -> Column:
    """Whole minutes from dispatch to arrival as a BIGINT, which placeholder years such as 9999 still fit."""
    gap = F.col("_arrived") - F.col("_dispatched")
    whole = F.floor(F.abs(gap) / F.lit(60))
    return F.when(gap >= 0, whole).otherwise(-whole)


def call_outcome(
    grid: DegreeGrid = DEFAULT_GRID, slow_limit: int = SLOW_LIMIT_MINUTES
) -> Column:
    """Name of the first rule a call fails, or ``kept`` (needs ``with_parsed_fields``)."""
    return (
        F.when(~_complete(), F.lit("missing"))
        .when(_minutes() <= 0, F.lit("not_positive"))
        .when(~grid.inside("latitude", "longitude"), F.lit("outside_grid"))
        .when(_minutes() >= slow_limit, F.lit("too_slow"))
        .otherwise(F.lit("kept"))
    )


def with_reason(raw: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Every raw call, unchanged, plus ``reason``: the first rule it fails."""
    return with_parsed_fields(raw).withColumn("reason", call_outcome(grid)).select(*raw.columns, "reason")


def with_outcome(raw: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Every raw call with ``reason`` and its whole-minute response (null when
    the call is incomplete), each field parsed once."""
    return with_parsed_fields(raw).withColumns(
        {"reason": call_outcome(grid), "response_time_in_minutes": F.when(_complete(), _minutes()).try_cast("int")}
    )


def incident_hour(time: str = "incident_time") -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` incident time; null for anything else."""
    c = F.col(time)
    hour = F.substring(c, 1, 2).try_cast("int")
    return F.when(c.rlike(r"^\d{2}:\d{2}:\d{2}$") & (hour <= 23), hour)


def label_calls(raw: DataFrame) -> DataFrame:
    """Labelled calls: complete rows with a positive whole-minute response.

    Repeated export rows stay repeated; the description is kept verbatim.

    Written as a flat map: each raw row yields a one-element array of its
    labelled row, or null when it is rejected, and ``inline`` expands it.  A
    plain filter on the parsed fields would be pushed below the projection
    that parses them, and Spark would then parse every field twice; here each
    field is parsed once.
    """
    return _labelled(with_parsed_fields(raw.select(*RAW_LABEL_COLUMNS)))


def _labelled(fields: DataFrame, *more: str) -> DataFrame:
    """The labelled rows among those with parsed fields, with ``more`` of their columns."""
    labelled = F.struct(
        F.col("cad_evnt_id").alias("cad_evnt_id"),
        F.col("_incident").alias("incident_date"),
        F.col("typ_desc").alias("typ_desc"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        _minutes().try_cast("int").alias("response_time_in_minutes"),
        *(F.col(c).alias(c) for c in more),
    )
    keep = _complete() & F.coalesce(_minutes() > 0, F.lit(False))
    # A null array (rejected row) expands to no rows.
    return fields.select(F.inline(F.when(keep, F.array(labelled))))


def recover_calls(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Labelled calls, each once, where a missing dispatch or arrival time is the earliest among the call's unit ``runs``.

    Times that are present are never replaced.  ``recovered`` tells whether one was missing and
    found.  Runs are reduced to one row per call before the join.
    """
    times = runs.groupBy("cad_evnt_id").agg(
        F.min(wall_clock_seconds("disp_ts")).alias("_first_sent"), F.min(wall_clock_seconds("arrivd_ts")).alias("_first_there")
    )
    calls = with_parsed_fields(raw.select(*RAW_LABEL_COLUMNS).dropDuplicates(["cad_evnt_id"]))
    pairs = (("_dispatched", "_first_sent"), ("_arrived", "_first_there"))
    found = [F.col(own).isNull() & F.col(other).isNotNull() for own, other in pairs]
    filled = calls.join(times, "cad_evnt_id", "left").withColumns(
        {"recovered": found[0] | found[1]} | {own: F.coalesce(own, other) for own, other in pairs}
    )
    return _labelled(filled, "recovered")


def reason_counts(with_reason: DataFrame, reasons: tuple[str, ...], column: str = "reason") -> DataFrame:
    """Rows per reason, every listed reason present (0 when it never occurs).

    The grouped input collapses to at most ``len(reasons)`` rows before the
    join, so the join side is a handful of rows.
    """
    spark = with_reason.sparkSession
    counted = with_reason.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], f"{column} string, _pos int")
    return (
        F.broadcast(order)
        .join(counted, column, "left")
        .select(column, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )
