"""Which station is nearest to a call, exactly and without comparing all pairs.

Every cell of the grid lists the stations that can be nearest to a point in it.  A
station can be nearest only if it is no farther from the cell's centre than the
station nearest to the centre, plus twice the way from the centre to a corner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirengrid.functions.geodesy import great_circle_km
from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.operators.joins import freeze, join_dimension
from sirengrid.operators.zoning import assign_zone

# Distances that differ by less (one millimetre) are equal.
SAME_KM = 1e-6


def candidate_stations(stations: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """(``zone``, ``candidates``): the stations that can be nearest to a point of each cell.

    Its size is bounded by the grid: a row per cell, most with a few stations.
    """
    zones = F.explode(F.sequence(F.lit(0), F.lit(grid.zones - 1))).alias("zone")
    placed = stations.select("station_id", "latitude", "longitude", zones)
    lat, lon, half = grid.centre_lat("zone"), grid.centre_lon("zone"), grid.cell / 2
    corners = [great_circle_km(lat, lon, lat + F.lit(up * half), lon + F.lit(half)) for up in (1, -1)]
    measured = placed.withColumns(
        {"km": great_circle_km(lat, lon, F.col("latitude"), F.col("longitude")), "reach": F.greatest(*corners)}
    )
    least = F.min("km").over(Window.partitionBy("zone"))
    near = measured.withColumn("least", least).where(F.col("km") <= F.col("least") + 2 * F.col("reach") + 10 * SAME_KM)
    return near.groupBy("zone").agg(F.collect_list(F.struct("station_id", "latitude", "longitude")).alias("candidates"))


def nearest_stations(points: DataFrame, stations: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``nearest_id`` and ``nearest_km`` to points (``latitude``, ``longitude``, ``zone``) inside the grid."""
    listed = join_dimension(points, freeze(candidate_stations(stations, grid)), ["zone"], "inner")
    distance = lambda s: great_circle_km(F.col("latitude"), F.col("longitude"), s["latitude"], s["longitude"])
    measured = listed.withColumn(
        "candidates", F.transform("candidates", lambda s: F.struct(s["station_id"].alias("station_id"), distance(s).alias("km")))
    )
    least = measured.withColumn("nearest_km", F.array_min(F.transform("candidates", lambda s: s["km"])))
    tied = F.filter("candidates", lambda s: s["km"] <= F.col("nearest_km") + SAME_KM)
    chosen = least.withColumn("nearest", F.array_min(tied))
    return chosen.select(*points.columns, F.col("nearest.station_id").alias("nearest_id"), F.col("nearest.km").alias("nearest_km"))


def sent_and_nearest(runs: DataFrame, raw_calls: DataFrame, stations: DataFrame, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """``runs`` (``cad_evnt_id``, ``station_id`` and others) to calls inside the grid, with the
    nearest station, its distance, and how much farther away the sender is (``extra_km``)."""
    stations = freeze(stations.select("station_id", "latitude", "longitude"))
    calls = assign_zone(raw_calls.select("cad_evnt_id", "latitude", "longitude"), grid).dropDuplicates(["cad_evnt_id"])
    sent = runs.join(nearest_stations(calls, stations, grid).drop("zone"), "cad_evnt_id")
    senders = stations.toDF("station_id", "sender_lat", "sender_lon")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("sender_lat"), F.col("sender_lon"))
    return join_dimension(sent, senders, ["station_id"], "inner").select(
        *runs.columns, "nearest_id", "nearest_km", (km - F.col("nearest_km")).alias("extra_km")
    )


def coverage(counted_runs: DataFrame) -> DataFrame:
    """Per station that is nearest or sent: near, own and away runs, and the mean extra way of its near runs.

    ``counted_runs`` has ``runs`` with one call, sender and nearest station.
    """
    runs, same = F.col("runs"), F.col("station_id") == F.col("nearest_id")
    none = F.lit(0).cast("long")
    as_nearest = F.struct(
        F.col("nearest_id").alias("station_id"), runs.alias("near"), F.when(same, runs).otherwise(none).alias("own"),
        none.alias("away"), (runs * F.col("extra_km")).alias("km"),
    )
    as_sender = F.struct(
        F.col("station_id"), none.alias("near"), none.alias("own"), F.when(same, none).otherwise(runs).alias("away"), F.lit(0.0).alias("km")
    )
    return (
        counted_runs.select(F.inline(F.array(as_nearest, as_sender)))
        .groupBy("station_id")
        .agg(
            F.sum("near").alias("near_runs"),
            F.sum("own").alias("own_runs"),
            F.sum("away").alias("away_runs"),
            F.try_divide(F.sum("km"), F.sum("near")).alias("extra_km"),
        )
    )
