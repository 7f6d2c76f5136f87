"""Placing events on the degree grid and coding their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.operators.indexing import with_ordinal
from sirengrid.operators.joins import DEFAULT_BROADCAST_ROWS, freeze, join_dimension


def assign_zone(
    df: DataFrame,
    grid: DegreeGrid = DEFAULT_GRID,
    lat: str = "latitude",
    lon: str = "longitude",
    zone: str = "zone",
) -> DataFrame:
    """Keep rows inside the grid and add their zone id.

    A point-in-cell test for a regular lattice is arithmetic, so this is a
    filter plus a projection: no spatial join and no shuffle.
    """
    return df.where(grid.bounding_box(lat, lon)).where(grid.inside(lat, lon)).withColumn(zone, grid.zone(lat, lon))


def add_zone_centre(df: DataFrame, grid: DegreeGrid = DEFAULT_GRID, zone: str = "zone") -> DataFrame:
    """Add ``zone_lat`` and ``zone_lon``, the centre of each row's cell."""
    return df.withColumns({"zone_lat": grid.centre_lat(zone), "zone_lon": grid.centre_lon(zone)})


def grid_cells(spark, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """One row per grid cell: zone id, row and column, bounds and centre.

    Built from ``spark.range`` over the zone ids, so it is generated on the
    executors like any other table.
    """
    zone = F.col("id").cast("int")
    cells = spark.range(grid.zones).select(zone.alias("zone"))
    return cells.select(
        "zone",
        grid.zone_row("zone").alias("row_index"),
        grid.zone_column("zone").alias("column_index"),
        (F.lit(grid.west) + grid.zone_column("zone") * F.lit(grid.cell)).alias("west"),
        (F.lit(grid.west) + (grid.zone_column("zone") + 1) * F.lit(grid.cell)).alias("east"),
        (F.lit(grid.north) - grid.zone_row("zone") * F.lit(grid.cell)).alias("north"),
        (F.lit(grid.north) - (grid.zone_row("zone") + 1) * F.lit(grid.cell)).alias("south"),
        grid.centre_lat("zone").alias("centre_lat"),
        grid.centre_lon("zone").alias("centre_lon"),
    )


def description_vocabulary(calls: DataFrame, column: str = "typ_desc") -> DataFrame:
    """Distinct descriptions with their call counts and 0-based code.

    Codes follow ascending Unicode code-point order of the exact text (Spark
    compares strings by their UTF-8 bytes, which orders code points).  The
    grouping combines counts map-side, so a skewed description costs one
    partial count per task, and the ordinals are computed in parallel.
    """
    counted = (
        calls.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    coded = with_ordinal(counted, [F.col(column).asc()], "event_code")
    return coded.select(column, F.col("event_code").cast("int"), F.col("calls").cast("long"))


def attach_event_code(
    calls: DataFrame,
    vocabulary: DataFrame,
    column: str = "typ_desc",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``event_code`` from a vocabulary (left join; unknown text gets null).

    Broadcast under the row limit; above it a salted shuffle join, so a
    description shared by a large share of calls is split over several tasks.
    """
    vocab = freeze(vocabulary.select(column, "event_code"))
    return join_dimension(calls, vocab, [column], "left", max_broadcast_rows)


def zone_labelled_calls(
    labelled: DataFrame,
    vocabulary: DataFrame | None,
    grid: DegreeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Zoned calls: labelled calls inside the grid with zone, centre and day of year.

    ``vocabulary`` supplies ``event_code``; pass ``None`` to leave the code out
    (jobs that never read it skip the vocabulary pass).
    """
    zoned = add_zone_centre(assign_zone(labelled, grid), grid).withColumnRenamed("incident_date", "date")
    zoned = zoned.withColumn("day_of_year", F.dayofyear("date").cast("int"))
    columns = [
        "cad_evnt_id",
        "date",
        "typ_desc",
        "latitude",
        "longitude",
        "response_time_in_minutes",
    ]
    tail = ["zone", "day_of_year", "zone_lat", "zone_lon"]
    if vocabulary is None:
        return zoned.select(*columns, *tail)
    coded = attach_event_code(zoned, vocabulary)
    return coded.select(*columns, "event_code", *tail)
