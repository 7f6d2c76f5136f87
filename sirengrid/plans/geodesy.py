"""Geodesic study-area layouts around the named grid centres.

A centre's square of side ``side_km`` has its corners ``side / sqrt(2)`` km
from the centre at bearings 45, 135, 225 and 315 degrees.  The kilometre grid
lays ``side^2`` one-kilometre cells out from an anchor one kilometre north-west
of the square's south-east corner, row by row, so most cells fall south-east
of the square; each cell gets four geodesic corners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.geodesy import SQRT2, kilometre_offset_lon, with_destination
from sirengrid.sources.tables import read_grid_centres

# Corner names and their bearings from the centre, in output order.
CORNERS = (("NE", 45.0), ("SE", 135.0), ("SW", 225.0), ("NW", 315.0))

# Offset of geodesic_destination: 1,000 m on bearing 315 (north-west).
STEP_BEARING = 315.0
STEP_METRES = 1000.0
CELL_METRES = 1000.0


def geodesic_destination(
    spark: SparkSession, data_dir: str, bearing: float = STEP_BEARING, metres: float = STEP_METRES
) -> DataFrame:
    """Point reached from each centre by ``metres`` along ``bearing`` on WGS84."""
    centres = read_grid_centres(spark, data_dir).select("centre_id", "latitude", "longitude")
    moved = with_destination(centres, "latitude", "longitude", bearing, metres)
    return moved.select("centre_id", "dest_lat", "dest_lon").orderBy("centre_id")


def _squares(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_grid_centres(spark, data_dir)
        .where(F.col("side_km").isNotNull() & (F.col("side_km") > 0))
        .select("centre_id", "latitude", "longitude", F.col("side_km").cast("int").alias("side_km"))
    )


def square_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four geodesic corners (NE, SE, SW, NW) of each centre's square."""
    corners = F.array(*[F.struct(F.lit(n).alias("corner"), F.lit(b).alias("bearing"), F.lit(i).alias("_pos"))
                        for i, (n, b) in enumerate(CORNERS)])
    rows = _squares(spark, data_dir).select("*", F.explode(corners).alias("k")).select(
        "centre_id", "latitude", "longitude", "side_km", "k.*"
    )
    distance = F.col("side_km") * F.lit(1000.0) / F.lit(SQRT2)
    placed = with_destination(rows, "latitude", "longitude", "bearing", distance, "corner_lat", "corner_lon")
    return placed.select("centre_id", "corner", "corner_lat", "corner_lon").orderBy("centre_id", "corner")


def kilometre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``side^2`` one-kilometre cells per centre, each with its four geodesic corners."""
    squares = _squares(spark, data_dir)
    half_diagonal = F.col("side_km") * F.lit(1000.0) / F.lit(SQRT2)
    se = with_destination(squares, "latitude", "longitude", 135.0, half_diagonal, "se_lat", "se_lon")
    anchored = with_destination(se, "se_lat", "se_lon", STEP_BEARING, STEP_METRES, "anchor_lat", "anchor_lon")
    n = F.col("side_km")
    cells = anchored.select(
        "centre_id",
        "side_km",
        "anchor_lat",
        "anchor_lon",
        F.explode(F.sequence(F.lit(0), n * n - 1)).alias("cell"),
    )
    cells = cells.select(
        "centre_id",
        F.col("cell").cast("int").alias("cell"),
        (F.col("anchor_lat") - F.floor(F.col("cell") / n) / F.lit(111.0)).alias("cell_lat"),
        (F.col("anchor_lon") + kilometre_offset_lon(F.col("anchor_lat"), F.pmod(F.col("cell"), n).cast("double")))
        .alias("cell_lon"),
    )
    corner_distance = CELL_METRES / SQRT2
    for name, bearing in CORNERS:
        cells = with_destination(cells, "cell_lat", "cell_lon", bearing, corner_distance, f"{name}_lat", f"{name}_lon")
    corners = F.array(
        *[F.struct(F.col(f"{name}_lat").alias("lat"), F.col(f"{name}_lon").alias("lon")) for name, _ in CORNERS]
    )
    return cells.select("centre_id", "cell", "cell_lat", "cell_lon", corners.alias("corners")).orderBy(
        "centre_id", "cell"
    )
