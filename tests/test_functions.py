"""Event classes, grid zones and borough boxes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.functions.regions import borough_income, borough_of
from sirengrid.operators.zoning import add_zone_centre, assign_zone


def test_event_classes(spark):
    df = spark.createDataFrame(
        [("FIRE AMBULANCE",), ("VEHICLE ACCIDENT FIRE",), ("SHOTS FIRED",), ("fire",), (None,)], "t string"
    )
    assert [r.c for r in df.select(event_class("t").alias("c")).collect()] == [0, 1, 2, 3, 3]


def test_zone_vectors(spark):
    pts = [(40.7580, -73.9855), (40.9150, -74.2550), (40.6, -74.0), (40.4960, -73.6960)]
    df = add_zone_centre(assign_zone(spark.createDataFrame(pts, "latitude double, longitude double")))
    rows = df.collect()
    assert [r.zone for r in rows] == [1149, 0, 1081, 2351]
    assert rows[0].zone_lat == pytest.approx(40.76053, abs=1e-9)
    assert rows[0].zone_lon == pytest.approx(-73.98059, abs=1e-9)


def test_outside_null_and_nan_are_dropped(spark, ansi):
    pts = [(40.75, -71.8627), (0.0, 0.0), (None, -73.9), (float("nan"), -73.9), (40.7, float("nan"))]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    assert assign_zone(df).count() == 0


def test_zone_matches_brute_force_range_join(spark):
    """Arithmetic zoning agrees with testing every point against every cell's bounds.

    A point within 1e-9 degrees of a cell edge may belong to either side, so
    the brute force collects every cell whose slightly widened bounds hold the
    point, and the arithmetic zone must be one of them.
    """
    g = DEFAULT_GRID
    eps = 1e-9
    pts = [(i, 40.45 + (i * 0.00173) % 0.5, -74.30 + (i * 0.00291) % 0.65) for i in range(300)]
    pts.append((1000, g.north - 0.05, g.west + 0.20))  # exactly on interior edges
    pts.append((1001, g.north, g.west))  # the grid's north-west corner
    pts.append((1002, g.north - g.rows * g.cell, -74.0))  # on the south boundary: outside
    points = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    fast = {r.id: r.zone for r in assign_zone(points).collect()}
    cells = spark.range(g.zones).select(
        F.col("id").cast("int").alias("cell"),
        (F.lit(g.west) + (F.col("id") / g.rows).cast("int") * g.cell).alias("w"),
        (F.lit(g.north) - (F.col("id") % g.rows) * g.cell).alias("n"),
    )
    brute = points.join(
        cells,
        (F.col("longitude") >= F.col("w") - eps)
        & (F.col("longitude") < F.col("w") + g.cell + eps)
        & (F.col("latitude") <= F.col("n") + eps)
        & (F.col("latitude") > F.col("n") - g.cell - eps),
    )
    candidates: dict[int, set[int]] = {}
    for r in brute.collect():
        candidates.setdefault(r.id, set()).add(r.cell)
    for pid, zone in fast.items():
        assert zone in candidates.get(pid, set()), pid
    for pid, cells_of in candidates.items():
        if pid not in fast:
            # dropped points may only touch the grid's outer boundary
            lat, lon = next((p[1], p[2]) for p in pts if p[0] == pid)
            assert abs(lon - (g.west + g.columns * g.cell)) < 1e-6 or abs(lat - (g.north - g.rows * g.cell)) < 1e-6 \
                or abs(lat - g.north) < 1e-6 or abs(lon - g.west) < 1e-6, (pid, cells_of)
    assert fast[1001] == 0
    assert 1002 not in fast
    assert len(fast) > 50


def test_boroughs_and_incomes(spark):
    pts = [(40.85, -73.87), (40.71, -74.01), (40.758, -73.9855), (40.75, -73.80), (40.58, -74.15), (40.90, -74.20)]
    df = spark.createDataFrame(pts, "lat double, lon double").withColumn("b", borough_of("lat", "lon"))
    rows = df.select("b", borough_income("b").alias("i"), (borough_income("b") / 1000).cast("int").alias("k")).collect()
    assert [r.b for r in rows] == ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island", "Unknown"]
    assert [r.k for r in rows] == [69, 114, 184, 109, 122, 0]
    assert math.isclose(rows[0].i, 69157)


def test_select_by_position_and_cast(spark, ansi):
    from sirengrid.operators.columns import cast_numeric, select_by_position

    df = spark.createDataFrame([("a", "1.5", "x", "2020")], "c0 string, c1 string, c2 string, c3 string")
    picked = select_by_position(df, [2, 1], keep=("c3",))
    assert picked.columns == ["c1", "c2", "c3"]
    with pytest.raises(ValueError):
        select_by_position(df, [4])
    cast = cast_numeric(picked, ["c1", "c2"]).first()
    assert cast.c1 == 1.5 and cast.c2 is None


def test_grid_cells_and_income_layers(spark):
    from sirengrid.plans.regions import income_cells, income_heatmap_matrix

    cells = income_cells(spark)
    assert cells.count() == DEFAULT_GRID.zones
    z = cells.where("zone = 1149").first()
    assert (z.row_index, z.column_index) == (15, 27)
    assert z.centre_lat == pytest.approx(40.76053, abs=1e-9)
    assert z.borough == "Brooklyn" or z.borough == "Manhattan"
    matrix = income_heatmap_matrix(spark)
    rows = matrix.collect()
    assert len(rows) == 42 and len(matrix.columns) == 57
    assert rows[z.row_index][f"c{z.column_index:02d}"] == z.income_index
