"""WGS84 direct geodesics against published and hand-checked vectors."""

from __future__ import annotations

import math

import pytest

from sirengrid.functions.geodesy import with_destination
from sirengrid.plans import geodesy


def _dest(spark, lat, lon, bearing, metres):
    df = spark.createDataFrame([(lat, lon, bearing, metres)], "lat double, lon double, b double, d double")
    r = with_destination(df, "lat", "lon", "b", "d").first()
    return r.dest_lat, r.dest_lon


def test_textbook_line(spark):
    lat, lon = _dest(spark, -37.95103342, 144.42486789, 306.86815833, 54972.271)
    assert lat == pytest.approx(-37.6528211, abs=1e-7)
    assert lon == pytest.approx(143.9264955, abs=1e-7)


@pytest.mark.parametrize(
    "bearing,expected",
    [(45, (40.771506, -73.967733)), (135, (40.744491, -73.967740)),
     (225, (40.744491, -74.003260)), (315, (40.771506, -74.003267))],
)
def test_square_corner_vectors(spark, bearing, expected):
    lat, lon = _dest(spark, 40.758, -73.9855, float(bearing), 3000 / math.sqrt(2))
    assert lat == pytest.approx(expected[0], abs=1e-6)
    assert lon == pytest.approx(expected[1], abs=1e-6)


def test_longitude_wraps(spark):
    _, lon = _dest(spark, 0.0, 179.999, 90.0, 1000.0)
    assert -180.0 <= lon < -179.99


def test_kilometre_grid_shape(spark, tiny):
    centres = {r.centre_id: r.side_km for r in spark.read.parquet(f"{tiny}/grid_centres.parquet").collect()}
    expected = sum(s * s for s in centres.values() if s is not None and not math.isnan(s) and s > 0)
    cells = geodesy.kilometre_grid(spark, tiny)
    rows = cells.collect()
    assert len(rows) == expected
    assert all(len(r.corners) == 4 for r in rows)
    corners = geodesy.square_corners(spark, tiny)
    assert corners.count() == 4 * sum(1 for s in centres.values() if s is not None and not math.isnan(s) and s > 0)


def _vincenty_direct(lat, lon, bearing, metres):
    """Independent scalar implementation of the WGS84 direct problem, iterated
    until the arc length settles, for checking the column expressions."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    phi1, alpha1 = math.radians(lat), math.radians(bearing)
    tan_u1 = (1 - f) * math.tan(phi1)
    cos_u1 = 1 / math.sqrt(1 + tan_u1 * tan_u1)
    sin_u1 = tan_u1 * cos_u1
    sigma1 = math.atan2(tan_u1, math.cos(alpha1))
    sin_alpha = cos_u1 * math.sin(alpha1)
    cos_sq_alpha = 1 - sin_alpha * sin_alpha
    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sigma = metres / (b * big_a)
    while True:
        cos2sm = math.cos(2 * sigma1 + sigma)
        sin_s, cos_s = math.sin(sigma), math.cos(sigma)
        delta = big_b * sin_s * (cos2sm + big_b / 4 * (cos_s * (-1 + 2 * cos2sm ** 2)
                                 - big_b / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
        new = metres / (b * big_a) + delta
        if abs(new - sigma) < 1e-13:
            sigma = new
            break
        sigma = new
    cos2sm = math.cos(2 * sigma1 + sigma)
    sin_s, cos_s = math.sin(sigma), math.cos(sigma)
    tmp = sin_u1 * sin_s - cos_u1 * cos_s * math.cos(alpha1)
    phi2 = math.atan2(sin_u1 * cos_s + cos_u1 * sin_s * math.cos(alpha1),
                      (1 - f) * math.sqrt(sin_alpha ** 2 + tmp ** 2))
    lam = math.atan2(sin_s * math.sin(alpha1), cos_u1 * cos_s - sin_u1 * sin_s * math.cos(alpha1))
    c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
    big_l = lam - (1 - c) * f * sin_alpha * (sigma + c * sin_s * (cos2sm + c * cos_s * (-1 + 2 * cos2sm ** 2)))
    lon2 = (lon + math.degrees(big_l) + 180) % 360 - 180
    return math.degrees(phi2), lon2


def test_jobs_match_scalar_solver(spark, tiny):
    centres = {r.centre_id: r for r in spark.read.parquet(f"{tiny}/grid_centres.parquet").collect()}
    for r in geodesy.geodesic_destination(spark, tiny).collect():
        c = centres[r.centre_id]
        want = _vincenty_direct(c.latitude, c.longitude, 315.0, 1000.0)
        assert (r.dest_lat, r.dest_lon) == pytest.approx(want, abs=1e-9)
    bearings = dict(geodesy.CORNERS)
    for r in geodesy.square_corners(spark, tiny).collect():
        c = centres[r.centre_id]
        want = _vincenty_direct(c.latitude, c.longitude, bearings[r.corner], c.side_km * 1000 / math.sqrt(2))
        assert (r.corner_lat, r.corner_lon) == pytest.approx(want, abs=1e-9)
    for r in geodesy.kilometre_grid(spark, tiny).where("cell < 5 OR cell % 7 = 3").collect():
        c = centres[r.centre_id]
        n = c.side_km
        se = _vincenty_direct(c.latitude, c.longitude, 135.0, n * 1000 / math.sqrt(2))
        anchor = _vincenty_direct(se[0], se[1], 315.0, 1000.0)
        lat = anchor[0] - (r.cell // n) / 111
        lon = anchor[1] + (r.cell % n) / (111 * math.cos(math.radians(anchor[0])))
        assert (r.cell_lat, r.cell_lon) == pytest.approx((lat, lon), abs=1e-9)
        for corner, (_, bearing) in zip(r.corners, geodesy.CORNERS):
            want = _vincenty_direct(lat, lon, bearing, 1000 / math.sqrt(2))
            assert (corner.lat, corner.lon) == pytest.approx(want, abs=1e-9)
