"""The direct geodesic problem on the WGS84 ellipsoid, as column expressions.

Given a start point, an initial bearing (degrees clockwise from north) and a
distance in metres, Vincenty's (1975) series give the point reached along
the geodesic.  The fixed-point iteration for the arc length is folded with
Spark's ``aggregate`` over a short sequence, so the expression tree stays
linear in size, and the formula is staged over several projections.  The
whole computation runs in the JVM; no Python executes per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Fixed-point steps for the arc length; ample for any non-antipodal line.
ITERATIONS = 12


def _c(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def _delta_sigma(sigma: Column, sigma1: Column, big_b: Column) -> Column:
    cos2sm = F.cos(F.lit(2.0) * sigma1 + sigma)
    sin_s = F.sin(sigma)
    cos_s = F.cos(sigma)
    return (
        big_b
        * sin_s
        * (
            cos2sm
            + big_b
            / 4
            * (
                cos_s * (F.lit(-1.0) + 2 * cos2sm * cos2sm)
                - big_b / 6 * cos2sm * (F.lit(-3.0) + 4 * sin_s * sin_s) * (F.lit(-3.0) + 4 * cos2sm * cos2sm)
            )
        )
    )


def with_destination(
    df: DataFrame,
    lat: Column | str,
    lon: Column | str,
    bearing_deg: Column | str | float,
    distance_m: Column | str | float,
    out_lat: str = "dest_lat",
    out_lon: str = "dest_lon",
) -> DataFrame:
    """Add ``out_lat`` and ``out_lon``: the destination of each row's geodesic.

    The output longitude is normalised to [-180, 180).
    """
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    p = "_geo_"
    staged = df.withColumns(
        {
            f"{p}phi1": F.radians(_c(lat)),
            f"{p}lam1": _c(lon),
            f"{p}alpha1": F.radians(_c(bearing_deg)),
            f"{p}s": _c(distance_m),
        }
    )
    tan_u1 = F.lit(1 - f) * F.tan(F.col(f"{p}phi1"))
    staged = staged.withColumn(f"{p}tanU1", tan_u1)
    cos_u1 = F.lit(1.0) / F.sqrt(F.lit(1.0) + F.col(f"{p}tanU1") * F.col(f"{p}tanU1"))
    staged = staged.withColumn(f"{p}cosU1", cos_u1).withColumn(
        f"{p}sinU1", F.col(f"{p}tanU1") * F.col(f"{p}cosU1")
    )
    alpha1 = F.col(f"{p}alpha1")
    staged = staged.withColumns(
        {
            f"{p}sigma1": F.atan2(F.col(f"{p}tanU1"), F.cos(alpha1)),
            f"{p}sinAlpha": F.col(f"{p}cosU1") * F.sin(alpha1),
        }
    )
    staged = staged.withColumn(f"{p}cosSqAlpha", F.lit(1.0) - F.col(f"{p}sinAlpha") * F.col(f"{p}sinAlpha"))
    u_sq = F.col(f"{p}cosSqAlpha") * F.lit((a * a - b * b) / (b * b))
    staged = staged.withColumn(f"{p}uSq", u_sq)
    u = F.col(f"{p}uSq")
    big_a = F.lit(1.0) + u / 16384 * (F.lit(4096.0) + u * (F.lit(-768.0) + u * (F.lit(320.0) - 175 * u)))
    big_b = u / 1024 * (F.lit(256.0) + u * (F.lit(-128.0) + u * (F.lit(74.0) - 47 * u)))
    staged = staged.withColumns({f"{p}A": big_a, f"{p}B": big_b})
    staged = staged.withColumn(f"{p}sigma0", F.col(f"{p}s") / (F.lit(b) * F.col(f"{p}A")))

    sigma0, sigma1, bb = F.col(f"{p}sigma0"), F.col(f"{p}sigma1"), F.col(f"{p}B")
    sigma = F.aggregate(
        F.sequence(F.lit(1), F.lit(ITERATIONS)),
        sigma0,
        lambda acc, _: sigma0 + _delta_sigma(acc, sigma1, bb),
    )
    staged = staged.withColumn(f"{p}sigma", sigma)

    s_ = F.col(f"{p}sigma")
    staged = staged.withColumns(
        {
            f"{p}sinS": F.sin(s_),
            f"{p}cosS": F.cos(s_),
            f"{p}cos2sm": F.cos(F.lit(2.0) * sigma1 + s_),
        }
    )
    sin_s, cos_s, cos2sm = F.col(f"{p}sinS"), F.col(f"{p}cosS"), F.col(f"{p}cos2sm")
    sin_u1, cos_u1c = F.col(f"{p}sinU1"), F.col(f"{p}cosU1")
    sin_alpha, cos_sq = F.col(f"{p}sinAlpha"), F.col(f"{p}cosSqAlpha")
    tmp = sin_u1 * sin_s - cos_u1c * cos_s * F.cos(alpha1)
    phi2 = F.atan2(
        sin_u1 * cos_s + cos_u1c * sin_s * F.cos(alpha1),
        F.lit(1 - f) * F.sqrt(sin_alpha * sin_alpha + tmp * tmp),
    )
    lam = F.atan2(sin_s * F.sin(alpha1), cos_u1c * cos_s - sin_u1 * sin_s * F.cos(alpha1))
    c = F.lit(f / 16) * cos_sq * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - 3 * cos_sq))
    big_l = lam - (F.lit(1.0) - c) * F.lit(f) * sin_alpha * (
        s_ + c * sin_s * (cos2sm + c * cos_s * (F.lit(-1.0) + 2 * cos2sm * cos2sm))
    )
    lon2 = F.pmod(F.col(f"{p}lam1") + F.degrees(big_l) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    out = staged.withColumns({out_lat: F.degrees(phi2), out_lon: lon2})
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def kilometre_offset_lon(anchor_lat: Column, steps: Column) -> Column:
    """Degrees of longitude for ``steps`` kilometres east at ``anchor_lat``
    (111 km per degree of latitude, shrunk by the cosine of the latitude)."""
    return steps / (F.lit(111.0) * F.cos(F.radians(anchor_lat)))


SQRT2 = math.sqrt(2.0)


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Kilometres between two points in degrees on a sphere of the Earth's mean radius."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    across = F.pow(F.sin((other_lat - lat) / 2), 2)
    along = F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))
