"""Nearest calls and nearest stations on made-up rows: ties, copies, busy slices and unparseable times."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sirengrid.operators.coverage import nearest_stations
from sirengrid.operators.matching import match_nearest_call, timed_crashes
from sirengrid.operators.zoning import assign_zone
from sirengrid.sources.schemas import CRASH_REPORTS_SCHEMA

DAY = dt.date(2020, 5, 1)


@pytest.mark.parametrize("slice_seconds", [900, 7])
def test_nearest_call_equals_brute_force(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    calls = [(i, DAY, rng.randint(0, 2), rng.randint(0, 200), i % 9 or None) for i in range(60)]
    crashes = [(i, DAY, rng.randint(0, 3), rng.choice([None, *range(0, 220, 3)])) for i in range(200)]
    found = match_nearest_call(
        spark.createDataFrame(crashes, "collision_id long, date date, zone int, at long"),
        spark.createDataFrame(calls, "cad_evnt_id long, date date, zone int, at long, response_time_in_minutes int"),
        slice_seconds,
    )
    got = {r.collision_id: (r.cad_evnt_id, r.gap_seconds, r.response_time_in_minutes) for r in found.collect()}
    for key, _, zone, at in crashes:
        near = [(abs(t - at), t, i, m) for i, _, z, t, m in calls if z == zone] if at is not None else []
        _, t, call, minutes = min(near, key=lambda c: c[:3]) if near else (None, at, None, None)
        assert got[key] == (call, None if call is None else t - at, minutes)
    assert len(got) == 200


def test_crash_times(spark):
    times = {"0:00": 0, "9:05": 32_700, "23:59": 86_340, "24:00": None, "7:5": None, "": None, "12:00 PM": None}
    rows = [(i, "05/01/2020", t, None, None, 40.7, -73.9, *[None] * 10) for i, t in enumerate(times)]
    midnight = (DAY - dt.date(1970, 1, 1)).days * 86_400
    found = timed_crashes(spark.createDataFrame([*rows, rows[0]], CRASH_REPORTS_SCHEMA)).collect()
    assert {r.collision_id: r.at and r.at - midnight for r in found} == dict(enumerate(times.values())) and len(found) == 7


def test_nearest_station_equals_all_pairs(spark):
    from math import asin, cos, radians, sin, sqrt

    def km(a, b):
        (p, q), (r, s) = (map(radians, x) for x in (a, b))
        return 12742 * asin(sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2))

    rng = random.Random(4)
    place = lambda: (round(rng.uniform(40.5, 40.91), 4), round(rng.uniform(-74.25, -73.7), 4))
    stations = {i: place() for i in range(40)} | {90: (10.0, 20.0)}
    stations[41] = stations[3]  # two stations at one address: the lower id counts as nearer
    points = [(i, *place()) for i in range(800)]
    df = assign_zone(spark.createDataFrame(points, "id long, latitude double, longitude double"))
    listed = spark.createDataFrame([(i, *p) for i, p in stations.items()], "station_id long, latitude double, longitude double")
    for r in nearest_stations(df, listed).collect():
        distances = {i: km((r.latitude, r.longitude), p) for i, p in stations.items()}
        least = min(distances.values())
        assert r.nearest_id == min(i for i, d in distances.items() if d <= least + 1e-6)
        assert r.nearest_km == pytest.approx(distances[r.nearest_id], abs=1e-9)
