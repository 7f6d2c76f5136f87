"""Strict wall-clock parsing of the export's dates and times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sirengrid.functions.parsing import iso_date, response_minutes, us_date


def _minutes(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, a string")
    return [r.m for r in df.select(response_minutes("d", "a").alias("m")).collect()]


def test_truncates_toward_zero(spark, ansi):
    base = "01/01/2023 10:00:00 AM"
    ends = ["01/01/2023 10:00:59 AM", "01/01/2023 10:01:00 AM", "01/01/2023 10:01:59 AM",
            "01/01/2023 10:09:59 AM", "01/01/2023 10:10:00 AM", "01/01/2023 09:58:30 AM"]
    assert _minutes(spark, [(base, e) for e in ends]) == [0, 1, 1, 9, 10, -1]


def test_crosses_midnight(spark, ansi):
    assert _minutes(spark, [("01/01/2023 11:58:00 PM", "01/02/2023 12:05:00 AM")]) == [7]


def test_spring_clock_change_is_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _minutes(spark, [("03/12/2023 01:58:00 AM", "03/12/2023 03:03:00 AM")]) == [65]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unparseable_times_are_null(spark, ansi):
    good = "01/01/2023 10:00:00 AM"
    bad = ["", "2023-01-01T10:05:00", "02/30/2023 10:05:00 AM", "01/01/2023 13:05:00 PM",
           "1/1/2023 10:05:00 AM", "01/01/2023 10:05:00", None]
    assert _minutes(spark, [(good, b) for b in bad]) == [None] * len(bad)


def test_us_and_iso_dates(spark, ansi):
    df = spark.createDataFrame(
        [("12/31/2024", "2024-12-31"), ("12/31/2023", "2023-12-31"), ("02/30/2023", "2023-02-30"),
         ("2023-01-01", "01/01/2023"), ("", "")],
        "u string, i string",
    )
    rows = df.select(
        F.dayofyear(us_date("u")).alias("doy"), us_date("u").alias("u"), iso_date("i").alias("i")
    ).collect()
    assert [r.doy for r in rows] == [366, 365, None, None, None]
    assert rows[0].i == dt.date(2024, 12, 31)
    assert [r.i for r in rows[2:]] == [None, None, None]
