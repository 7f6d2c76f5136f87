"""The training table after each of several deliveries, against a build from all rows delivered so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sirengrid.plans import chain, refresh
from sirengrid.sources.tables import read_crash_reports, read_dispatch_calls, read_weather_daily


def rows(df):
    return sorted(map(str, df.collect()))


def delivered(spark, table, *delivery):
    refresh.apply_delivery(spark, table, *delivery)
    return refresh.current_frame(spark, table)


def test_each_delivery_gives_the_whole_table(spark, odd, scratch_dir, monkeypatch):
    tables = [read(spark, odd) for read in (read_dispatch_calls, read_crash_reports, read_weather_daily)]
    # One month is enough, and keeps the number of folders small.
    days = ("incident_date", "crash_date", "date")
    tables = [t.where(F.col(day).rlike("2021-01-|01/../2021")) for t, day in zip(tables, days)]

    def part(*numbers):
        return [t.where(F.pmod(F.xxhash64(*t.columns), F.lit(2)).isin(*numbers)) for t in tables]

    def expected(*numbers):
        return rows(chain.build_frame(*part(*numbers)))

    assert rows(delivered(spark, scratch_dir, "a", *part(0))) == expected(0)

    with monkeypatch.context() as stopped:  # a stop after the rows are stored, before the table is built
        def stop(*_):
            raise RuntimeError("stopped")

        stopped.setattr(refresh, "build_feature_frame", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.apply_delivery(spark, scratch_dir, "b", *part(1))
    assert rows(refresh.current_frame(spark, scratch_dir)) == expected(0)

    whole = expected(0, 1)
    assert len(whole) > 5
    # Going on means the same delivery once more.
    assert rows(delivered(spark, scratch_dir, "b", *part(1))) == whole


def test_untouched_dates_keep_their_files(spark, scratch_dir):
    columns = "cad_evnt_id long, incident_date string, typ_desc string, disp_ts string, arrivd_ts string, latitude double, longitude double"

    def calls(*days):
        made = [(i, f"05/{d}/2020", "FIRE", f"05/{d}/2020 01:00:00 AM", f"05/{d}/2020 01:05:00 AM", 40.7, -73.9) for i, d in enumerate(days)]
        return spark.createDataFrame(made, columns)

    crashes = spark.createDataFrame([], "crash_date string, latitude double, longitude double")
    weather = spark.createDataFrame([], refresh.WEATHER_DAILY_SCHEMA)
    refresh.apply_delivery(spark, scratch_dir, "a", calls("01", "02"), crashes, weather)
    before = {r.date.day: r.file for r in refresh.current_frame(spark, scratch_dir).select("date", F.input_file_name().alias("file")).collect()}
    sky = spark.createDataFrame([("S", "S", "2020-05-02", None, 0.5, None, None, 70.0, 50.0)], refresh.WEATHER_DAILY_SCHEMA)
    current = delivered(spark, scratch_dir, "b", calls(), crashes, sky)
    after = {r.date.day: (r.file, r.prcp) for r in current.select("date", "prcp", F.input_file_name().alias("file")).collect()}
    assert after[1] == (before[1], None)
    assert after[2][0] != before[2] and after[2][1] == 0.5
