"""Sources and sinks: declared-schema scans and exact round trips."""

from __future__ import annotations

from sirengrid.sources.schemas import DISPATCH_CALLS_SCHEMA, WEATHER_DAILY_SCHEMA
from sirengrid.sources.sinks import write_partitioned, write_table
from sirengrid.sources.tables import read_csv, read_dispatch_calls, read_weather_daily


def test_scans_use_the_declared_schema(spark, tiny):
    assert read_dispatch_calls(spark, tiny).schema == DISPATCH_CALLS_SCHEMA
    assert read_weather_daily(spark, tiny).schema == WEATHER_DAILY_SCHEMA


def test_csv_round_trip_is_exact(spark, odd, scratch_dir):
    weather = read_weather_daily(spark, odd)
    stored = write_table(weather, f"{scratch_dir}/weather_csv", fmt="csv")
    again = read_csv(spark, f"{scratch_dir}/weather_csv", WEATHER_DAILY_SCHEMA)
    original = sorted(map(tuple, weather.collect()), key=repr)
    assert sorted(map(tuple, stored.collect()), key=repr) == original
    assert sorted(map(tuple, again.collect()), key=repr) == original


def test_rewrite_replaces_earlier_output(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_table(spark.range(5), path)
    assert write_table(spark.range(3), path).count() == 3


def test_partitioned_write_keeps_every_row(spark, scratch_dir):
    df = spark.range(100).selectExpr("id", "CAST(id % 4 AS INT) AS part")
    stored = write_partitioned(df, f"{scratch_dir}/parts", "part")
    assert sorted(map(tuple, stored.select("id", "part").collect())) == sorted(map(tuple, df.collect()))
    files = spark.read.parquet(f"{scratch_dir}/parts/part=1")
    assert files.columns == ["id"]


def test_csv_keeps_every_character(spark, scratch_dir):
    # Made-up texts with all that CSV readers tend to stumble over.
    texts = ['say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', " outer ", "\t", "line\nbreak", "\r\n", "\r", "#x", "é一👩‍🚀", "null", "NULL", "''", " "]
    rows = [(i, t, 0.1 + i / 3, None) for i, t in enumerate(texts)]
    rows += [(100, None, float("nan"), "x"), (101, "end", -0.0, ""), (None, None, None, None), (102, None, 5e-324, "\\")]
    df = spark.createDataFrame(rows, "id long, text string, number double, last string").repartition(3)
    stored = write_table(df, f"{scratch_dir}/texts", fmt="csv")
    want = [tuple(None if v == "" else v for v in row) for row in rows]
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, want))
