"""The training table from CSV exports equals the one from the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sirengrid.plans import frame
from sirengrid.sources.sinks import write_table
from sirengrid.sources.tables import read_crash_reports, read_dispatch_calls, read_weather_daily


def test_frame_from_csv_exports(spark, odd, scratch_dir):
    # Made-up descriptions with quotes, commas, backslashes, line breaks and outer spaces.
    odd_text = F.concat(F.lit(' "FIRE", a\\b\n'), F.col("typ_desc"), F.lit("\r\n é "))
    calls = read_dispatch_calls(spark, odd)
    calls = calls.withColumn("typ_desc", F.when(F.col("cad_evnt_id") % 3 == 0, odd_text).when(F.col("cad_evnt_id") % 7 == 0, "").otherwise(F.col("typ_desc")))
    for name, df in (("dispatch_calls", calls), ("crash_reports", read_crash_reports(spark, odd)), ("weather_daily", read_weather_daily(spark, odd))):
        write_table(df, f"{scratch_dir}/{name}.parquet")
        write_table(df, f"{scratch_dir}/{name}.csv", fmt="csv")
    for _ in range(2):  # a rerun replaces the output
        built = frame.csv_feature_frame(spark, scratch_dir, f"{scratch_dir}/out")
    exact = frame.feature_frame(spark, _without_empty_text(spark, scratch_dir, calls), f"{scratch_dir}/whole")
    rows = lambda df: sorted(map(repr, map(tuple, df.select(exact.columns).collect())))
    assert rows(built) == rows(exact) and exact.where("typ_desc LIKE '%\\r%'").count() > 0


def test_csv_files_stay_small_enough_for_one_task(spark, scratch_dir):
    rows = spark.range(0, 250_000, 1, 1)
    stored = write_table(rows, f"{scratch_dir}/rows.csv", fmt="csv")
    files = stored.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [50_000, 100_000, 100_000]
    assert stored.agg(F.count_distinct("id")).first()[0] == 250_000


def _without_empty_text(spark, folder: str, calls) -> str:
    whole = f"{folder}/tables"
    write_table(calls.replace("", None), f"{whole}/dispatch_calls.parquet")
    for name in ("crash_reports", "weather_daily"):
        write_table(spark.read.parquet(f"{folder}/{name}.parquet").replace("", None), f"{whole}/{name}.parquet")
    return whole
