"""The training table kept current as exports are delivered piece by piece.

A delivery may bring calls, crashes and weather of any date.  Its rows are stored
under its name, reduced to what the training table needs.  Then the dates it
touches, and only these, are built anew from all that is stored and replace their
folders in the table.

Running a delivery again replaces its own rows, so nothing is doubled.  That is also
how to go on after a stop: run the stopped delivery again.  One delivery at
a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sirengrid.functions.parsing import iso_date
from sirengrid.operators.calls import SLOW_LIMIT_MINUTES
from sirengrid.operators.crashes import count_by_day_zone, counted_crashes
from sirengrid.operators.frame import build_feature_frame
from sirengrid.operators.joins import freeze, join_dimension
from sirengrid.operators.weather import daily_weather, join_weather
from sirengrid.plans import chain
from sirengrid.sources.schemas import WEATHER_DAILY_SCHEMA

CALLS_SCHEMA = (
    "cad_evnt_id long, date date, typ_desc string, latitude double, longitude double, "
    "response_time_in_minutes int, zone int, day_of_year int, zone_lat double, zone_lon double"
)
FRAME_SCHEMA = f"{CALLS_SCHEMA}, prcp double, tavg double, accident_count long, event_type_value int"
# A date of more calls is written as several files.
FILE_ROWS = 5_000_000


def current_frame(spark: SparkSession, table: str) -> DataFrame:
    """The training table as of the last delivery."""
    frame = spark.read.schema(FRAME_SCHEMA).parquet(f"{table}/frame")
    return frame.select(*[c for c in chain.FRAME_COLUMNS if c in frame.columns])


def store_delivery(table: str, delivery: str, calls: DataFrame, crashes: DataFrame, weather: DataFrame) -> None:
    """Store what the training table needs of a delivery's raw rows, replacing an earlier try."""
    fast = chain.zone_raw_calls(calls, with_event_code=False).where(F.col("response_time_in_minutes") < SLOW_LIMIT_MINUTES)
    by_month = fast.withColumn("month", F.date_format("date", "yyyy-MM")).hint("rebalance", "month")
    by_month.write.mode("overwrite").partitionBy("month").parquet(f"{table}/calls/delivery={delivery}")
    count_by_day_zone(counted_crashes(crashes)).write.mode("overwrite").parquet(f"{table}/crashes/delivery={delivery}")
    weather.distinct().write.mode("overwrite").parquet(f"{table}/weather/delivery={delivery}")


def apply_delivery(
    spark: SparkSession, table: str, delivery: str, calls: DataFrame, crashes: DataFrame, weather: DataFrame
) -> None:
    """Add a delivery of raw rows to the training table in the folder ``table``; ``current_frame`` reads it.

    The driver gets the list of touched months, so that no other month's calls are read.
    """
    store_delivery(table, delivery, calls, crashes, weather)

    def stored(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{table}/{name}")

    all_calls = stored("calls", f"{CALLS_SCHEMA}, delivery string, month string")
    all_crashes = stored("crashes", "date date, zone int, accident_count long, delivery string")
    all_weather = stored("weather", StructType([*WEATHER_DAILY_SCHEMA, StructField("delivery", StringType())]))
    brought = [
        rows.where(F.col("delivery") == delivery).select(day.alias("date"))
        for rows, day in ((all_calls, F.col("date")), (all_crashes, F.col("date")), (all_weather, iso_date("date")))
    ]
    touched = freeze(brought[0].union(brought[1]).union(brought[2]).where("date IS NOT NULL").distinct())
    months = [row["month"] for row in touched.select(F.date_format("date", "yyyy-MM").alias("month")).distinct().collect()]

    def of_touched(rows: DataFrame) -> DataFrame:
        return join_dimension(rows, touched, ["date"], "inner")

    counts = of_touched(all_crashes).groupBy("date", "zone").agg(F.sum("accident_count").alias("accident_count"))
    daily = of_touched(daily_weather(all_weather.drop("delivery")))
    touched_calls = of_touched(all_calls.where(F.col("month").isin(months))).drop("delivery", "month")
    built = build_feature_frame(join_weather(touched_calls, daily), counts)
    # Days spread over all tasks, and a day of very many calls over several.
    sizes = freeze(touched_calls.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("files")))
    part = F.floor(F.rand(17) * F.col("files"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = join_dimension(built, sizes, ["date"]).repartition(tasks, "date", part).drop("files")
    writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(f"{table}/frame")
