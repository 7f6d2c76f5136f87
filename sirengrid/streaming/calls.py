"""Streaming labelling, zoning and feature-frame jobs over the dispatch export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.operators.calls import SLOW_LIMIT_MINUTES, label_calls
from sirengrid.operators.frame import join_crash_counts
from sirengrid.operators.weather import join_weather
from sirengrid.operators.zoning import zone_labelled_calls
from sirengrid.plans import chain
from sirengrid.sources.schemas import DISPATCH_CALLS_SCHEMA
from sirengrid.streaming.runner import export_glob, read_stream, run
from sirengrid.workspace import table_path

STREAM_ZONED_COLUMNS = (
    "cad_evnt_id",
    "date",
    "typ_desc",
    "latitude",
    "longitude",
    "response_time_in_minutes",
    "zone",
    "day_of_year",
    "zone_lat",
    "zone_lon",
    "event_type_value",
)
STREAM_FRAME_COLUMNS = (
    "cad_evnt_id",
    "date",
    "typ_desc",
    "latitude",
    "longitude",
    "response_time_in_minutes",
    "zone",
    "day_of_year",
    "zone_lat",
    "zone_lon",
    "prcp",
    "tavg",
    "accident_count",
    "event_type_value",
)


def zone_call_stream(raw: DataFrame) -> DataFrame:
    """Per-row labelling and zoning; a stream has no global description
    vocabulary, so the event class stands in for the event code."""
    zoned = zone_labelled_calls(label_calls(raw), None, DEFAULT_GRID)
    return zoned.withColumn("event_type_value", event_class("typ_desc"))


def stream_zone_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, once: bool = True
) -> DataFrame:
    """Label and zone dispatch files as they arrive; append to a Parquet table."""
    out = table_path(spark, data_dir, "stream_zone_calls", output_dir)
    raw = read_stream(spark, export_glob(data_dir, "dispatch_calls"), DISPATCH_CALLS_SCHEMA)
    zoned = zone_call_stream(raw).select(*STREAM_ZONED_COLUMNS)
    writer = (
        zoned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    run(writer, once)
    return spark.read.parquet(f"{out}/data")


def stream_feature_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, once: bool = True
) -> DataFrame:
    """Training rows from streamed calls joined to fixed weather and crash counts.

    Weather and crash counts are static tables, checkpointed and broadcast
    after a size check; each micro-batch of calls is joined to them without
    shuffling the calls.
    """
    out = table_path(spark, data_dir, "stream_feature_frame", output_dir)
    raw = read_stream(spark, export_glob(data_dir, "dispatch_calls"), DISPATCH_CALLS_SCHEMA)
    zoned = zone_call_stream(raw).where(F.col("response_time_in_minutes") < SLOW_LIMIT_MINUTES)
    enriched = join_weather(zoned, chain.weather_by_day(spark, data_dir))
    framed = join_crash_counts(enriched, chain.crash_counts(spark, data_dir)).select(*STREAM_FRAME_COLUMNS)
    writer = (
        framed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    run(writer, once)
    return spark.read.parquet(f"{out}/data")


# Reference SQL (DuckDB) for the final output of the jobs above; see
# ``sirengrid.plans.chain.with_chain``.
STREAM_ZONE_CALLS_SQL = chain.with_chain(
    f"""
SELECT cad_evnt_id, date, typ_desc, latitude, longitude, response_time_in_minutes, zone, day_of_year,
       zone_lat, zone_lon, {chain.EVENT_CLASS_SQL} AS event_type_value
FROM zone_calls"""
)
STREAM_FEATURE_FRAME_SQL = chain.with_chain("SELECT * EXCLUDE (event_code) FROM feature_frame")
