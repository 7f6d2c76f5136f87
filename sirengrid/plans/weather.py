"""Jobs over station weather: daily reduction, call enrichment, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.plans import chain
from sirengrid.sources.sinks import write_table
from sirengrid.workspace import table_path


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date: mean rain, mean of daily midpoint temperatures, stations."""
    return chain.weather_by_day(spark, data_dir).select("date", "prcp", "tavg", "stations")


def enrich_weather(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every zoned call once, with its date's rain and mean temperature (null if unknown)."""
    enriched = chain.enriched_calls(spark, data_dir, with_event_code=True)
    return write_table(enriched, table_path(spark, data_dir, "enrich_weather", output_dir))


def calls_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call dates whose weather is absent or lacks rain or temperature.

    ``has_row`` tells a missing day from a day with incomplete measurements.
    Both sides are per-date aggregates.
    """
    per_day = chain.zoned_calls(spark, data_dir, with_event_code=False).groupBy("date").agg(
        F.count(F.lit(1)).alias("calls")
    )
    weather = chain.weather_by_day(spark, data_dir).select(
        "date", "prcp", "tavg", F.lit(True).alias("_present")
    )
    joined = per_day.join(weather, "date", "left")
    return (
        joined.where(F.col("prcp").isNull() | F.col("tavg").isNull())
        .select(
            "date",
            F.col("calls").cast("long"),
            F.coalesce(F.col("_present"), F.lit(False)).alias("has_row"),
        )
        .orderBy("date")
    )


# Reference SQL (DuckDB) for the jobs above; see ``chain.with_chain``.
DAILY_WEATHER_SQL = chain.with_chain("SELECT date, prcp, tavg, stations FROM daily_weather")
ENRICHED_CALLS_SQL = chain.with_chain("SELECT * FROM enrich_weather")
CALLS_WITHOUT_WEATHER_SQL = chain.with_chain(
    """
SELECT c.date, c.calls, w.date IS NOT NULL AS has_row
FROM (SELECT date, count(*) AS calls FROM zone_calls GROUP BY date) c
LEFT JOIN daily_weather w ON c.date = w.date
WHERE w.prcp IS NULL OR w.tavg IS NULL ORDER BY c.date"""
)
