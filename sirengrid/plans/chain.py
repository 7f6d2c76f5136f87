"""The shared chain from raw exports to the training table.

``labelled -> zoned -> enriched (+ weather) -> frame (+ crash counts)``

Each step is a lazy DataFrame.  The only materialised pieces are small
tables that are counted before being broadcast (daily weather, crash counts
and the description vocabulary); they are checkpointed in the shared folder
so the big call scan is never repeated to size them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.parsing import us_date
from sirengrid.operators.calls import label_calls
from sirengrid.operators.crashes import count_by_day_zone, counted_crashes
from sirengrid.operators.frame import build_feature_frame, join_crash_counts, scored_rows
from sirengrid.operators.weather import daily_weather, join_weather
from sirengrid.operators.zoning import assign_zone, description_vocabulary, zone_labelled_calls
from sirengrid.sources.tables import (
    read_crash_reports,
    read_dispatch_calls,
    read_weather_daily,
)


ZONED_COLUMNS = (
    "cad_evnt_id",
    "date",
    "typ_desc",
    "latitude",
    "longitude",
    "response_time_in_minutes",
    "event_code",
    "zone",
    "day_of_year",
    "zone_lat",
    "zone_lon",
)
ENRICHED_COLUMNS = (*ZONED_COLUMNS, "prcp", "tavg")
FRAME_COLUMNS = (*ENRICHED_COLUMNS, "accident_count", "event_type_value")


def ordered(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select ``columns`` in order, skipping those the frame does not carry."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def labelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_calls(read_dispatch_calls(spark, data_dir))


def call_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return description_vocabulary(labelled_calls(spark, data_dir))


def zoned_calls(
    spark: SparkSession, data_dir: str, with_event_code: bool = True, grid: DegreeGrid = DEFAULT_GRID
) -> DataFrame:
    return zone_raw_calls(read_dispatch_calls(spark, data_dir), with_event_code, grid)


def zone_raw_calls(raw_calls: DataFrame, with_event_code: bool = True, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Label and zone raw calls.  Event codes take a scan of their own; only the small vocabulary is stored."""
    labelled = label_calls(raw_calls)
    return zone_labelled_calls(labelled, description_vocabulary(labelled) if with_event_code else None, grid)


def weather_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_weather(read_weather_daily(spark, data_dir))


def crash_counts(spark: SparkSession, data_dir: str, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    return count_by_day_zone(counted_crashes(read_crash_reports(spark, data_dir), grid))


def enriched_calls(spark: SparkSession, data_dir: str, with_event_code: bool = True) -> DataFrame:
    enriched = join_weather(zoned_calls(spark, data_dir, with_event_code), weather_by_day(spark, data_dir))
    return ordered(enriched, ENRICHED_COLUMNS)


def frame(spark: SparkSession, data_dir: str, with_event_code: bool = False) -> DataFrame:
    """The training table.  ``event_code`` needs a global vocabulary pass,
    so it is only built when asked for."""
    readers = (read_dispatch_calls, read_crash_reports, read_weather_daily)
    return build_frame(*(read(spark, data_dir) for read in readers), with_event_code)


def build_frame(
    raw_calls: DataFrame, raw_crashes: DataFrame, raw_weather: DataFrame, with_event_code: bool = False
) -> DataFrame:
    """The training table from raw exports, whatever they were read from."""
    enriched = join_weather(zone_raw_calls(raw_calls, with_event_code), daily_weather(raw_weather))
    built = build_feature_frame(enriched, count_by_day_zone(counted_crashes(raw_crashes, DEFAULT_GRID)))
    return ordered(built, FRAME_COLUMNS)


def scored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(frame(spark, data_dir))


def pending_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls inside the grid without an arrival yet, with every feature of the response-time model."""
    raw = read_dispatch_calls(spark, data_dir).where(
        (F.col("arrivd_ts").isNull() | (F.col("arrivd_ts") == "")) & F.col("typ_desc").isNotNull()
    )
    placed = assign_zone(raw.withColumn("date", us_date("incident_date")).where("date IS NOT NULL"))
    calls = placed.select("cad_evnt_id", "date", "typ_desc", "zone", F.dayofyear("date").alias("day_of_year"))
    enriched = join_weather(calls, weather_by_day(spark, data_dir))
    return join_crash_counts(enriched, crash_counts(spark, data_dir)).withColumn("event_type_value", event_class("typ_desc"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the same chain, over views named after
# the input tables.  Tests run it next to the Spark jobs and compare results.
# Literals are cast to DOUBLE so DuckDB does not switch to DECIMAL arithmetic.

_US_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)
_US_SECONDS_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
    "THEN epoch(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')) END"
)
_X_SQL = "((longitude - CAST(-74.25559 AS DOUBLE)) / CAST(0.01 AS DOUBLE))"
_Y_SQL = "((CAST(40.91553 AS DOUBLE) - latitude) / CAST(0.01 AS DOUBLE))"
INSIDE_GRID_SQL = (
    f"(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
    f"AND {_X_SQL} >= 0 AND {_X_SQL} < 56 AND {_Y_SQL} >= 0 AND {_Y_SQL} < 42)"
)
ZONE_SQL = f"CAST(floor({_X_SQL}) * 42 + floor({_Y_SQL}) AS INTEGER)"
EVENT_CLASS_SQL = (
    "CASE WHEN coalesce(contains(typ_desc, 'AMBULANCE'), false) THEN 0 "
    "WHEN coalesce(contains(typ_desc, 'VEHICLE ACCIDENT'), false) THEN 1 "
    "WHEN coalesce(contains(typ_desc, 'FIRE'), false) THEN 2 ELSE 3 END"
)

CHAIN_SQL = f"""
parsed_calls AS (
  SELECT *,
         {_US_DATE_SQL.format(c="incident_date")} AS _date,
         {_US_SECONDS_SQL.format(c="disp_ts")} AS _disp,
         {_US_SECONDS_SQL.format(c="arrivd_ts")} AS _arr
  FROM dispatch_calls),
outcomes AS (
  SELECT *,
         CASE WHEN NOT coalesce(_date IS NOT NULL AND typ_desc IS NOT NULL AND _disp IS NOT NULL
                                AND _arr IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                                AND NOT isnan(latitude) AND NOT isnan(longitude), false) THEN 'missing'
              WHEN trunc((_arr - _disp) / 60) <= 0 THEN 'not_positive'
              WHEN NOT {INSIDE_GRID_SQL} THEN 'outside_grid'
              WHEN trunc((_arr - _disp) / 60) >= 10 THEN 'too_slow'
              ELSE 'kept' END AS reason
  FROM parsed_calls),
labelled AS (
  SELECT cad_evnt_id, _date AS incident_date, typ_desc, latitude, longitude,
         CAST(trunc((_arr - _disp) / 60) AS INTEGER) AS response_time_in_minutes
  FROM outcomes WHERE reason NOT IN ('missing', 'not_positive')),
vocabulary AS (
  SELECT typ_desc, CAST(row_number() OVER (ORDER BY typ_desc) - 1 AS INTEGER) AS event_code, calls
  FROM (SELECT typ_desc, count(*) AS calls FROM labelled GROUP BY typ_desc)),
zoned AS (
  SELECT l.cad_evnt_id, l.incident_date AS date, l.typ_desc, l.latitude, l.longitude,
         l.response_time_in_minutes, v.event_code,
         {ZONE_SQL} AS zone,
         CAST(dayofyear(l.incident_date) AS INTEGER) AS day_of_year
  FROM labelled l LEFT JOIN vocabulary v ON l.typ_desc = v.typ_desc
  WHERE {INSIDE_GRID_SQL}),
zone_calls AS (
  SELECT cad_evnt_id, date, typ_desc, latitude, longitude, response_time_in_minutes, event_code, zone,
         day_of_year,
         CAST(40.91553 AS DOUBLE) - (zone % 42 + CAST(0.5 AS DOUBLE)) * CAST(0.01 AS DOUBLE) AS zone_lat,
         CAST(-74.25559 AS DOUBLE) + (zone // 42 + CAST(0.5 AS DOUBLE)) * CAST(0.01 AS DOUBLE) AS zone_lon
  FROM zoned),
weather_rows AS (SELECT DISTINCT * FROM weather_daily),
daily_weather AS (
  SELECT date, avg(prcp) AS prcp, avg((tmin + tmax) / 2) AS tavg, CAST(count(DISTINCT station) AS INTEGER) AS stations
  FROM (SELECT CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                    THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
               station, prcp, tmin, tmax FROM weather_rows)
  WHERE date IS NOT NULL GROUP BY date),
crash_outcomes AS (
  SELECT *, CASE WHEN _date IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing'
                 WHEN _date < DATE '2018-01-01' THEN 'before_2018'
                 WHEN latitude = 0 THEN 'zero_latitude'
                 WHEN NOT {INSIDE_GRID_SQL} THEN 'outside_grid'
                 ELSE 'kept' END AS reason
  FROM (SELECT *, {_US_DATE_SQL.format(c="crash_date")} AS _date FROM crash_reports)),
daily_crash_counts AS (
  SELECT _date AS date, {ZONE_SQL} AS zone, count(*) AS accident_count
  FROM crash_outcomes WHERE reason = 'kept' GROUP BY ALL),
enrich_weather AS (
  SELECT z.*, w.prcp, w.tavg FROM zone_calls z LEFT JOIN daily_weather w ON z.date = w.date),
feature_frame AS (
  SELECT e.*, coalesce(c.accident_count, 0) AS accident_count, {EVENT_CLASS_SQL} AS event_type_value
  FROM enrich_weather e LEFT JOIN daily_crash_counts c ON e.date = c.date AND e.zone = c.zone
  WHERE e.response_time_in_minutes < 10),
scored AS (SELECT * FROM feature_frame WHERE prcp IS NOT NULL AND tavg IS NOT NULL),
standin AS (
  SELECT s.*, m.prediction FROM scored s JOIN (
    SELECT zone, event_type_value, avg(response_time_in_minutes) AS prediction
    FROM scored GROUP BY zone, event_type_value) m
  ON s.zone = m.zone AND s.event_type_value = m.event_type_value)
"""


def with_chain(select: str) -> str:
    """A complete reference query: the chain's CTEs followed by ``select``."""
    return f"WITH {CHAIN_SQL.strip()}\n{select.strip()}\n"
