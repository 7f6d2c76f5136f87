"""Jobs over the crash export: cleaning, daily zone counts, hotspots, heatmap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.operators.calls import reason_counts
from sirengrid.operators.charts import heatmap_matrix
from sirengrid.operators.crashes import CRASH_REASONS, crash_outcome
from sirengrid.operators.matching import accident_calls, match_nearest_call, timed_crashes
from sirengrid.operators.ranking import top_k
from sirengrid.plans import chain
from sirengrid.sources.sinks import write_table
from sirengrid.sources.tables import read_crash_reports, read_dispatch_calls
from sirengrid.workspace import table_path

HOTSPOTS = 10


def daily_crash_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Crashes per day and grid zone since 2018, written as a table."""
    counts = chain.crash_counts(spark, data_dir).select(
        "date", F.col("zone").cast("int"), F.col("accident_count").cast("long")
    )
    return write_table(counts, table_path(spark, data_dir, "daily_crash_counts", output_dir))


def crash_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per outcome: missing, before_2018, zero_latitude, outside_grid, kept."""
    reasons = read_crash_reports(spark, data_dir).select(crash_outcome(DEFAULT_GRID).alias("reason"))
    return reason_counts(reasons, CRASH_REASONS)


def crash_hotspots(spark: SparkSession, data_dir: str, k: int = HOTSPOTS) -> DataFrame:
    """The ``k`` day-and-zone pairs with the most crashes (ties: earlier date, lower zone)."""
    counts = chain.crash_counts(spark, data_dir)
    order = [F.desc("accident_count"), F.asc("date"), F.asc("zone")]
    return top_k(counts, k, order).select("rank", "date", "zone", "accident_count")


def crash_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash totals per grid cell since 2018 as a 42 x 56 matrix (0 for empty cells)."""
    per_zone = chain.crash_counts(spark, data_dir).groupBy("zone").agg(
        F.sum("accident_count").alias("value")
    )
    return heatmap_matrix(per_zone, "value", fill=0, value_type="long")


def crash_call_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted crash with the vehicle-accident call of its day and zone that came in closest to it."""
    crashes = timed_crashes(read_crash_reports(spark, data_dir))
    calls = accident_calls(read_dispatch_calls(spark, data_dir))
    return match_nearest_call(crashes, calls).select(
        "collision_id", "date", "zone", "number_of_persons_injured", "cad_evnt_id", "gap_seconds", "response_time_in_minutes"
    )


# Reference SQL (DuckDB) for the jobs above; see ``chain.with_chain``.
DAILY_CRASH_COUNTS_SQL = chain.with_chain("SELECT date, zone, accident_count FROM daily_crash_counts")
CRASH_DROP_COUNTS_SQL = chain.with_chain(
    """
SELECT r.reason, coalesce(c.rows, 0) AS rows
FROM (VALUES ('missing', 0), ('before_2018', 1), ('zero_latitude', 2), ('outside_grid', 3), ('kept', 4)) r(reason, pos)
LEFT JOIN (SELECT reason, count(*) AS rows FROM crash_outcomes GROUP BY reason) c ON r.reason = c.reason
ORDER BY r.pos"""
)
CRASH_HOTSPOTS_SQL = chain.with_chain(
    """
SELECT CAST(row_number() OVER (ORDER BY accident_count DESC, date, zone) AS INTEGER) AS rank,
       date, zone, accident_count
FROM daily_crash_counts ORDER BY accident_count DESC, date, zone LIMIT 10"""
)


def _matrix_sql(source: str, value: str, fill: str) -> str:
    """Pivot a per-zone value into 42 grid rows by 56 columns c00..c55."""
    cells = ",\n       ".join(
        f"coalesce(max(CASE WHEN zone // 42 = {c} THEN {value} END), {fill}) AS c{c:02d}" for c in range(56)
    )
    return f"""
SELECT r.row_index, {cells}
FROM (SELECT CAST(range AS INTEGER) AS row_index FROM range(42)) r
LEFT JOIN {source} s ON s.zone % 42 = r.row_index
GROUP BY r.row_index ORDER BY r.row_index"""


CRASH_HEATMAP_MATRIX_SQL = chain.with_chain(
    "SELECT * FROM (" + _matrix_sql(
        "(SELECT zone, sum(accident_count) AS total FROM daily_crash_counts GROUP BY zone)", "total", "0"
    ) + ")"
)

_TIME_SQL = "CASE WHEN regexp_full_match({c}, '.{{10}} .{{8}} [AP]M') THEN epoch(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')) END"
CRASH_CALL_MATCHES_SQL = chain.with_chain(
    f"""
, accidents AS (
  SELECT cad_evnt_id, {chain.ZONE_SQL} AS zone, added AS at, CAST(to_timestamp(added) AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN trunc((_arr - _disp) / 60) > 0 THEN CAST(trunc((_arr - _disp) / 60) AS INTEGER) END AS minutes
  FROM (SELECT DISTINCT ON (cad_evnt_id) *, {_TIME_SQL.format(c="add_ts")} AS added FROM parsed_calls)
  WHERE {chain.EVENT_CLASS_SQL} = 1 AND {chain.INSIDE_GRID_SQL} AND added IS NOT NULL),
crashes AS (
  SELECT collision_id, _date AS date, {chain.ZONE_SQL} AS zone, number_of_persons_injured,
         CASE WHEN regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
              THEN epoch(_date) + 3600 * CAST(split_part(crash_time, ':', 1) AS INTEGER)
                   + 60 * CAST(split_part(crash_time, ':', 2) AS INTEGER) END AS at
  FROM (SELECT DISTINCT ON (collision_id) * FROM crash_outcomes WHERE reason = 'kept'))
SELECT collision_id, c.date, c.zone, number_of_persons_injured, a.cad_evnt_id,
       CAST(a.at - c.at AS BIGINT) AS gap_seconds, a.minutes AS response_time_in_minutes
FROM crashes c LEFT JOIN accidents a ON a.date = c.date AND a.zone = c.zone AND c.at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY abs(a.at - c.at), a.at, a.cad_evnt_id) = 1"""
)
