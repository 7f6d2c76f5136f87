"""Forecasts of how many calls each zone will have, for planning crews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.parsing import us_date
from sirengrid.operators.forecast import forecast_demand
from sirengrid.operators.joins import freeze
from sirengrid.operators.zoning import assign_zone
from sirengrid.plans import chain
from sirengrid.sources.tables import read_dispatch_calls

HORIZON_DAYS = 28


def calls_by_day_zone(raw_calls: DataFrame) -> DataFrame:
    """``calls`` per incident date and zone; repeated exports of a call count once."""
    placed = assign_zone(raw_calls.select("cad_evnt_id", "incident_date", "latitude", "longitude"))
    dated = placed.select("cad_evnt_id", us_date("incident_date").alias("date"), "zone").dropDuplicates(["cad_evnt_id"])
    return dated.where("date IS NOT NULL").groupBy("date", "zone").agg(F.count(F.lit(1)).alias("calls"))


def backtest_forecast(raw_calls: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from the days before, next to the calls that came."""
    daily = freeze(calls_by_day_zone(raw_calls))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    start = last - dt.timedelta(days=horizon - 1)
    found = forecast_demand(daily, min(first, start), start, horizon).join(daily, ["date", "zone"], "left")
    return found.select("date", "zone", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"), "baseline", "forecast")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's calls per day of the last four weeks, as forecast from all earlier days, and as they came."""
    return backtest_forecast(read_dispatch_calls(spark, data_dir))


# Reference SQL (DuckDB) for the calls and the constant baseline that a forecast is compared with.
ZONE_DEMAND_BASELINE_SQL = chain.with_chain(
    f"""
, placed AS (
  SELECT DISTINCT ON (cad_evnt_id) _date AS date, {chain.ZONE_SQL} AS zone
  FROM parsed_calls WHERE _date IS NOT NULL AND {chain.INSIDE_GRID_SQL}),
span AS (SELECT min(date) AS first, max(date) - 27 AS start FROM placed),
ahead AS (SELECT CAST(start + CAST(i AS INTEGER) AS DATE) AS date FROM span, range(28) r(i)),
rates AS (SELECT zone, count(*) / any_value(start - first) AS baseline FROM placed, span WHERE date < start GROUP BY zone)
SELECT a.date, r.zone, (SELECT count(*) FROM placed p WHERE p.date = a.date AND p.zone = r.zone) AS calls, baseline
FROM ahead a CROSS JOIN rates r"""
)
