"""Descriptive reports over the training table: zones, days, classes, boroughs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.functions.regions import borough_income, borough_of
from sirengrid.operators.calls import with_outcome, incident_hour
from sirengrid.operators.charts import heatmap_matrix
from sirengrid.operators.metrics import correlations
from sirengrid.operators.ranking import rank_with_tolerance
from sirengrid.plans import chain
from sirengrid.sources.tables import read_dispatch_calls

# Percentile sketch accuracy: relative rank error of 1/10,000.
QUANTILE_ACCURACY = 10_000


def slowest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by mean response, slowest first, with their conditions.

    One aggregation over the frame (partial sums map-side, at most one row
    per zone per task), then a rank over at most 2,352 zone rows.
    """
    per_zone = chain.frame(spark, data_dir).groupBy("zone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("response_time_in_minutes").alias("avg_response"),
        F.avg("accident_count").alias("avg_accident_count"),
        F.avg("prcp").alias("avg_prcp"),
        F.avg("tavg").alias("avg_tavg"),
    )
    ranked = rank_with_tolerance(per_zone, "avg_response", "zone", descending=True)
    return ranked.select(
        "zone", "rank", "calls", "avg_response", "avg_accident_count", "avg_prcp", "avg_tavg"
    )


def zone_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and zone: calls, mean response, and the pair's crashes and weather."""
    return chain.frame(spark, data_dir).groupBy("date", "zone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("response_time_in_minutes").alias("avg_response"),
        F.max("accident_count").alias("accident_count"),
        F.max("prcp").alias("prcp"),
        F.max("tavg").alias("tavg"),
    )


def daily_city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame date: city-wide calls, mean response, crashes and weather.

    Both sides of each join are per-date aggregates (one row per day).
    """
    per_day = chain.frame(spark, data_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("response_time_in_minutes").alias("avg_response"),
    )
    crashes = chain.crash_counts(spark, data_dir).groupBy("date").agg(
        F.sum("accident_count").alias("crashes")
    )
    weather = chain.weather_by_day(spark, data_dir).select("date", "prcp", "tavg")
    return (
        per_day.join(crashes, "date", "left")
        .join(weather, "date", "left")
        .select(
            "date",
            "calls",
            "avg_response",
            F.coalesce(F.col("crashes"), F.lit(0)).cast("long").alias("crashes"),
            "prcp",
            "tavg",
        )
        .orderBy("date")
    )


def response_by_event_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean response and share of all calls per event class (0-3)."""
    per_class = chain.frame(spark, data_dir).groupBy("event_type_value").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("response_time_in_minutes").alias("avg_response"),
    )
    # At most four class rows: the window runs on the aggregate only.
    total = F.sum("calls").over(Window.partitionBy(F.lit(1)))
    return per_class.withColumn("share", F.col("calls") / total).orderBy("event_type_value")


def response_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean response per borough of the call's own point, with mean income."""
    with_borough = chain.frame(spark, data_dir).withColumn("borough", borough_of("latitude", "longitude"))
    per_borough = with_borough.groupBy("borough").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("response_time_in_minutes").alias("avg_response"),
    )
    return per_borough.withColumn("mean_income", borough_income("borough")).orderBy("borough")


def event_class_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of response minutes per event class.

    ``percentile_approx`` merges fixed-size sketches, so no class is ever
    gathered into one task however large it is.
    """
    q = F.percentile_approx("response_time_in_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    per_class = chain.frame(spark, data_dir).groupBy("event_type_value").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("_q")
    )
    return per_class.select(
        "event_type_value",
        "calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    ).orderBy("event_type_value")


def zone_median_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median response minutes per zone (sketch-based, see above)."""
    q = F.percentile_approx("response_time_in_minutes", 0.5, QUANTILE_ACCURACY)
    return (
        chain.frame(spark, data_dir)
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("calls"), q.cast("int").alias("median_response"))
        .orderBy("zone")
    )


def response_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per grid cell as a 42-row (north to south) by 56-column matrix."""
    per_zone = chain.frame(spark, data_dir).groupBy("zone").agg(
        F.avg("response_time_in_minutes").alias("value")
    )
    return heatmap_matrix(per_zone, "value", fill=None, value_type="double")


def zone_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: calls and mean response on wet days (rain above 0) and dry days,
    and the wet-minus-dry gap, over calls whose day has known rain.

    Zones whose responses slow most in rain are the first candidates for
    extra wet-weather cover.  One aggregation, at most one row per zone.
    """
    y = F.col("response_time_in_minutes")
    wet = F.col("prcp") > 0
    per_zone = (
        chain.frame(spark, data_dir)
        .where(F.col("prcp").isNotNull())
        .groupBy("zone")
        .agg(
            F.count(F.when(wet, 1)).alias("wet_calls"),
            F.count(F.when(~wet, 1)).alias("dry_calls"),
            F.avg(F.when(wet, y)).alias("wet_avg_response"),
            F.avg(F.when(~wet, y)).alias("dry_avg_response"),
        )
    )
    return per_zone.withColumn(
        "wet_minus_dry", F.col("wet_avg_response") - F.col("dry_avg_response")
    ).orderBy("zone")


def crash_response_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: calls and mean response on zone-days with at least one
    crash against zone-days without, and the difference (with minus without).

    Shows where nearby crashes slow responses most.  The borough is that of
    the call's own point; one aggregation, at most one row per borough.
    """
    y = F.col("response_time_in_minutes")
    crashed = F.col("accident_count") > 0
    per_borough = (
        chain.frame(spark, data_dir)
        .withColumn("borough", borough_of("latitude", "longitude"))
        .groupBy("borough")
        .agg(
            F.count(F.when(crashed, 1)).alias("calls_with_crash"),
            F.count(F.when(~crashed, 1)).alias("calls_without_crash"),
            F.avg(F.when(crashed, y)).alias("avg_response_with_crash"),
            F.avg(F.when(~crashed, y)).alias("avg_response_without_crash"),
        )
    )
    return per_borough.withColumn(
        "lift", F.col("avg_response_with_crash") - F.col("avg_response_without_crash")
    ).orderBy("borough")


def hourly_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean response per hour of the incident (0-23) and event class,
    over the calls that reach the training table.

    Staffing plans start from the hours whose responses are slowest.  The
    incident time is not carried into the training table, so this reads the
    export once, keeps the calls whose outcome is ``kept`` (exactly the
    training-table calls) and aggregates; calls with an unreadable incident
    time form a null hour.
    """
    raw = read_dispatch_calls(spark, data_dir)
    graded = with_outcome(raw, DEFAULT_GRID)
    kept = F.struct(
        incident_hour().alias("hour"),
        event_class("typ_desc").alias("event_type_value"),
        F.col("response_time_in_minutes").alias("response_time_in_minutes"),
    )
    rows = graded.select(F.inline(F.when(F.col("reason") == "kept", F.array(kept))))
    return (
        rows.groupBy("hour", "event_type_value")
        .agg(F.count(F.lit(1)).alias("calls"), F.avg("response_time_in_minutes").alias("avg_response"))
        .orderBy("hour", "event_type_value")
    )


# Features whose correlation with the label is reported, in report order.
CORRELATION_FEATURES = ("tavg", "prcp", "event_type_value", "zone", "day_of_year")


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of response minutes with each feature over complete rows."""
    label = "response_time_in_minutes"
    rows = chain.frame(spark, data_dir).na.drop(subset=[label, *CORRELATION_FEATURES])
    return correlations(rows, label, CORRELATION_FEATURES)


# Reference SQL (DuckDB) for the jobs above; see ``chain.with_chain``.  Ranks
# order by the exact mean then zone; ties closer than 1e-9 relative do not
# occur between distinct means of whole-minute labels at these sizes.
SLOWEST_ZONES_SQL = chain.with_chain(
    """
SELECT zone, CAST(row_number() OVER (ORDER BY avg_response DESC, zone) AS INTEGER) AS rank,
       calls, avg_response, avg_accident_count, avg_prcp, avg_tavg
FROM (SELECT zone, count(*) AS calls, avg(response_time_in_minutes) AS avg_response,
             avg(accident_count) AS avg_accident_count, avg(prcp) AS avg_prcp, avg(tavg) AS avg_tavg
      FROM feature_frame GROUP BY zone)"""
)
ZONE_DAY_PANEL_SQL = chain.with_chain(
    """
SELECT date, zone, count(*) AS calls, avg(response_time_in_minutes) AS avg_response,
       max(accident_count) AS accident_count, max(prcp) AS prcp, max(tavg) AS tavg
FROM feature_frame GROUP BY date, zone"""
)
DAILY_CITY_PANEL_SQL = chain.with_chain(
    """
SELECT f.date, f.calls, f.avg_response, coalesce(c.crashes, 0) AS crashes, w.prcp, w.tavg
FROM (SELECT date, count(*) AS calls, avg(response_time_in_minutes) AS avg_response
      FROM feature_frame GROUP BY date) f
LEFT JOIN (SELECT date, sum(accident_count) AS crashes FROM daily_crash_counts GROUP BY date) c ON f.date = c.date
LEFT JOIN daily_weather w ON f.date = w.date
ORDER BY f.date"""
)
RESPONSE_BY_EVENT_CLASS_SQL = chain.with_chain(
    """
SELECT event_type_value, count(*) AS calls, avg(response_time_in_minutes) AS avg_response,
       count(*) / sum(count(*)) OVER () AS share
FROM feature_frame GROUP BY event_type_value ORDER BY event_type_value"""
)
RESPONSE_BY_BOROUGH_SQL = chain.with_chain(
    """
SELECT borough, count(*) AS calls, avg(response_time_in_minutes) AS avg_response,
       CASE borough WHEN 'Bronx' THEN 69157 WHEN 'Brooklyn' THEN 114302 WHEN 'Manhattan' THEN 184058
                    WHEN 'Queens' THEN 109287 WHEN 'Staten Island' THEN 122431 ELSE 0 END AS mean_income
FROM (SELECT *, CASE
        WHEN latitude BETWEEN 40.7850 AND 40.9153 AND longitude BETWEEN -73.9330 AND -73.7654 THEN 'Bronx'
        WHEN latitude BETWEEN 40.5704 AND 40.7395 AND longitude BETWEEN -74.0421 AND -73.8330 THEN 'Brooklyn'
        WHEN latitude BETWEEN 40.6804 AND 40.8820 AND longitude BETWEEN -74.0479 AND -73.9070 THEN 'Manhattan'
        WHEN latitude BETWEEN 40.4895 AND 40.8012 AND longitude BETWEEN -73.9626 AND -73.7004 THEN 'Queens'
        WHEN latitude BETWEEN 40.4774 AND 40.6512 AND longitude BETWEEN -74.2590 AND -74.0346 THEN 'Staten Island'
        ELSE 'Unknown' END AS borough FROM feature_frame)
GROUP BY borough ORDER BY borough"""
)


def _response_matrix_sql() -> str:
    cells = ",\n       ".join(f"max(CASE WHEN zone // 42 = {c} THEN v END) AS c{c:02d}" for c in range(56))
    return f"""
SELECT r.row_index, {cells}
FROM (SELECT CAST(range AS INTEGER) AS row_index FROM range(42)) r
LEFT JOIN (SELECT zone, avg(response_time_in_minutes) AS v FROM feature_frame GROUP BY zone) s
  ON s.zone % 42 = r.row_index
GROUP BY r.row_index ORDER BY r.row_index"""


RESPONSE_HEATMAP_MATRIX_SQL = chain.with_chain(_response_matrix_sql())


def _correlation_sql() -> str:
    parts = []
    for pos, f in enumerate(CORRELATION_FEATURES):
        parts.append(
            f"SELECT '{f}' AS feature, {pos} AS pos, "
            f"CASE WHEN count(*) >= 2 AND stddev_pop(y) > 0 AND stddev_pop({f}) > 0 "
            f"THEN covar_pop(y, {f}) / (stddev_pop(y) * stddev_pop({f})) END AS r FROM kept"
        )
    features = ", ".join(CORRELATION_FEATURES)
    nonnull = " AND ".join(f"{f} IS NOT NULL" for f in CORRELATION_FEATURES)
    return (
        f", kept AS (SELECT CAST(response_time_in_minutes AS DOUBLE) AS y, {features} FROM feature_frame "
        f"WHERE response_time_in_minutes IS NOT NULL AND {nonnull})\n"
        "SELECT feature, r FROM (" + " UNION ALL ".join(parts) + ") ORDER BY pos"
    )


CORRELATION_REPORT_SQL = chain.with_chain("").rstrip() + _correlation_sql() + "\n"
ZONE_WEATHER_SENSITIVITY_SQL = chain.with_chain(
    """
SELECT zone, count(*) FILTER (WHERE prcp > 0) AS wet_calls, count(*) FILTER (WHERE prcp = 0) AS dry_calls,
       avg(response_time_in_minutes) FILTER (WHERE prcp > 0) AS wet_avg_response,
       avg(response_time_in_minutes) FILTER (WHERE prcp = 0) AS dry_avg_response,
       avg(response_time_in_minutes) FILTER (WHERE prcp > 0)
         - avg(response_time_in_minutes) FILTER (WHERE prcp = 0) AS wet_minus_dry
FROM feature_frame WHERE prcp IS NOT NULL GROUP BY zone ORDER BY zone"""
)
CRASH_RESPONSE_LIFT_SQL = chain.with_chain(
    """
SELECT borough,
       count(*) FILTER (WHERE accident_count > 0) AS calls_with_crash,
       count(*) FILTER (WHERE accident_count = 0) AS calls_without_crash,
       avg(response_time_in_minutes) FILTER (WHERE accident_count > 0) AS avg_response_with_crash,
       avg(response_time_in_minutes) FILTER (WHERE accident_count = 0) AS avg_response_without_crash,
       avg(response_time_in_minutes) FILTER (WHERE accident_count > 0)
         - avg(response_time_in_minutes) FILTER (WHERE accident_count = 0) AS lift
FROM (SELECT *, CASE
        WHEN latitude BETWEEN 40.7850 AND 40.9153 AND longitude BETWEEN -73.9330 AND -73.7654 THEN 'Bronx'
        WHEN latitude BETWEEN 40.5704 AND 40.7395 AND longitude BETWEEN -74.0421 AND -73.8330 THEN 'Brooklyn'
        WHEN latitude BETWEEN 40.6804 AND 40.8820 AND longitude BETWEEN -74.0479 AND -73.9070 THEN 'Manhattan'
        WHEN latitude BETWEEN 40.4895 AND 40.8012 AND longitude BETWEEN -73.9626 AND -73.7004 THEN 'Queens'
        WHEN latitude BETWEEN 40.4774 AND 40.6512 AND longitude BETWEEN -74.2590 AND -74.0346 THEN 'Staten Island'
        ELSE 'Unknown' END AS borough FROM feature_frame)
GROUP BY borough ORDER BY borough"""
)
HOURLY_RESPONSE_PROFILE_SQL = chain.with_chain(
    f"""
SELECT CASE WHEN regexp_full_match(incident_time, '\\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND TRY_CAST(substr(incident_time, 1, 2) AS INTEGER) <= 23
            THEN TRY_CAST(substr(incident_time, 1, 2) AS INTEGER) END AS hour,
       {chain.EVENT_CLASS_SQL} AS event_type_value,
       count(*) AS calls,
       avg(trunc((_arr - _disp) / 60)) AS avg_response
FROM outcomes WHERE reason = 'kept' GROUP BY ALL ORDER BY 1, 2"""
)
