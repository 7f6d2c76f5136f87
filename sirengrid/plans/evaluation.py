"""Evaluation of response-time predictions.

The scored rows are frame rows with both rain and temperature known.  The
predictor evaluated here is the stand-in model "mean response of the call's
zone and event class", which needs no fitted model and is exactly
reproducible.  Because labels are whole minutes, every report is an exact
sum over a table of (zone, class, label) cells, bounded by 2,352 zones x 4
classes x the label values: the calls are read once, combined map-side, and
never joined back to their group means.  To score another prediction column
row by row, use ``sirengrid.operators.metrics.regression_metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.operators.metrics import (
    baseline_metrics as constant_baselines,
    least_squares,
    mean_and_median,
)
from sirengrid.operators.ranking import rank_with_tolerance
from sirengrid.plans import chain
from sirengrid.sources.sinks import write_table
from sirengrid.workspace import table_path

LABEL = "response_time_in_minutes"
BIN_WIDTH = 0.5
# Least-squares features, in report order (day of year is not used).
COEFFICIENT_FEATURES = ("zone", "tavg", "prcp", "accident_count", "event_type_value")


def zone_class_means(scored: DataFrame) -> DataFrame:
    """Calls and mean response per (zone, event class) among scored rows."""
    return scored.groupBy("zone", "event_type_value").agg(
        F.count(F.lit(1)).alias("calls"), F.avg(LABEL).alias("avg_response")
    )


def standin_cells(scored: DataFrame) -> DataFrame:
    """The scored rows collapsed to one row per (zone, class, label), with the
    stand-in prediction of the cell.

    ``c`` counts the rows of a cell and ``lat_sum`` / ``lon_sum`` add their
    positions.  Labels are whole minutes, so the table is bounded by zones x
    classes x label values, and every stand-in report below is an exact sum
    over it: the calls are read once, combined map-side, and never joined
    back to their group means.
    """
    cells = scored.groupBy("zone", "event_type_value", F.col(LABEL).cast("double").alias("y")).agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("latitude").alias("lat_sum"),
        F.sum("longitude").alias("lon_sum"),
    )
    group = Window.partitionBy("zone", "event_type_value")
    return cells.withColumn(
        "prediction", F.sum(F.col("y") * F.col("c")).over(group) / F.sum("c").over(group)
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin_cells(chain.scored_frame(spark, data_dir))


def zone_class_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in prediction table: calls and mean response per zone and class."""
    return zone_class_means(chain.scored_frame(spark, data_dir)).orderBy("zone", "event_type_value")


def scorecard(cells: DataFrame) -> DataFrame:
    """Per zone: calls, mean prediction, mean response and mean call position."""
    c = F.col("c")
    return cells.groupBy("zone").agg(
        F.sum(c).alias("calls"),
        (F.sum(c * F.col("prediction")) / F.sum(c)).alias("avg_prediction"),
        (F.sum(c * F.col("y")) / F.sum(c)).alias("avg_response_time"),
        (F.sum("lat_sum") / F.sum(c)).alias("avg_latitude"),
        (F.sum("lon_sum") / F.sum(c)).alias("avg_longitude"),
    )


def zone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(_cells(spark, data_dir)).orderBy("zone")


_RANKED = ("zone", "calls", "avg_prediction", "avg_response_time", "avg_latitude", "avg_longitude", "rank")


def rank_zones(card: DataFrame, best_first: bool) -> DataFrame:
    """All zones ranked by mean prediction (lowest first when ``best_first``)."""
    return rank_with_tolerance(card, "avg_prediction", "zone", descending=not best_first).select(*_RANKED)


def best_zones(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Zones from the lowest mean predicted response; written as its own table."""
    ranked = rank_zones(scorecard(_cells(spark, data_dir)), best_first=True)
    return write_table(ranked, table_path(spark, data_dir, "best_zones", output_dir))


def worst_zones(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Zones from the highest mean predicted response; written apart from best_zones."""
    ranked = rank_zones(scorecard(_cells(spark, data_dir)), best_first=False)
    return write_table(ranked, table_path(spark, data_dir, "worst_zones", output_dir))


def cell_metrics(cells: DataFrame) -> DataFrame:
    """n, RMSE, MAE and R squared of the cells' predictions, weighted by ``c``.

    Equal to ``regression_metrics`` over the rows the cells summarise.
    """
    c, y, p = F.col("c"), F.col("y"), F.col("prediction")
    everything = Window.partitionBy(F.lit(1))
    weighted = cells.withColumn("_mean", F.sum(c * y).over(everything) / F.sum(c).over(everything))
    sums = weighted.agg(
        F.sum(c).alias("n"),
        F.sum(c * (y - p) * (y - p)).alias("_sse"),
        F.sum(c * F.abs(y - p)).alias("_sae"),
        F.sum(c * (y - F.col("_mean")) * (y - F.col("_mean"))).alias("_sst"),
    )
    return sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.sqrt(F.try_divide("_sse", "n")).alias("rmse"),
        F.try_divide("_sae", "n").alias("mae"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE, MAE and R squared of the stand-in prediction."""
    return cell_metrics(_cells(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the constant mean and constant (lower) median predictions."""
    return constant_baselines(chain.scored_frame(spark, data_dir), LABEL).select(
        "predictor", "value", "rmse", "mae", "r2"
    )


def response_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and lower median response of the scored calls."""
    summary = mean_and_median(chain.scored_frame(spark, data_dir), LABEL)
    return summary.select(
        "n", F.col("mean").alias("mean_response"), F.col("median").cast("int").alias("median_response")
    )


def trend_by_day(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy(F.col("day_of_year").cast("int").alias("day_of_year"))
        .agg(F.count(F.lit(1)).alias("calls"), F.avg(LABEL).alias("avg_response"))
        .orderBy("day_of_year")
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response per day of year (1-366), all years pooled, in day order."""
    return trend_by_day(chain.scored_frame(spark, data_dir))


def scatter_table(cells: DataFrame) -> DataFrame:
    binned = cells.groupBy(
        (F.floor(F.col("prediction") / BIN_WIDTH) * BIN_WIDTH).cast("double").alias("bin_start"),
        F.col("y").cast("int").alias("actual"),
    ).agg(F.sum("c").cast("long").alias("calls"))
    return binned.orderBy("bin_start", "actual")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per half-minute prediction bin and actual minutes: the scatter-plot table."""
    return scatter_table(_cells(spark, data_dir))


def residual_table(cells: DataFrame) -> DataFrame:
    residual = F.col("y") - F.col("prediction")
    binned = cells.groupBy((F.floor(residual / BIN_WIDTH) * BIN_WIDTH).cast("double").alias("bin_start")).agg(
        F.sum("c").cast("long").alias("calls")
    )
    return binned.orderBy("bin_start")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per half-minute bin of actual minus predicted minutes."""
    return residual_table(_cells(spark, data_dir))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficient of each feature for response minutes."""
    return least_squares(chain.scored_frame(spark, data_dir), LABEL, COEFFICIENT_FEATURES)


def metrics_table(cells: DataFrame, scored: DataFrame) -> DataFrame:
    """Model, mean and median rows of n, RMSE, MAE and R squared."""
    model = cell_metrics(cells).select(F.lit("model").alias("predictor"), "n", "rmse", "mae", "r2")
    baselines = constant_baselines(scored, LABEL).select("predictor", "n", "rmse", "mae", "r2")
    return model.unionByName(baselines)


def evaluation_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluate predictions against the constant baselines and write every side table.

    Writes best_zones, worst_zones, metrics, linear_coefficients, daily_trend,
    predicted_vs_actual and residual_histogram under the output folder and
    returns the metrics rows.  The scored rows are stored once and every
    report reads them, so the export is scanned a single time.
    """

    def path(name: str) -> str:
        return table_path(spark, data_dir, f"evaluation_report/{name}", output_dir)

    scored = write_table(chain.scored_frame(spark, data_dir), path("scored_calls"))
    cells = write_table(standin_cells(scored), path("standin_cells"))
    card = scorecard(cells)
    write_table(rank_zones(card, best_first=True), path("best_zones"))
    write_table(rank_zones(card, best_first=False), path("worst_zones"))
    write_table(least_squares(scored, LABEL, COEFFICIENT_FEATURES), path("linear_coefficients"))
    write_table(trend_by_day(scored), path("daily_trend"))
    write_table(scatter_table(cells), path("predicted_vs_actual"))
    write_table(residual_table(cells), path("residual_histogram"))
    return write_table(metrics_table(cells, scored), path("metrics"))


# Reference SQL (DuckDB) for the jobs above; see ``chain.with_chain``.
ZONE_CLASS_RESPONSE_SQL = chain.with_chain(
    """
SELECT zone, event_type_value, count(*) AS calls, avg(response_time_in_minutes) AS avg_response
FROM scored GROUP BY zone, event_type_value"""
)
_SCORECARD_SQL = """
SELECT zone, count(*) AS calls, avg(prediction) AS avg_prediction,
       avg(response_time_in_minutes) AS avg_response_time, avg(latitude) AS avg_latitude,
       avg(longitude) AS avg_longitude
FROM standin GROUP BY zone"""
ZONE_SCORECARD_SQL = chain.with_chain(_SCORECARD_SQL)
BEST_ZONES_SQL = chain.with_chain(
    f"""
SELECT *, CAST(row_number() OVER (ORDER BY round(avg_prediction, 9), zone) AS INTEGER) AS rank
FROM ({_SCORECARD_SQL})"""
)
WORST_ZONES_SQL = chain.with_chain(
    f"""
SELECT *, CAST(row_number() OVER (ORDER BY round(avg_prediction, 9) DESC, zone) AS INTEGER) AS rank
FROM ({_SCORECARD_SQL})"""
)
_METRICS_SQL = """
SELECT count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM (SELECT CAST(response_time_in_minutes AS DOUBLE) AS y, prediction AS p FROM standin)"""
REGRESSION_METRICS_SQL = chain.with_chain(_METRICS_SQL)
_CONSTANTS_SQL = """
constants AS (
  SELECT avg(response_time_in_minutes) AS mean,
         (SELECT min(v) FROM (SELECT response_time_in_minutes AS v,
                                     sum(count(*)) OVER (ORDER BY response_time_in_minutes) AS cum,
                                     sum(count(*)) OVER () AS n
                              FROM scored GROUP BY response_time_in_minutes) WHERE 2 * cum >= n) AS median
  FROM scored),
baselines AS (
  SELECT 'mean' AS predictor, 0 AS pos, mean AS value FROM constants
  UNION ALL SELECT 'median', 1, median FROM constants),
baseline_rows AS (
  SELECT b.predictor, b.pos, CAST(b.value AS DOUBLE) AS value, count(s.zone) AS n,
         sqrt(avg((s.response_time_in_minutes - b.value) ^ 2)) AS rmse,
         avg(abs(s.response_time_in_minutes - b.value)) AS mae,
         CASE WHEN var_pop(s.response_time_in_minutes) > 0
              THEN 1 - sum((s.response_time_in_minutes - b.value) ^ 2)
                       / (var_pop(s.response_time_in_minutes) * count(*)) END AS r2
  FROM baselines b, scored s GROUP BY b.predictor, b.pos, b.value)
"""
BASELINE_METRICS_SQL = chain.with_chain(
    "," + _CONSTANTS_SQL + "SELECT predictor, value, rmse, mae, r2 FROM baseline_rows ORDER BY pos"
)
RESPONSE_MEAN_MEDIAN_SQL = chain.with_chain(
    "," + _CONSTANTS_SQL + """
SELECT (SELECT count(*) FROM scored) AS n, mean AS mean_response, CAST(median AS INTEGER) AS median_response
FROM constants"""
)
DAILY_TREND_SQL = chain.with_chain(
    """
SELECT day_of_year, count(*) AS calls, avg(response_time_in_minutes) AS avg_response
FROM scored GROUP BY day_of_year ORDER BY day_of_year"""
)
PREDICTED_VS_ACTUAL_SQL = chain.with_chain(
    """
SELECT floor(prediction / 0.5) * 0.5 AS bin_start, response_time_in_minutes AS actual, count(*) AS calls
FROM standin GROUP BY ALL ORDER BY 1, 2"""
)
RESIDUAL_HISTOGRAM_SQL = chain.with_chain(
    """
SELECT floor((response_time_in_minutes - prediction) / 0.5) * 0.5 AS bin_start, count(*) AS calls
FROM standin GROUP BY ALL ORDER BY 1"""
)
EVALUATION_REPORT_SQL = chain.with_chain(
    "," + _CONSTANTS_SQL + f"""
SELECT 'model' AS predictor, * FROM ({_METRICS_SQL})
UNION ALL SELECT predictor, n, rmse, mae, r2 FROM baseline_rows"""
)
