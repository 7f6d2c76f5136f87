"""Demand forecasts: calls and baseline against SQL, accuracy, and no look ahead."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sirengrid.plans import demand
from sirengrid.sources.tables import read_dispatch_calls
from sirengrid.testing import compare


def test_calls_and_baseline_equal_sql_and_forecast_is_accurate(spark, small):
    found = demand.zone_demand_forecast(spark, small).cache()
    same, message = compare(found, demand.ZONE_DEMAND_BASELINE_SQL, small)
    assert same, message
    rows = found.collect()
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    forecast, baseline = (sum((r[c] - r.calls) ** 2 for r in rows) for c in ("forecast", "baseline"))
    assert forecast <= 1.02 * baseline


def test_later_calls_never_change_a_forecast(spark, odd):
    raw = read_dispatch_calls(spark, odd)
    last = demand.calls_by_day_zone(raw).agg(F.date_format(F.max("date"), "MM/dd/yyyy")).first()[0]
    month = f"{last[:2]}/(1[0-9]|2[0-9])/{last[6:]}"
    fewer = raw.where(~F.coalesce(F.col("incident_date").rlike(month), F.lit(False)) | (F.col("incident_date") == last))
    before, after = ({(r.date, r.zone): r.forecast for r in demand.backtest_forecast(t).collect()} for t in (raw, fewer))
    assert before and before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k], rel_tol=1e-12) for k in before)


def test_no_calls(spark, odd):
    assert demand.backtest_forecast(read_dispatch_calls(spark, odd).limit(0)).collect() == []


def test_busy_weekday(spark):
    """Calls that come on Mondays only, apart from one, are expected on Mondays."""
    import datetime as dt

    monday = dt.date(2020, 1, 6)
    days = [monday + dt.timedelta(days=7 * week) for week in range(60) for _ in range(20)] + [monday + dt.timedelta(days=2)]
    made = [(i, f"{day:%m/%d/%Y}", 40.7, -73.9) for i, day in enumerate(days)]
    calls = spark.createDataFrame(made, "cad_evnt_id long, incident_date string, latitude double, longitude double")
    found = demand.backtest_forecast(calls).collect()
    assert len(found) == 28
    for r in found:
        assert (r.forecast > 2 * r.baseline) if r.date.weekday() == 0 else (r.forecast < r.baseline / 2)
