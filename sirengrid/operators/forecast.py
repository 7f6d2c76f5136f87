"""Expected calls per zone and day, from the days before.

A zone's expected calls are its long-run daily rate, times how busy the weekday is in the
whole city, times how busy the last weeks were in the city, times how busy
they were in the zone beyond that.  Each factor compares counted with expected calls,
both raised by ``PRIOR_CALLS``, so that a few calls move it little.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = 84
PRIOR_CALLS = 30.0


def _factor(counted, expected):
    return (counted + PRIOR_CALLS) / (expected + PRIOR_CALLS)


def forecast_demand(daily: DataFrame, first: dt.date, start: dt.date, horizon: int) -> DataFrame:
    """(``date``, ``zone``, ``baseline``, ``forecast``) for ``horizon`` days from ``start`` on, for zones with earlier calls.

    ``daily`` has ``calls`` per date and zone, at most one row each; rows from ``start`` on are not used.  ``first`` is
    the first day of the history.  ``baseline`` is the mean number of calls per day.
    """
    days = (start - first).days
    recent_days = min(RECENT_DAYS, days)
    is_recent = F.col("date") >= F.lit(start - dt.timedelta(days=recent_days))
    past = daily.where(F.col("date") < F.lit(start)).withColumn("recent", F.when(is_recent, F.col("calls")).otherwise(0))

    # The city's seven weekdays.
    city = past.groupBy(F.weekday("date").alias("weekday")).agg(F.sum("calls").alias("calls"), F.sum("recent").alias("recent")).collect()
    rate = sum(row["calls"] for row in city) / max(days, 1)
    level = _factor(sum(row["recent"] for row in city), rate * recent_days)
    calls_on = {row["weekday"]: row["calls"] for row in city}
    ahead = []
    for day in (start + dt.timedelta(days=n) for n in range(horizon)):
        such_days = (days + 6 - (day.weekday() - first.weekday()) % 7) // 7
        busy = _factor(calls_on.get(day.weekday(), 0), rate * such_days)
        ahead.append(F.struct(F.lit(day).alias("date"), F.lit(busy * level).alias("city_factor")))

    zones = past.groupBy("zone").agg((F.sum("calls") / F.lit(days)).alias("baseline"), F.sum("recent").alias("recent"))
    own = _factor(F.col("recent"), F.col("baseline") * recent_days * level)
    return zones.select("zone", "baseline", own.alias("own"), F.inline(F.array(*ahead))).select(
        "date", "zone", "baseline", (F.col("baseline") * F.col("city_factor") * F.col("own")).alias("forecast")
    )
