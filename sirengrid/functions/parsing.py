"""Strict, time-zone-free parsing of the export's text dates and times.

The exports store dates as ``MM/dd/yyyy`` and times as
``MM/dd/yyyy hh:mm:ss AM``.  Anything else (empty text, ISO forms,
impossible dates such as 02/30) parses to null, never to an error, whatever
the session's ANSI setting.  Times are wall-clock readings: a difference is
taken on the local clock face, so a spring clock change never shortens or
lengthens a response (01:58 to 03:03 on that night is 65 minutes), and the
session time zone has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
US_TIMESTAMP_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text to DATE; anything else to null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else to null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def wall_clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 on the wall clock for ``MM/dd/yyyy hh:mm:ss AM`` text.

    The reading is parsed with an explicit ``+00:00`` offset appended, so it
    maps to one fixed instant whatever the session time zone: differences are
    exact wall-clock durations, and a reading inside a daylight-saving gap is
    still valid.  The pattern check keeps the accepted text strict (two-digit
    fields, upper-case AM/PM); the parser rejects impossible dates and hours.
    """
    c = _col(c)
    anchored = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit("MM/dd/yyyy hh:mm:ss a XXX"))
    return F.when(c.rlike(US_TIMESTAMP_PATTERN), F.unix_seconds(anchored))


def response_minutes(dispatched: Column | str, arrived: Column | str) -> Column:
    """Whole minutes from dispatch to arrival, truncated toward zero.

    59 s gives 0, 600 s gives 10 and -90 s gives -1.  Null when either
    reading is missing or does not parse, or when the gap exceeds an INT.
    """
    gap = wall_clock_seconds(arrived) - wall_clock_seconds(dispatched)
    whole = F.floor(F.abs(gap) / F.lit(60))
    return F.when(gap >= 0, whole).otherwise(-whole).try_cast("int")
