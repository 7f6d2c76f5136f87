"""Column builders: every function returns a ``pyspark.sql.Column``.

They compile to JVM expressions inside whole-stage code generation, so no
Python runs per row.
"""

from sirengrid.functions.events import DEFAULT_EVENT_RULES, event_class
from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.parsing import (
    iso_date,
    response_minutes,
    us_date,
    wall_clock_seconds,
)
from sirengrid.functions.regions import BOROUGH_BOXES, BOROUGH_INCOME, borough_of, borough_income

__all__ = [
    "DEFAULT_EVENT_RULES",
    "event_class",
    "DEFAULT_GRID",
    "DegreeGrid",
    "iso_date",
    "response_minutes",
    "us_date",
    "wall_clock_seconds",
    "BOROUGH_BOXES",
    "BOROUGH_INCOME",
    "borough_of",
    "borough_income",
]
