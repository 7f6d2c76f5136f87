"""Declared schemas, readers for the four input tables, and sinks."""

from sirengrid.sources.schemas import (
    CRASH_REPORTS_SCHEMA,
    DISPATCH_CALLS_SCHEMA,
    GRID_CENTRES_SCHEMA,
    WEATHER_DAILY_SCHEMA,
)
from sirengrid.sources.tables import (
    read_crash_reports,
    read_csv,
    read_dispatch_calls,
    read_grid_centres,
    read_table,
    read_weather_daily,
)
from sirengrid.sources.sinks import load_model, save_model, write_partitioned, write_table

__all__ = [
    "CRASH_REPORTS_SCHEMA",
    "DISPATCH_CALLS_SCHEMA",
    "GRID_CENTRES_SCHEMA",
    "WEATHER_DAILY_SCHEMA",
    "read_crash_reports",
    "read_csv",
    "read_dispatch_calls",
    "read_grid_centres",
    "read_table",
    "read_weather_daily",
    "load_model",
    "save_model",
    "write_partitioned",
    "write_table",
]
