"""The training-table job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirengrid.plans import chain
from sirengrid.sources.schemas import CRASH_REPORTS_SCHEMA, DISPATCH_CALLS_SCHEMA, WEATHER_DAILY_SCHEMA
from sirengrid.sources.sinks import write_table
from sirengrid.sources.tables import read_csv
from sirengrid.workspace import table_path


def feature_frame(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enriched calls under ten minutes with same-day zone crash counts and an
    event class; written as a table, replacing an earlier run's table."""
    built = chain.frame(spark, data_dir, with_event_code=True)
    return write_table(built, table_path(spark, data_dir, "feature_frame", output_dir))


def csv_feature_frame(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """The training table from CSV exports (``<csv_dir>/<table>.csv``), written as CSV for whoever takes it on.

    Each export may be one file or a folder of files.  Fields may hold line breaks, so
    a file is read by one task; large exports should come in many files.
    """
    tables = {
        "dispatch_calls": DISPATCH_CALLS_SCHEMA,
        "crash_reports": CRASH_REPORTS_SCHEMA,
        "weather_daily": WEATHER_DAILY_SCHEMA,
    }
    exports = [read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema) for name, schema in tables.items()]
    built = chain.build_frame(*exports, with_event_code=True)
    return write_table(built, table_path(spark, csv_dir, "csv_feature_frame", output_dir), fmt="csv")


# Reference SQL (DuckDB); see ``chain.with_chain``.
FEATURE_FRAME_SQL = chain.with_chain("SELECT * FROM feature_frame")
