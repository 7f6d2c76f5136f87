"""Readers for the input tables, always with a declared schema.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Declaring the schema skips inference, lets the scan prune columns
and push filters into the Parquet reader, and fails loudly when an export
changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirengrid.sources.schemas import (
    CRASH_REPORTS_SCHEMA,
    DISPATCH_CALLS_SCHEMA,
    GRID_CENTRES_SCHEMA,
    STATIONS_SCHEMA,
    UNIT_DISPATCHES_SCHEMA,
    WEATHER_DAILY_SCHEMA,
)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the given schema."""
    return spark.read.schema(schema).parquet(table_location(data_dir, name))


def read_dispatch_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dispatch_calls", DISPATCH_CALLS_SCHEMA)


def read_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_reports", CRASH_REPORTS_SCHEMA)


def read_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_daily", WEATHER_DAILY_SCHEMA)


def read_grid_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_centres", GRID_CENTRES_SCHEMA)


def read_unit_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_dispatches", UNIT_DISPATCHES_SCHEMA)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations", STATIONS_SCHEMA)


# Fields are quoted where needed, and a quote inside is doubled; a backslash is an ordinary character.
# Null and empty text are both an empty field.  Outer spaces and line breaks within a field stay.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a headered CSV file or folder (local, HDFS or object store).

    With a schema the columns are typed at the scan; without one every
    column is read as text, as the raw exports are delivered.  An empty field is null.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
