"""Declared schemas of the raw exports.

Scans never infer types: dates and times stay text exactly as exported and
are parsed once, strictly, by :mod:`sirengrid.functions.parsing`.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Dispatch-system call export, in file column order (19 columns).
DISPATCH_CALLS_SCHEMA = _schema(
    ("cad_evnt_id", LongType()),
    ("create_date", StringType()),
    ("incident_date", StringType()),
    ("incident_time", StringType()),
    ("pct_cd", IntegerType()),
    ("boro_nm", StringType()),
    ("patrl_boro_nm", StringType()),
    ("geo_cd_x", IntegerType()),
    ("geo_cd_y", IntegerType()),
    ("radio_code", StringType()),
    ("call_source", StringType()),
    ("typ_desc", StringType()),
    ("cip_jobs", StringType()),
    ("add_ts", StringType()),
    ("disp_ts", StringType()),
    ("arrivd_ts", StringType()),
    ("closng_ts", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

# Motor-vehicle collision export.
CRASH_REPORTS_SCHEMA = _schema(
    ("collision_id", LongType()),
    ("crash_date", StringType()),
    ("crash_time", StringType()),
    ("borough", StringType()),
    ("zip_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("location", StringType()),
    ("on_street_name", StringType()),
    ("cross_street_name", StringType()),
    ("off_street_name", StringType()),
    ("number_of_persons_injured", IntegerType()),
    ("number_of_persons_killed", IntegerType()),
    ("contributing_factor_vehicle_1", StringType()),
    ("contributing_factor_vehicle_2", StringType()),
    ("vehicle_type_code_1", StringType()),
    ("vehicle_type_code_2", StringType()),
)

# Daily station summaries in US units.
WEATHER_DAILY_SCHEMA = _schema(
    ("station", StringType()),
    ("name", StringType()),
    ("date", StringType()),
    ("awnd", DoubleType()),
    ("prcp", DoubleType()),
    ("snow", DoubleType()),
    ("tavg", DoubleType()),
    ("tmax", DoubleType()),
    ("tmin", DoubleType()),
)

# Units sent to calls, one row per run.
UNIT_DISPATCHES_SCHEMA = _schema(
    ("run_id", LongType()),
    ("cad_evnt_id", LongType()),
    ("unit_id", StringType()),
    ("station_id", LongType()),
    ("disp_ts", StringType()),
    ("arrivd_ts", StringType()),
    ("clear_ts", StringType()),
)

# Stations and their positions.
STATIONS_SCHEMA = _schema(
    ("station_id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

# Named centres of square study areas.
GRID_CENTRES_SCHEMA = _schema(
    ("centre_id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("side_km", IntegerType()),
)
