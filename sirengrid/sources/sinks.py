"""Table and model sinks.

Every sink overwrites, so a rerun replaces earlier output instead of adding
to it.  ``write_table`` reads the written files back: callers continue from
the stored table, which cuts the lineage and means a lost executor never
forces the upstream plan to run again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from sirengrid.sources.tables import CSV_OPTIONS, read_csv

# A CSV file with line breaks inside fields can't be split, so one task reads all of it.
# This many rows of the widest export take some tens of megabytes.
CSV_ROWS_PER_FILE = 100_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    spark = df.sparkSession
    if fmt == "csv":
        df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
        return read_csv(spark, path, df.schema)
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write one sub-folder per value of ``column`` and return the stored table.

    The column becomes the folder name (``column=value``) and is left out of
    the files inside each folder; reading the root folder restores it.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    return spark.read.schema(df.schema).option("basePath", path).parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline (every stage), replacing an earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
