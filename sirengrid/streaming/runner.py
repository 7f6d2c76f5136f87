"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def export_glob(data_dir: str, name: str) -> str:
    """Glob for an export that is either one ``<name>.parquet`` file or a folder
    of that name.  The one-letter character class makes the path a pattern,
    so the stream source watches matching files instead of requiring a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob) with a declared schema.

    A micro-batch takes all files that have arrived, unless ``files_per_batch``
    bounds it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run(writer: DataStreamWriter, once: bool = True):
    """Start a streaming query.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the caller owns it.
    """
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()
