"""Streaming per-day, per-zone crash counts kept current by upserts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.operators.crashes import count_by_day_zone, counted_crashes
from sirengrid.plans import chain
from sirengrid.sources.schemas import CRASH_REPORTS_SCHEMA
from sirengrid.streaming.runner import export_glob, read_stream, run
from sirengrid.workspace import table_path


EMPTY_COUNTS = "date date, zone int, accident_count long"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing written yet
        return None


def stored_counts(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest whole snapshot of the keyed table, or the newest of a batch earlier than ``before``."""
    marks = [_read(spark, f"{table}/whole/{slot}") for slot in (0, 1)]
    batches = [row["batch_id"] for mark in marks if mark is not None for row in mark.collect()]
    earlier = [batch for batch in batches if before is None or batch < before]
    if not earlier:
        return spark.createDataFrame([], EMPTY_COUNTS)
    return spark.read.schema(EMPTY_COUNTS).parquet(f"{table}/{max(earlier) % 2}")


def upsert_counts(table: str):
    """A ``foreachBatch`` function that upserts changed counts into a table with one row per date and zone.

    Two snapshots take turns: a batch merges its counts with the snapshot of the batch before and replaces the older
    one.  A snapshot counts as soon as its batch is noted beside it, so a batch that stops half-way
    leaves the last one in force, and a replayed batch gives the same table.  The table has at most one row
    per day and grid cell, so writing it anew costs little.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, slot = batch.sparkSession, batch_id % 2
        changed = batch.select("date", "zone", F.col("accident_count").cast("long")).persist()
        kept = stored_counts(spark, table, before=batch_id).join(changed, ["date", "zone"], "left_anti")
        kept.union(changed).write.mode("overwrite").parquet(f"{table}/{slot}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{table}/whole/{slot}")
        changed.unpersist()

    return write


def stream_daily_crash_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, once: bool = True
) -> DataFrame:
    """Keep crash counts per day and zone current as crash files arrive.

    The running counts live in the streaming state (no watermark: a late
    report still updates its own date), and every micro-batch upserts the
    counts it changed.
    """
    out = table_path(spark, data_dir, "stream_daily_crash_counts", output_dir)
    raw = read_stream(spark, export_glob(data_dir, "crash_reports"), CRASH_REPORTS_SCHEMA)
    counts = count_by_day_zone(counted_crashes(raw, DEFAULT_GRID))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_counts(f"{out}/counts"))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    run(writer, once)
    return stored_counts(spark, f"{out}/counts")


# Reference SQL (DuckDB) for the final table: the batch daily counts.
STREAM_DAILY_CRASH_COUNTS_SQL = chain.with_chain("SELECT date, zone, accident_count FROM daily_crash_counts")
