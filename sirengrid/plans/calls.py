"""Jobs over the dispatch export: labelling, drop accounting, vocabulary,
zoning and sharding."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID
from sirengrid.operators.calls import CALL_REASONS, reason_counts, recover_calls, with_reason
from sirengrid.operators.joins import freeze
from sirengrid.operators.zoning import description_vocabulary, zone_labelled_calls
from sirengrid.plans import chain
from sirengrid.sources.sinks import write_partitioned, write_table
from sirengrid.sources.tables import read_dispatch_calls, read_unit_dispatches
from sirengrid.workspace import table_path

SHARDS = 4


def prepare_calls(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled calls: complete raw rows with a positive whole-minute response.

    Reads the export with its declared schema and writes the labelled calls,
    replacing an earlier run's table.
    """
    labelled = chain.labelled_calls(spark, data_dir)
    return write_table(labelled, table_path(spark, data_dir, "prepare_calls", output_dir))


def recover_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled calls, with those regained whose missing times stand in the records of the units sent."""
    return recover_calls(read_dispatch_calls(spark, data_dir), read_unit_dispatches(spark, data_dir))


def calls_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw call with the first rule it fails (``kept`` when none)."""
    return with_reason(read_dispatch_calls(spark, data_dir), DEFAULT_GRID)


def call_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per outcome: missing, not_positive, outside_grid, too_slow, kept.

    Each raw row is counted once, repeated rows each time, so the counts sum
    to the export's row count and ``kept`` equals the feature frame's rows.
    """
    reasons = calls_with_reason(spark, data_dir).select("reason")
    return reason_counts(reasons, CALL_REASONS)


def invalid_call_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine: every raw call that is not kept, unchanged, with its reason.

    A flat map (see ``label_calls``): the reason is computed once per row and
    a kept row expands to nothing, so no pushed-down filter re-parses it.
    """
    graded = calls_with_reason(spark, data_dir)
    row = F.struct(*[F.col(c).alias(c) for c in graded.columns])
    rejected = graded.select(F.inline(F.when(F.col("reason") != "kept", F.array(row))))
    return write_table(rejected, table_path(spark, data_dir, "invalid_call_rows", output_dir))


def event_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event description with its code and number of labelled calls."""
    return chain.call_vocabulary(spark, data_dir).select("typ_desc", "event_code", "calls")


def zone_calls(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled calls placed on the grid, with cell centre, day of year and event code."""
    zoned = chain.ordered(chain.zoned_calls(spark, data_dir, with_event_code=True), chain.ZONED_COLUMNS)
    return write_table(zoned, table_path(spark, data_dir, "zone_calls", output_dir))


def shard_of(key: str = "cad_evnt_id", shards: int = SHARDS):
    """Shard number from a hash of the row's key and place, so copies of one call spread over all shards."""
    return F.pmod(F.xxhash64(F.col(key), F.monotonically_increasing_id()), F.lit(shards)).cast("int")


def shard_calls(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the labelled calls into four shards, one folder per shard.

    The shard column names the folders (``shard=0`` .. ``shard=3``) and is
    not stored inside the files.
    """
    sharded = chain.labelled_calls(spark, data_dir).withColumn("shard", shard_of())
    return write_partitioned(sharded, table_path(spark, data_dir, "shard_calls", output_dir), "shard")


def _read_shards(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:  # nothing written at this path yet
        return None


def _current_shards(spark: SparkSession, data_dir: str, output_dir: str | None) -> DataFrame:
    """The written shards, split anew if they don't hold exactly the labelled calls of today's export."""
    shards = _read_shards(spark, table_path(spark, data_dir, "shard_calls", output_dir))
    if shards is not None:
        labelled = chain.labelled_calls(spark, data_dir)
        if _fingerprint(shards.select(labelled.columns)) == _fingerprint(labelled):
            return shards
    return shard_calls(spark, data_dir, output_dir)


def shard_row_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows in each written shard, all four shards listed (0 when empty)."""
    shards = _current_shards(spark, data_dir, output_dir)
    counted = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(SHARDS).select(F.col("id").cast("int").alias("shard"))
    return (
        every.join(counted, "shard", "left")
        .select("shard", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
        .orderBy("shard")
    )


def _checksum(df: DataFrame) -> list:
    """Row count and order-independent checksum, as aggregates."""
    hashes = F.xxhash64(*[F.col(c) for c in df.columns if c != "shard"])
    return [F.count(F.lit(1)).alias("n"), F.sum(hashes.cast("decimal(38,0)")).alias("h")]


def _fingerprint(df: DataFrame) -> str:
    row = df.agg(*_checksum(df)).first()
    return f"{row['n']}:{row['h']}"


def _shard_fingerprints(shards: DataFrame) -> dict[int, str]:
    """The fingerprint of each shard (four rows)."""
    return {r["shard"]: f"{r['n']}:{r['h']}" for r in shards.groupBy("shard").agg(*_checksum(shards)).collect()}


def zone_shards(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Zone the written shards one at a time, resumably.

    Event codes come from the vocabulary of all labelled calls; when it changes,
    every shard is zoned anew.
    Each shard is zoned by its own job into its own folder (overwriting that
    folder only), and a finished shard is recorded in a small ledger table
    with a fingerprint of its input rows.  A rerun after a stop skips every
    shard whose input is unchanged since it was recorded.
    """
    shards = _current_shards(spark, data_dir, output_dir)
    out_root = table_path(spark, data_dir, "zone_shards", output_dir)
    ledger_path = table_path(spark, data_dir, "zone_shards_done", output_dir)

    vocabulary = freeze(description_vocabulary(chain.labelled_calls(spark, data_dir)))
    codes, rows = _fingerprint(vocabulary), _shard_fingerprints(shards)
    current = {shard: f"{rows.get(shard)} {codes}" for shard in range(SHARDS)}
    ledger = _read_shards(spark, ledger_path)
    latest = {} if ledger is None else {r.shard: r.fingerprint for r in ledger.orderBy("finished").collect()}
    pending = [shard for shard in range(SHARDS) if latest.get(shard) != current[shard]]

    for shard in pending:
        part = shards.where(F.col("shard") == shard).drop("shard")
        zoned = chain.ordered(zone_labelled_calls(part, vocabulary, DEFAULT_GRID), chain.ZONED_COLUMNS)
        zoned.write.mode("overwrite").parquet(f"{out_root}/shard={shard}")
        done = spark.createDataFrame([(shard, current[shard])], "shard int, fingerprint string")
        done = done.withColumn("finished", F.current_timestamp())
        done.write.mode("append").parquet(ledger_path)

    return spark.read.option("basePath", out_root).parquet(out_root)


# Reference SQL (DuckDB) for the jobs above; see ``chain.with_chain``.
PREPARED_CALLS_SQL = chain.with_chain("SELECT * FROM labelled")
CALL_DROP_COUNTS_SQL = chain.with_chain(
    """
SELECT r.reason, coalesce(c.rows, 0) AS rows
FROM (VALUES ('missing', 0), ('not_positive', 1), ('outside_grid', 2), ('too_slow', 3), ('kept', 4)) r(reason, pos)
LEFT JOIN (SELECT reason, count(*) AS rows FROM outcomes GROUP BY reason) c ON r.reason = c.reason
ORDER BY r.pos"""
)
INVALID_CALL_ROWS_SQL = chain.with_chain(
    """
SELECT cad_evnt_id, create_date, incident_date, incident_time, pct_cd, boro_nm, patrl_boro_nm, geo_cd_x,
       geo_cd_y, radio_code, call_source, typ_desc, cip_jobs, add_ts, disp_ts, arrivd_ts, closng_ts,
       latitude, longitude, reason
FROM outcomes WHERE reason <> 'kept'"""
)
EVENT_TYPE_VOCABULARY_SQL = chain.with_chain("SELECT typ_desc, event_code, calls FROM vocabulary")
ZONE_CALLS_SQL = chain.with_chain("SELECT * FROM zone_calls")
RECOVER_CALL_TIMES_SQL = chain.with_chain(
    """
, runs AS (
  SELECT cad_evnt_id,
         min(CASE WHEN regexp_full_match(disp_ts, '.{10} .{8} [AP]M') THEN epoch(try_strptime(disp_ts, '%m/%d/%Y %I:%M:%S %p')) END) AS sent,
         min(CASE WHEN regexp_full_match(arrivd_ts, '.{10} .{8} [AP]M') THEN epoch(try_strptime(arrivd_ts, '%m/%d/%Y %I:%M:%S %p')) END) AS there
  FROM unit_dispatches GROUP BY cad_evnt_id),
filled AS (
  SELECT c.*, trunc((coalesce(_arr, there) - coalesce(_disp, sent)) / 60) AS minutes,
         (_disp IS NULL AND sent IS NOT NULL) OR (_arr IS NULL AND there IS NOT NULL) AS recovered
  FROM (SELECT DISTINCT ON (cad_evnt_id) * FROM parsed_calls) c LEFT JOIN runs r ON r.cad_evnt_id = c.cad_evnt_id)
SELECT cad_evnt_id, _date AS incident_date, typ_desc, latitude, longitude,
       CAST(minutes AS INTEGER) AS response_time_in_minutes, recovered
FROM filled
WHERE _date IS NOT NULL AND typ_desc IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND minutes > 0"""
)
