"""Streaming jobs equal their batch versions; sharding is complete and resumable."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sirengrid.functions.events import event_class
from sirengrid.plans import calls, chain, crashes
from sirengrid.sources.tables import read_dispatch_calls
from sirengrid.streaming import calls as stream_calls
from sirengrid.streaming import crashes as stream_crashes


def _multiset(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_stream_zone_calls_equals_batch_and_resumes(spark, tiny, scratch_dir):
    streamed = stream_calls.stream_zone_calls(spark, tiny, scratch_dir)
    cols = list(stream_calls.STREAM_ZONED_COLUMNS)
    batch = chain.zoned_calls(spark, tiny, with_event_code=False).withColumn(
        "event_type_value", event_class("typ_desc")
    )
    assert _multiset(streamed, cols) == _multiset(batch, cols)
    again = stream_calls.stream_zone_calls(spark, tiny, scratch_dir)
    assert again.count() == streamed.count()


def test_stream_feature_frame_equals_batch(spark, tiny, scratch_dir):
    streamed = stream_calls.stream_feature_frame(spark, tiny, scratch_dir)
    cols = list(stream_calls.STREAM_FRAME_COLUMNS)
    assert _multiset(streamed, cols) == _multiset(chain.frame(spark, tiny), cols)


def test_stream_crash_counts_equal_batch_and_resume(spark, tiny, scratch_dir):
    cols = ["date", "zone", "accident_count"]
    streamed = stream_crashes.stream_daily_crash_counts(spark, tiny, scratch_dir)
    batch = crashes.daily_crash_counts(spark, tiny, scratch_dir)
    assert _multiset(streamed, cols) == _multiset(batch, cols)
    again = stream_crashes.stream_daily_crash_counts(spark, tiny, scratch_dir)
    assert _multiset(again, cols) == _multiset(batch, cols)


def test_streams_match_reference_sql(spark, odd, scratch_dir):
    from sirengrid.testing import compare

    for job, sql in (
        (stream_calls.stream_zone_calls, stream_calls.STREAM_ZONE_CALLS_SQL),
        (stream_calls.stream_feature_frame, stream_calls.STREAM_FEATURE_FRAME_SQL),
        (stream_crashes.stream_daily_crash_counts, stream_crashes.STREAM_DAILY_CRASH_COUNTS_SQL),
    ):
        ok, message = compare(job(spark, odd, scratch_dir), sql, odd)
        assert ok, message


def test_stored_counts_have_one_row_per_key(spark, scratch_dir):
    path, day = f"{scratch_dir}/counts", dt.date(2020, 1, 1)
    upsert = stream_crashes.upsert_counts(path)
    put = lambda rows, batch: upsert(spark.createDataFrame(rows, stream_crashes.EMPTY_COUNTS), batch)
    read = lambda: sorted((r.zone, r.accident_count) for r in stream_crashes.stored_counts(spark, path).collect())
    assert read() == []
    put([(day, 1, 2), (day, 2, 1)], 0)
    put([(day, 1, 5)], 1)
    put([(day, 1, 6)], 1)  # a replayed batch replaces its first attempt
    assert read() == [(1, 6), (2, 1)]
    put([(day, 3, 1)], 2)
    assert read() == [(1, 6), (2, 1), (3, 1)]
    # A batch that stopped before it was noted leaves the last snapshot in force.
    spark.createDataFrame([(day, 9, 9)], stream_crashes.EMPTY_COUNTS).write.mode("overwrite").parquet(f"{path}/1")
    assert read() == [(1, 6), (2, 1), (3, 1)]
    put([(day, 1, 7)], 3)
    assert read() == [(1, 7), (2, 1), (3, 1)]


def test_streams_take_in_a_second_file(spark, tiny, scratch_dir):
    jobs = (
        (stream_calls.stream_zone_calls, "dispatch_calls", "cad_evnt_id"),
        (stream_calls.stream_feature_frame, "dispatch_calls", "cad_evnt_id"),
        (stream_crashes.stream_daily_crash_counts, "crash_reports", "collision_id"),
    )
    for name in ("dispatch_calls", "crash_reports", "weather_daily"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name != "weather_daily":
            table = table.where(f"{dict((n, k) for _, n, k in jobs)[name]} % 2 = 0")
        table.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    first = [job(spark, scratch_dir, f"{scratch_dir}/out{k}").count() for k, (job, *_) in enumerate(jobs)]
    for name, key in {(n, k) for _, n, k in jobs}:
        late = spark.read.parquet(f"{tiny}/{name}.parquet").where(f"{key} % 2 = 1")
        late.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
    for k, (job, *_) in enumerate(jobs):
        streamed = job(spark, scratch_dir, f"{scratch_dir}/out{k}")
        assert streamed.count() > first[k]
        if job is stream_crashes.stream_daily_crash_counts:
            columns = ["date", "zone", "accident_count"]
            assert _multiset(streamed, columns) == _multiset(chain.crash_counts(spark, tiny), columns)
        if job is stream_calls.stream_zone_calls:
            assert streamed.count() == chain.zoned_calls(spark, tiny, with_event_code=False).count()


def test_copies_of_one_call_spread_over_shards(spark):
    shards = spark.range(4000).selectExpr("7L AS cad_evnt_id").select(calls.shard_of().alias("shard"))
    assert all(600 < n < 1400 for n in Counter(r.shard for r in shards.collect()).values())


def test_shards_are_complete_and_balanced(spark, small, scratch_dir):
    sharded = calls.shard_calls(spark, small, scratch_dir)
    cols = ["cad_evnt_id", "incident_date", "typ_desc", "latitude", "longitude", "response_time_in_minutes"]
    assert _multiset(sharded, cols) == _multiset(chain.labelled_calls(spark, small), cols)
    counts = {r.shard: r.rows for r in calls.shard_row_counts(spark, small, scratch_dir).collect()}
    total = sum(counts.values())
    assert sorted(counts) == [0, 1, 2, 3]
    assert all(0.15 * total <= c <= 0.35 * total for c in counts.values())


def test_zone_shards_resume_without_duplicates(spark, tiny, scratch_dir):
    first = calls.zone_shards(spark, tiny, scratch_dir)
    n = first.count()
    second = calls.zone_shards(spark, tiny, scratch_dir)
    assert second.count() == n
    cols = list(chain.ZONED_COLUMNS)
    assert _multiset(second.drop("shard"), cols) == _multiset(calls.zone_calls(spark, tiny, scratch_dir), cols)
    assert set(r.shard for r in second.select("shard").distinct().collect()) <= {0, 1, 2, 3}


def test_shards_follow_a_grown_export(spark, tiny, scratch_dir):
    """A call with a new description changes the codes of all shards; an arrival in 9999 is only too slow."""
    data, out = f"{scratch_dir}/data", f"{scratch_dir}/out"
    export = read_dispatch_calls(spark, tiny)
    export.write.parquet(f"{data}/dispatch_calls.parquet")
    calls.zone_shards(spark, data, out)
    # Made-up additions to the export.
    row = calls.prepare_calls(spark, tiny).select("cad_evnt_id").first()
    new = export.where(F.col("cad_evnt_id") == row.cad_evnt_id).limit(1)
    new.withColumns({"cad_evnt_id": F.lit(-1).cast("long"), "typ_desc": F.lit("AAA NEW KIND OF CALL")}).union(
        new.withColumns({"cad_evnt_id": F.lit(-2).cast("long"), "arrivd_ts": F.lit("12/31/9999 11:59:59 PM")})
    ).write.mode("append").parquet(f"{data}/dispatch_calls.parquet")
    cols = list(chain.ZONED_COLUMNS)
    assert _multiset(calls.zone_shards(spark, data, out), cols) == _multiset(calls.zone_calls(spark, data, out), cols)
    counts = calls.shard_row_counts(spark, data, out).collect()
    assert sum(r.rows for r in counts) == calls.prepare_calls(spark, data).count()
    reasons = calls.invalid_call_rows(spark, data).where("cad_evnt_id = -2").collect()
    assert [r.reason for r in reasons] == ["too_slow"]


def test_empty_export_gives_empty_shards(spark, tiny, scratch_dir):
    read_dispatch_calls(spark, tiny).limit(0).write.parquet(f"{scratch_dir}/dispatch_calls.parquet")
    counts = calls.shard_row_counts(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [(r.shard, r.rows) for r in counts] == [(s, 0) for s in range(4)]


def test_feature_frame_plan_has_no_python_or_cartesian(spark, tiny):
    plan = chain.frame(spark, tiny, with_event_code=True)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_crash_scan_prunes_columns_and_pushes_filters(spark, tiny):
    plan = chain.crash_counts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(crash_date), IsNotNull(latitude), IsNotNull(longitude)" in plan
    assert "ReadSchema: struct<crash_date:string,latitude:double,longitude:double>" in plan
