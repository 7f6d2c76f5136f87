"""Each job against its reference SQL (DuckDB, in process) on real tables.

The odd-rows copy holds nulls, repeated rows and repeated keys; every job
must agree with its reference SQL there too.
"""

from __future__ import annotations

import pytest

from sirengrid.plans import calls, crashes, evaluation, frame, reports, weather


def test_drop_counts_account_for_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/dispatch_calls.parquet").count()
    counts = {r.reason: r.rows for r in calls.call_drop_counts(spark, odd).collect()}
    assert sum(counts.values()) == raw
    assert counts["kept"] == frame.feature_frame(spark, odd).count()
    crash_raw = spark.read.parquet(f"{odd}/crash_reports.parquet").count()
    crash_counts = {r.reason: r.rows for r in crashes.crash_drop_counts(spark, odd).collect()}
    assert sum(crash_counts.values()) == crash_raw
    kept = crashes.daily_crash_counts(spark, odd).groupBy().sum("accident_count").first()[0]
    assert crash_counts["kept"] == kept


def test_recovered_times_only_add_calls(spark, odd):
    found = calls.recover_call_times(spark, odd)
    known = calls.prepare_calls(spark, odd).distinct()
    assert found.where("recovered").count() > 0
    plain = found.where("not recovered").drop("recovered")
    assert plain.exceptAll(known).count() == 0 and known.join(plain, "cad_evnt_id", "left_anti").count() == 0


def test_enrichment_keeps_row_count(spark, odd):
    assert weather.enrich_weather(spark, odd).count() == calls.zone_calls(spark, odd).count()


def test_results_do_not_depend_on_partitioning(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in reports.zone_day_panel(spark, tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in reports.zone_day_panel(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_quantiles_within_error(spark, tiny):
    fr = frame.feature_frame(spark, tiny)
    labels: dict[int, list[int]] = {}
    for r in fr.select("event_type_value", "response_time_in_minutes").collect():
        labels.setdefault(r.event_type_value, []).append(r.response_time_in_minutes)
    for r in reports.event_class_response_quantiles(spark, tiny).collect():
        values = labels[r.event_type_value]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
    zones: dict[int, list[int]] = {}
    for r in fr.select("zone", "response_time_in_minutes").collect():
        zones.setdefault(r.zone, []).append(r.response_time_in_minutes)
    for r in reports.zone_median_response(spark, tiny).collect():
        values = zones[r.zone]
        assert r.calls == len(values) and r.median_response in values
        assert sum(x < r.median_response for x in values) <= 0.51 * len(values)
        assert sum(x <= r.median_response for x in values) >= 0.49 * len(values)


def test_linear_coefficients_match_numpy(spark, tiny):
    import numpy as np

    from sirengrid.plans.chain import scored_frame

    rows = scored_frame(spark, tiny).select(*evaluation.COEFFICIENT_FEATURES, "response_time_in_minutes").collect()
    x = np.array([[float(r[f]) for f in evaluation.COEFFICIENT_FEATURES] for r in rows])
    y = np.array([float(r.response_time_in_minutes) for r in rows])
    want = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0][1:]
    got = [r.coefficient for r in evaluation.linear_coefficients(spark, tiny).orderBy("position").collect()]
    assert got == pytest.approx(list(want), rel=1e-5, abs=1e-9)
