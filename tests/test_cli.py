"""The command-line entry runs any job by name."""

from __future__ import annotations

import pytest

from sirengrid.__main__ import main


def test_runs_a_job_and_writes_it(spark, tiny, scratch_dir):
    out = f"{scratch_dir}/weather"
    main(["daily_weather", tiny, "--output", out, "--show", "0"])
    written = spark.read.parquet(out)
    assert written.columns == ["date", "prcp", "tavg", "stations"]
    assert written.count() > 0


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
