"""Run one job from the command line.

    spark-submit -m sirengrid JOB DATA_DIR [--output DIR] [--show N]
    python -m sirengrid JOB DATA_DIR [--output DIR] [--show N]

JOB is the name of any job in ``sirengrid.plans`` or ``sirengrid.streaming``
(for example ``feature_frame`` or ``slowest_zones``).  The job's result is
printed (``--show`` rows) and, with ``--output``, also written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sirengrid.plans import calls, crashes, evaluation, frame, geodesy, modeling, reports, stations, weather
from sirengrid.streaming import calls as stream_calls
from sirengrid.streaming import crashes as stream_crashes

_MODULES = (calls, crashes, weather, frame, reports, evaluation, modeling, geodesy, stations, stream_calls, stream_crashes)


def jobs() -> dict:
    """Every public job taking ``(spark, data_dir, ...)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sirengrid", description="Run one sirengrid job.")
    parser.add_argument("job", help="job name, e.g. feature_frame")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; choose from: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"sirengrid-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
