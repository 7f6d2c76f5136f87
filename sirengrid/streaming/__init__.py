"""Structured Streaming jobs.

Each job reads an export folder as a file stream (new files are picked up as
they arrive; a micro-batch takes all that are new), writes through an
exactly-once sink, and keeps its progress in a checkpoint folder beside its
output.  Stopping and restarting a job resumes from the last committed batch
without losing or repeating rows.  Nothing is dropped for lateness: a call
or crash that arrives long after its incident date is processed like any
other.
"""

from sirengrid.streaming.calls import stream_feature_frame, stream_zone_calls
from sirengrid.streaming.crashes import stream_daily_crash_counts

__all__ = ["stream_zone_calls", "stream_feature_frame", "stream_daily_crash_counts"]
