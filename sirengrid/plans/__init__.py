"""End-to-end jobs.

Every public job takes ``(spark, data_dir)`` — the folder holding the input
tables as ``<name>.parquet`` — plus an optional ``output_dir`` for the tables
it writes (default: a folder under the session's ``spark.checkpoint.dir``),
and returns a DataFrame.  Jobs never collect event rows.
"""
