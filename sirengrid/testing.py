"""Helpers for checking a Spark result against a reference query in DuckDB.

The reference SQL runs over views named after the input tables, each a
Parquet file in the data folder.  Results are compared as multisets of rows,
with a relative tolerance for floating-point values.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

TABLES = ("dispatch_calls", "crash_reports", "weather_daily", "grid_centres", "unit_dispatches", "stations")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a private in-process DuckDB over the data folder's tables."""
    import duckdb

    con = duckdb.connect(database=":memory:")
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return _norm(float(v), digits)
    except ImportError:
        pass
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 5)))
        elif isinstance(v, (int, bool)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return tuple(out)


def compare(
    spark_df: DataFrame, sql: str, data_dir: str, rel: float = 1e-7, abs_tol: float = 1e-9
) -> tuple[bool, str]:
    """Compare a Spark DataFrame with a reference query as multisets of rows.

    Rows are sorted on a coarse key and compared pairwise, floats within the
    given relative or absolute tolerance.
    """
    names, ref = duckdb_rows(sql, data_dir)
    got = [tuple(_norm(v, 17) for v in r) for r in spark_df.select(*names).collect()]
    ref = [tuple(_norm(v, 17) for v in r) for r in ref]
    if len(got) != len(ref):
        return False, f"spark {len(got)} rows, reference {len(ref)}"
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for a, b in zip(got, ref):
        if not _close(a, b, rel, abs_tol):
            return False, f"first difference: spark {a} reference {b}"
    return True, f"{len(got)} rows match"
