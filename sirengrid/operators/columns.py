"""Column-level helpers for raw exports: selection by position and lenient casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, positions: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Keep the columns at the given 0-based positions plus the named ``keep``
    columns, in file order.  Positions are range-checked; ``df`` is not changed."""
    names = df.columns
    bad = [p for p in positions if not isinstance(p, int) or p < 0 or p >= len(names)]
    if bad:
        raise ValueError(f"column positions out of range 0..{len(names) - 1}: {bad}")
    wanted = {names[p] for p in positions} | set(keep)
    missing = set(keep) - set(names)
    if missing:
        raise ValueError(f"unknown columns: {sorted(missing)}")
    return df.select(*[c for c in names if c in wanted])


def cast_numeric(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Cast text columns to numbers; text that is not a number becomes null
    (never an error, whatever the ANSI setting)."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in columns})
