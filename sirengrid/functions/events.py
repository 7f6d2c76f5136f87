"""Event classes from the free-text event description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-class rules: the first case-sensitive substring found in the
# description decides the class; descriptions matching none are class 3
# (police and everything else).  "SHOTS FIRED" contains "FIRE" and is class 2.
DEFAULT_EVENT_RULES: tuple[tuple[str, int], ...] = (
    ("AMBULANCE", 0),
    ("VEHICLE ACCIDENT", 1),
    ("FIRE", 2),
)
DEFAULT_EVENT_CLASS = 3

EVENT_CLASS_NAMES = {0: "ambulance", 1: "vehicle accident", 2: "fire", 3: "other"}


def event_class(
    description: Column | str,
    rules: Sequence[tuple[str, int]] = DEFAULT_EVENT_RULES,
    default: int = DEFAULT_EVENT_CLASS,
) -> Column:
    """Class of the first rule whose substring the description contains.

    A null description gets the default class.
    """
    desc = F.col(description) if isinstance(description, str) else description
    expr = None
    for needle, value in rules:
        cond = F.coalesce(desc.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)).cast("int")
