"""Borough boxes and mean incomes.

The boxes overlap (lower Manhattan falls in the Brooklyn box first), so the
order below is part of the definition: the first box containing a point
names its borough.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough boxes, tested in this order, bounds inclusive:
# (name, south latitude, north latitude, west longitude, east longitude).
BOROUGH_BOXES: tuple[tuple[str, float, float, float, float], ...] = (
    ("Bronx", 40.7850, 40.9153, -73.9330, -73.7654),
    ("Brooklyn", 40.5704, 40.7395, -74.0421, -73.8330),
    ("Manhattan", 40.6804, 40.8820, -74.0479, -73.9070),
    ("Queens", 40.4895, 40.8012, -73.9626, -73.7004),
    ("Staten Island", 40.4774, 40.6512, -74.2590, -74.0346),
)
UNKNOWN_BOROUGH = "Unknown"

# Mean household income per borough, in dollars; unknown places get 0.
BOROUGH_INCOME: dict[str, int] = {
    "Bronx": 69157,
    "Brooklyn": 114302,
    "Manhattan": 184058,
    "Queens": 109287,
    "Staten Island": 122431,
    "Unknown": 0,
}


def borough_of(lat: Column | str, lon: Column | str) -> Column:
    """Name of the first box holding the point, else ``Unknown``."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    expr = None
    for name, south, north, west, east in BOROUGH_BOXES:
        cond = F.coalesce(lat.between(south, north) & lon.between(west, east), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_BOROUGH))


def borough_income(borough: Column | str, default: int = 0) -> Column:
    """Mean income of a borough name; names without an income give ``default``."""
    b = F.col(borough) if isinstance(borough, str) else borough
    pairs = []
    for name, income in BOROUGH_INCOME.items():
        pairs += [F.lit(name), F.lit(income)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), b), F.lit(default)).cast("int")


def income_index(income: Column | str, divisor: int = 1000) -> Column:
    """Income in thousands, truncated: a coarse colour index for heatmaps."""
    c = F.col(income) if isinstance(income, str) else income
    return (c / F.lit(divisor)).cast("int")
