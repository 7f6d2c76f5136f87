"""The 0.01-degree analysis grid and its zone arithmetic.

Zones are numbered column by column from the north-west corner:
``zone = col * rows + row`` with ``col`` counted west to east and ``row``
north to south.  A cell owns its west and north edges, so a point on an
edge belongs to the cell east or south of it and no point is lost.

Placing a point is two ``floor`` expressions: no spatial join, no shuffle,
and it runs inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DegreeGrid:
    """A lattice of square cells anchored at its north-west corner."""

    # City grid: west edge -74.25559, north edge 40.91553, 0.01-degree cells,
    # 56 columns by 42 rows (2,352 zones); it overhangs the city box to the
    # east (-73.69559) and south (40.49553).
    west: float = -74.25559
    north: float = 40.91553
    cell: float = 0.01
    columns: int = 56
    rows: int = 42

    @property
    def zones(self) -> int:
        return self.columns * self.rows

    def _x(self, lon: Column) -> Column:
        return (lon - F.lit(self.west)) / F.lit(self.cell)

    def _y(self, lat: Column) -> Column:
        return (F.lit(self.north) - lat) / F.lit(self.cell)

    def inside(self, lat: Column | str, lon: Column | str) -> Column:
        """True when the point falls in a cell; false for null, NaN and outside.

        The quotients are range-checked before any ``floor``: ``floor(NaN)``
        would otherwise land in cell 0.
        """
        lat, lon = _c(lat), _c(lon)
        x, y = self._x(lon), self._y(lat)
        ok = (
            lat.isNotNull()
            & lon.isNotNull()
            & ~F.isnan(lat)
            & ~F.isnan(lon)
            & (x >= 0)
            & (x < self.columns)
            & (y >= 0)
            & (y < self.rows)
        )
        return F.coalesce(ok, F.lit(False))

    def bounding_box(self, lat: Column | str, lon: Column | str, margin: float = 1e-6) -> Column:
        """A slightly widened range test on the raw columns.

        Plain comparisons with literals are pushed into the Parquet scan, so
        row groups whose min/max statistics lie off the grid are skipped.  It
        is only a pre-filter: ``inside`` decides membership.
        """
        lat, lon = _c(lat), _c(lon)
        south = self.north - self.rows * self.cell
        east = self.west + self.columns * self.cell
        return (
            (lat >= south - margin)
            & (lat <= self.north + margin)
            & (lon >= self.west - margin)
            & (lon <= east + margin)
        )

    def column_index(self, lon: Column | str) -> Column:
        return F.floor(self._x(_c(lon))).cast("int")

    def row_index(self, lat: Column | str) -> Column:
        return F.floor(self._y(_c(lat))).cast("int")

    def zone(self, lat: Column | str, lon: Column | str) -> Column:
        """Zone id of an inside point, null otherwise."""
        z = self.column_index(lon) * F.lit(self.rows) + self.row_index(lat)
        return F.when(self.inside(lat, lon), z.cast("int"))

    def zone_column(self, zone: Column | str) -> Column:
        return (_c(zone) / F.lit(self.rows)).cast("int")

    def zone_row(self, zone: Column | str) -> Column:
        return F.pmod(_c(zone), F.lit(self.rows)).cast("int")

    def centre_lat(self, zone: Column | str) -> Column:
        return F.lit(self.north) - (self.zone_row(zone) + F.lit(0.5)) * F.lit(self.cell)

    def centre_lon(self, zone: Column | str) -> Column:
        return F.lit(self.west) + (self.zone_column(zone) + F.lit(0.5)) * F.lit(self.cell)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


DEFAULT_GRID = DegreeGrid()
