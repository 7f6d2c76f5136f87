"""Tables behind charts: grid heatmap matrices.

Charts are drawn from small aggregates, never from collected event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid


def heatmap_matrix(
    per_zone: DataFrame,
    value: str,
    fill=None,
    value_type: str = "double",
    grid: DegreeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Lay one value per zone out as a matrix: a row per grid row (north to south)
    and a column ``cNN`` per grid column (west to east).

    Every grid row is present; cells without a value hold ``fill``.  The pivot
    names its columns up front, so Spark needs no extra pass to discover them.
    """
    spark = per_zone.sparkSession
    cells = per_zone.select(
        grid.zone_row("zone").alias("row_index"),
        grid.zone_column("zone").alias("_col"),
        F.col(value).alias("_v"),
    )
    pivoted = cells.groupBy("row_index").pivot("_col", list(range(grid.columns))).agg(F.max("_v"))
    rows = spark.range(grid.rows).select(F.col("id").cast("int").alias("row_index"))
    matrix = rows.join(pivoted, "row_index", "left")
    out = [F.col("row_index")]
    for c in range(grid.columns):
        cell = F.col(f"`{c}`")
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        out.append(cell.cast(value_type).alias(f"c{c:02d}"))
    return matrix.select(*out).orderBy("row_index")
