"""Borough and income layers of the analysis grid.

Each grid cell gets the borough of its centre (first containing box), that
borough's mean income and a coarse income index (thousands of dollars), and
the index is laid out as the same 42 x 56 matrix as the response and crash
heatmaps, so the three can be drawn side by side.  These layers depend on
the grid alone, not on an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirengrid.functions.grid import DEFAULT_GRID, DegreeGrid
from sirengrid.functions.regions import borough_income, borough_of, income_index
from sirengrid.operators.charts import heatmap_matrix
from sirengrid.operators.zoning import grid_cells


def income_cells(spark: SparkSession, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """Every grid cell with its centre's borough, mean income and income index."""
    cells = grid_cells(spark, grid).withColumn("borough", borough_of("centre_lat", "centre_lon"))
    with_income = cells.withColumn("mean_income", borough_income("borough"))
    return with_income.withColumn("income_index", income_index("mean_income")).select(
        "zone", "row_index", "column_index", "centre_lat", "centre_lon", "borough", "mean_income", "income_index"
    )


def income_heatmap_matrix(spark: SparkSession, grid: DegreeGrid = DEFAULT_GRID) -> DataFrame:
    """The income index of every cell as a north-to-south by west-to-east matrix."""
    return heatmap_matrix(income_cells(spark, grid), "income_index", fill=0, value_type="int", grid=grid)
