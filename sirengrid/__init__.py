"""sirengrid: emergency-response analytics on Spark.

The package turns a dispatch-system call export, a motor-vehicle crash export
and daily station weather into a zoned training table, trains a response-time
model, and reports zone rankings, accuracy against constant baselines,
correlations, daily trends and heatmap tables.  Every step is a DataFrame,
Spark SQL or MLlib operation that runs on the executors; only small aggregates
(metrics, coefficients, offsets) ever reach the Spark driver.

Layout
------
``sources``    declared schemas, table readers and table/model writers
``functions``  column builders: strict parsing, event classes, the degree
               grid, borough boxes and WGS84 geodesics
``operators``  DataFrame -> DataFrame building blocks (cleaning, zoning,
               joins with checked broadcast, ranking, metrics, modelling)
``plans``      end-to-end jobs, each a function of ``(spark, data_dir)``
``streaming``  Structured Streaming versions of the labelling, zoning,
               crash-count and feature-frame jobs
"""

__version__ = "0.1.0"
