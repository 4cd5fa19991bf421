"""tabwright: clean, profile, model and score housing-style tables on Spark.

The package is a set of functions over Spark DataFrames:

* ``tabwright.sources``       reading raw CSV deliveries, writing tables, model parameter tables
* ``tabwright.functions``     reusable column expressions (missing values, bins, keyed splits, dollars)
* ``tabwright.operators``     profiling, cleaning, distributions, regression and scoring operators
* ``tabwright.plans``         end-to-end jobs over the housing tables, each a function of (spark, folder)
* ``tabwright.streaming``     incremental scoring and monitoring with Structured Streaming

Every row-level computation runs inside Spark; only small fitted state (fill values, category codes,
fences, scaler moments and regression coefficients) is brought to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
