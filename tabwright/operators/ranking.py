"""Consecutive ranks over a table of distinct keys, numbered across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import fresh_dir


def consecutive_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... in ``order`` (ties must already be broken by ``order``).

    The sorted rows are written to the shared folder, which fixes their places; each partition then
    starts where the ones before it end, so no task holds more than its own part.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "ranked")
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at") - F.shiftleft(F.col("_part"), 33) + 1
    return placed.join(parts, "_part").select(*df.columns, rank.alias(name))
