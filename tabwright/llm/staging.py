"""Intermediate tables in the folder that the whole cluster shares.

A table written there survives lost executors and cuts the lineage of iterative work. The folder is
the one that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.session import fresh_dir


#: Whether Spark deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and return it as read from there.

    The written table makes the query's shuffle files useless, so they go at once; jobs of many steps
    would otherwise fill the executors' disks. The session's own setting is restored afterwards.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One parquet table of a folder of tables; the folder may lie in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
