"""Sharding by weighted rendezvous hashing.

Every shard draws a score for every key, and the highest score wins. A row's shard therefore depends
on its key and the shards alone, and a new shard takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import read_table, staged


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key, where shard ``i`` receives a share in proportion to ``weights[i]``."""

    def score(weight: Column, shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(draw)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*(F.lit(float(w)) for w in weights)), score))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key_col: str = "doc_id") -> DataFrame:
    """The rows with a column ``shard``; an earlier column of that name is replaced.

    Rows with equal keys share a shard, and so do all rows without a key. No row moves between
    machines, so an empty, skewed or repeated input needs no special care.
    """
    return docs.withColumn("shard", rendezvous_shard(F.col(f"`{key_col}`"), weights))


def number_within_shards(rows: DataFrame) -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are counted by shard and the partition in which they lie, so that no shard has to pass
    through one task. The rows are written to the shared folder first, which fixes their places.
    """
    at = F.monotonically_increasing_id()
    placed = staged(rows.withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33)), "shards")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    parts = parts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_at"))
    numbered = placed.withColumn("_own", own).join(parts, ["shard", "_part"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_own") - 1).select(*rows.columns, "slot")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document over equal shards, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = number_within_shards(assign_shards(docs, [1.0] * shards))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
