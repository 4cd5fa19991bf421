"""From raw documents to sharded training text, one written table per stage.

Bad documents go first, so that later stages compare and mix only what may stay. Each stage works on
everything that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import remove_contaminated
from tabwright.llm.mixing import mix_documents
from tabwright.llm.near_dedup import remove_near_duplicates
from tabwright.llm.quality import remove_bad
from tabwright.llm.sharding import assign_shards
from tabwright.llm.staging import read_table, staged

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return remove_bad(docs, read_table(spark, sf_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return remove_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the languages have their target shares of tokens."""
    return mix_documents(docs, read_table(spark, sf_dir, "labels"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard."""
    return assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_languages),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
