"""Rendezvous sharding."""

from pyspark.sql import functions as F

from tabwright.llm.sharding import assign_shards, number_within_shards


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("old"))
    before, after = (dict(assign_shards(rows, weights).select("doc_id", "shard").collect()) for weights in ([1, 1, 2], [1, 1, 2, 1]))
    assert {after[i] for i in before if after[i] != before[i]} == {3}
    share = [sum(s == i for s in before.values()) / 4000 for i in range(3)]
    assert all(abs(s - w) < 0.04 for s, w in zip(share, (0.25, 0.25, 0.5), strict=True))


def test_slots_have_no_gaps_with_one_hot_key(spark):
    keys = spark.range(3000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("doc_id")).repartition(5)
    found = number_within_shards(assign_shards(keys, [1] * 4)).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in found if r.doc_id is None}) == 1 and len(found) == 3000
    assert number_within_shards(assign_shards(keys.limit(0), [1])).count() == 0
