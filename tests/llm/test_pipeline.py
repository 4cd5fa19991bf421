"""The pipeline over small tables with odd rows. All texts are made up for the test."""

import random

import corpus_pipeline

LEAK = "what is the name of the longest river that flows through three capital cities"


def test_each_stage_acts_on_what_is_left(spark, tmp_path):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(300):
        bad = i % 6 == 0
        text = " ".join(draw.choices(words, k=50) + ["vile", "nasty"] * (3 if bad else 0))
        docs.append((i, text, "en" if i % 2 else "de", f"site{i % 4}", len(text)))
        labels.append((i, 1, int(bad)))
    docs += [(1000, docs[1][1], "en", "site1", 1), (1001, LEAK, "en", "site1", 1), (1002, None, None, None, None), (1003, "", "en", "site1", 0)]
    edited = docs[2][1].split()
    edited[15] = edited[35] = "edited"
    docs.append((1004, " ".join(edited), "de", "site2", 1))
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).persist()
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
        if stage is not corpus_pipeline.place_in_shards:
            assert left.columns == tables["documents"].columns
    good = {i for i in range(300) if i % 6} | {1000, 1001, 1002, 1003, 1004}
    assert kept[0] == good
    assert kept[1] == good - {1000}
    assert kept[2] == good - {1000, 1001}
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    assert left.where("shard not between 0 and 15").count() == 0
