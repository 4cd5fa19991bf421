"""Operators that rest on a trained classifier. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tabwright.llm.classifier import even_share
from tabwright.llm.licenses import find_licenses
from tabwright.llm.mixing import copies, fit_mixture
from tabwright.llm.quality import judge_quality

GOOD, BAD = [f"good{i}" for i in range(30)], [f"nasty{i}" for i in range(5)]


def documents(spark, count=400):
    draw = random.Random(2)
    rows = []
    for i in range(count):
        bad = i % 5 == 0
        words = draw.choices(GOOD, k=40) + (draw.choices(BAD, k=4) if bad else [])
        rows.append((i, " ".join(words), f"site{i % 3}", int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, site string, bad int")


def test_quality_on_rows_held_out(spark):
    docs = documents(spark)
    odd = spark.createDataFrame([(1000, None, None), (1001, "", "site1"), (1001, "", "site1")], "doc_id long, text string, site string")
    labels = docs.where("doc_id < 250").select("doc_id", "bad").unionAll(spark.createDataFrame([(300, None)], "doc_id long, bad int"))
    found = judge_quality(docs.drop("bad").unionAll(odd), labels, F.col("site"), F.lit(None).cast("string")).collect()
    assert len(found) == 403
    assert all(r.kept == (r.doc_id % 5 != 0) for r in found if 250 <= r.doc_id < 1000)
    assert all(r.kept and r.p_bad is not None for r in found if r.doc_id >= 1000)
    unlabelled = judge_quality(docs, labels.limit(0), F.col("site"), F.col("site"))
    assert unlabelled.where("kept and p_bad is null").count() == 400


def test_mixture_reaches_its_targets(spark):
    docs = documents(spark).withColumn("domain", F.when(F.col("bad") == 1, "rare").otherwise("common"))
    mixture, rated = fit_mixture(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0"), {"common": 0.5, "rare": 0.5})
    tokens = F.col("tokens") * F.col("rate")
    share = rated.select((F.sum(tokens * F.col("membership")[1]) / F.sum(tokens)).alias("s"), F.min("rate").alias("low")).first()
    assert abs(share.s - 0.5) < 0.01 and share.low >= 0
    times = rated.select(F.sum(copies(F.col("rate"), F.col("doc_id"))), F.sum("rate")).first()
    assert abs(times[0] - times[1]) < 40
    _, alike = fit_mixture(docs.select("doc_id", "text"), docs.limit(0), {"common": 0.5, "rare": 0.5})
    assert alike.where("membership[0] = 0.5 and abs(rate - 1) < 1e-6").count() == 400


def test_licence_notices_and_ordinary_text(spark):
    rows = [(1, "First line.\nReleased under the MIT License.\nLast line."), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "")]
    docs = documents(spark, 200).select((F.col("doc_id") + 100).alias("doc_id"), "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    found = find_licenses(docs).where("confirmed").collect()
    assert sorted((r.doc_id, r.line_no, r.family) for r in found) == [(1, 1, "MIT"), (2, 0, "Apache")]


def test_samples_do_not_vanish_in_very_large_tables(spark):
    draw = F.xxhash64("id")
    assert abs(spark.range(200_000).where(even_share(draw, 10, 1000)).count() - 2000) < 200
    # The hashes of 200,000 rows stand for a billionth share of a table of 10**14 rows.
    lowest = F.lit(-(1 << 63)) + F.shiftrightunsigned(draw, 29)
    assert abs(spark.range(200_000).where(even_share(lowest, 1000, 10**12)).count() - 200_000 * 2**29 * 1000 / 10**12) < 1000  # over four standard deviations
    assert spark.range(50).where(even_share(draw, 10, 5)).count() == 50


def test_a_missed_target_is_reported(spark):
    docs = documents(spark).withColumn("domain", F.when(F.col("bad") == 1, "rare").otherwise("common"))
    mixture, _ = fit_mixture(docs.select("doc_id", "text"), docs, {"common": 0.1, "rare": 0.9}, passes=1)
    assert mixture.miss > 0.05
    mixture, _ = fit_mixture(docs.select("doc_id", "text"), docs, {"common": 0.5, "rare": 0.5})
    assert mixture.miss <= 1e-3


def test_all_paragraphs_count_for_licences(spark):
    # One ordinary paragraph in a hundred is close to a notice. A small sample of all paragraphs would miss that kind.
    odd = "Released under the old License"
    rows = [(i, odd if i % 100 == 0 else f"good{i} and the of a") for i in range(2000)] + [(3000, "Released under the MIT License")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), background=5).collect()
    assert [(r.doc_id, r.family, r.confirmed) for r in found] == [(3000, "MIT", True)]
