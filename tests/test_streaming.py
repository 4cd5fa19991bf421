import datetime as dt
import os
import tempfile

import pytest

from tabwright.operators import scoring
from tabwright.streaming import requests as stream

SCHEMA = ("request_id bigint, model_id bigint, submitted_at timestamp, received_at timestamp, longitude double, "
          "latitude double, housing_median_age int, total_rooms int, total_bedrooms int, population int, "
          "households int, median_income double, ocean_proximity string")
FIELDS = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
          "households", "median_income", "ocean_proximity", "model_id"]


def made_up_requests():
    """Made-up requests for the test: retries within minutes, a late one, an unknown model, a bad label."""
    t0 = dt.datetime(2021, 3, 1, 8, 0)
    base = [-118.3, 34.1, 30, 2000, 400, 1000, 380, 4.1, "INLAND"]
    rows = []
    for i in range(40):
        received = t0 + dt.timedelta(minutes=7 * i)
        model = 99 if i == 5 else 1
        label = "inland" if i == 9 else base[8]
        rows.append((1000 + i, model, received - dt.timedelta(days=2 if i == 11 else 0), received,
                     *base[:8], label))
        if i % 4 == 0:
            rows.append((1000 + i, model, received, received + dt.timedelta(minutes=6), *base[:8], label))
    return rows


def saved_models(spark):
    feats = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population",
             "households", "median_income", "ocean_proximity_encoded"]
    rows = [(1, i, f, 1.0, 2.0, float(i + 1), 100.0, None, None, dt.datetime(2021, 1, 1)) for i, f in enumerate(feats)]
    return spark.createDataFrame(rows, "model_id bigint, position int, feature string, mean double, std double, "
                                       "coef double, intercept double, lower double, upper double, saved_at timestamp")


def codes(spark):
    return spark.createDataFrame([("<1H OCEAN", 0), ("INLAND", 1)], "label string, code int")


def test_stream_with_restart_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    rows = made_up_requests()
    df = spark.createDataFrame(rows, SCHEMA)
    half = len(rows) // 2
    landing = os.path.join(work, "landing")
    spark.createDataFrame(rows[:half], SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    q = stream.start_scoring(spark, f"{landing}/*", df.schema, saved_models(spark), codes(spark),
                             f"{work}/out", f"{work}/ckpt", files_per_batch=1)
    q.awaitTermination()
    spark.createDataFrame(rows[half:], SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    q = stream.start_scoring(spark, f"{landing}/*", df.schema, saved_models(spark), codes(spark),
                             f"{work}/out", f"{work}/ckpt", files_per_batch=1)
    q.awaitTermination()
    got = stream.read_scored_output(spark, f"{work}/out", "request_id bigint")
    batch = scoring.score_requests(df, saved_models(spark), codes(spark))
    key = lambda r: r["request_id"]
    assert sorted(got.collect(), key=key) == sorted(batch.collect(), key=key)
    assert got.count() == 40


def test_failure_counts_stream(spark):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    rows = made_up_requests()
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.parquet(f"{work}/landing/a")
    q = stream.start_failure_counts(spark, f"{work}/landing/*", df.schema, saved_models(spark), codes(spark),
                                    f"{work}/counts", f"{work}/ckpt")
    q.awaitTermination()
    got = {r["field"]: r["failures"] for r in stream.read_failure_counts(spark, f"{work}/counts", FIELDS).collect()}
    batch = scoring.failure_counts(scoring.score_requests(df, saved_models(spark), codes(spark)), FIELDS)
    assert got == {r["field"]: r["failures"] for r in batch.collect()}
    assert got["model_id"] == 1 and got["ocean_proximity"] == 1


def test_stream_keeps_earliest_of_differing_copies(spark):
    # Made-up copies of one request that differ: the earlier one lacks its longitude.
    t0 = dt.datetime(2021, 6, 1, 9, 0)
    base = [34.1, 30, 2000, 400, 1000, 380, 4.1, "INLAND"]
    rows = [(77, 1, t0, t0 + dt.timedelta(minutes=3), -118.3, *base),
            (77, 1, t0, t0, None, *base),
            (78, 1, t0, t0 + dt.timedelta(minutes=1), -119.0, *base),
            (78, 1, t0, t0 + dt.timedelta(minutes=50), -300.0, *base)]
    df = spark.createDataFrame(rows, SCHEMA)
    work = tempfile.mkdtemp(prefix="stream-copies-")
    spark.createDataFrame(rows[:3], SCHEMA).coalesce(1).write.parquet(f"{work}/landing/a")
    q = stream.start_scoring(spark, f"{work}/landing/*", df.schema, saved_models(spark), codes(spark),
                             f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    spark.createDataFrame(rows[3:], SCHEMA).coalesce(1).write.parquet(f"{work}/landing/b")
    q = stream.start_scoring(spark, f"{work}/landing/*", df.schema, saved_models(spark), codes(spark),
                             f"{work}/out", f"{work}/ckpt")
    q.awaitTermination()
    got = sorted(stream.read_scored_output(spark, f"{work}/out", "request_id bigint").collect())
    batch = sorted(scoring.score_requests(df, saved_models(spark), codes(spark)).collect())
    assert got == batch and len(got) == 2


def test_lookups_open_only_the_days_around_a_batch(spark):
    t0 = dt.datetime(2021, 3, 1, 12, 0)
    work = tempfile.mkdtemp(prefix="stream-days-")
    columns = "request_id bigint, received_at timestamp"
    for day in range(12):
        batch = spark.createDataFrame([(day, t0 + dt.timedelta(days=day)), (100 + day, t0 + dt.timedelta(days=day, hours=1))], columns)
        for _ in range(2):  # the second time, the batch is replayed
            fresh = stream.unseen_requests(batch, day, work)
            assert fresh.count() == 2
            stream.remember_requests(fresh, day, work)
    late = spark.createDataFrame([(5, t0 + dt.timedelta(days=5, minutes=9)), (6, t0 + dt.timedelta(days=5, minutes=9))], columns)
    fresh = stream.unseen_requests(late, 12, work)
    assert [r.request_id for r in fresh.collect()] == [6]
    opened = [f for f in fresh.inputFiles() if work in f]
    assert opened and all("day=2021-03-06" in f for f in opened)
    assert spark.read.parquet(work).count() == 24


def test_stream_stops_for_a_model_without_its_last_row(spark):
    work = tempfile.mkdtemp(prefix="stream-model-")
    df = spark.createDataFrame(made_up_requests(), SCHEMA)
    df.write.parquet(f"{work}/landing/a")
    incomplete = saved_models(spark).where("position < 8")
    q = stream.start_scoring(spark, f"{work}/landing/*", df.schema, incomplete, codes(spark), f"{work}/out", f"{work}/ckpt")
    with pytest.raises(Exception, match="repeated or missing positions"):
        q.awaitTermination()
