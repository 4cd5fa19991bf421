"""Scoring requests and counting failed checks continuously, with restarts that lose and repeat nothing.

Requests land as parquet files in a folder. A file-source stream reads them in arrival order.

Scoring keeps the earliest copy of each ``request_id``: within a micro-batch by ``received_at``, across
micro-batches by an index of the ids that earlier ones wrote. The index has a folder for each day of
arrival, and a batch opens only those of the days its own requests may have been sent before or after,
so its cost does not grow with the stream's age. Scored micro-batches are written by ``foreachBatch`` into one folder per batch
id, replacing that batch's folder if the batch is replayed after a failure; with the source offsets
in the checkpoint this makes the output exactly-once.

Failure counts are kept the same way: each micro-batch writes the counts of the requests that no
earlier batch counted, and reading adds the batches up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import utc_date
from tabwright.operators import scoring

REQUEST_KEY = "request_id"
EVENT_TIME = "received_at"
# Retries arrive within ten minutes of the first copy; ids are remembered well beyond that.
RETRY_WINDOW = dt.timedelta(hours=1)
SCORED_COLUMNS = [REQUEST_KEY, "model_id", "is_valid", "failed_fields", "prediction", "display"]


def request_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Arriving requests, at most ``files_per_batch`` files at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def unseen_requests(batch: DataFrame, batch_id: int, index: str) -> DataFrame | None:
    """The earliest copy of each request in the batch that no earlier batch put into the index.

    Copies count as such up to ``RETRY_WINDOW`` apart. A replayed batch does not see itself. None for an
    empty batch.
    """
    firsts = scoring.first_arrivals(batch, REQUEST_KEY, EVENT_TIME)
    span = batch.agg(
        F.min(EVENT_TIME).alias("first"), utc_date(F.min(EVENT_TIME) - F.lit(RETRY_WINDOW)).alias("low"), utc_date(F.max(EVENT_TIME) + F.lit(RETRY_WINDOW)).alias("high")
    ).first()
    if span["first"] is None:
        return None
    days = [str(span["low"] + dt.timedelta(i)) for i in range((span["high"] - span["low"]).days + 1)]
    try:
        seen = batch.sparkSession.read.option("basePath", index).parquet(f"{index}/day={{{','.join(days)}}}")
    except Exception as err:  # nothing written for these days yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return firsts
        raise
    recent = seen.where((F.col("batch") < batch_id) & (F.col(EVENT_TIME) >= F.lit(span["first"] - RETRY_WINDOW)))
    return firsts.join(recent.select(REQUEST_KEY), REQUEST_KEY, "left_anti")


def remember_requests(fresh: DataFrame, batch_id: int, index: str) -> None:
    """Put the batch's requests into the index; a replayed batch replaces what it wrote before."""
    ids = fresh.select(REQUEST_KEY, EVENT_TIME, utc_date(F.col(EVENT_TIME)).alias("day"), F.lit(batch_id).alias("batch"))
    # The days of a backlog are written side by side, and the requests of a single day by several tasks.
    tasks = int(fresh.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = ids.agg(F.datediff(F.max("day"), F.min("day")) + 1).first()[0] or 1
    share = F.pmod(F.xxhash64(REQUEST_KEY), F.lit(max(tasks // days, 1)))
    ids.repartition(tasks, "day", share).write.partitionBy("day", "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(index)


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    schema,
    saved: DataFrame,
    codes: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
):
    """Start scoring arriving requests; returns the running query (``availableNow`` trigger).

    Valid rows go to ``output_dir/scored/batch=<id>``, invalid ones to ``output_dir/quarantine/batch=<id>``,
    and all ids to the index ``output_dir/seen``. Each micro-batch keeps the earliest copy of every
    request id, then drops ids that earlier batches wrote within ``RETRY_WINDOW``. A replayed batch
    replaces its own folders and does not see itself in the index, so the output stays exactly-once.
    """
    stream = request_stream(spark, source_dir, schema, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_requests(batch, batch_id, f"{output_dir}/seen")
        if fresh is None:
            return
        fresh = fresh.persist()
        try:
            scored = scoring.score_requests(fresh, saved, codes, dedupe=False, keep=(EVENT_TIME,)).persist()
            try:
                scored.where("is_valid").write.mode("overwrite").parquet(f"{output_dir}/scored/batch={batch_id}")
                scored.where("not is_valid").write.mode("overwrite").parquet(
                    f"{output_dir}/quarantine/batch={batch_id}")
                remember_requests(fresh, batch_id, f"{output_dir}/seen")
            finally:
                scored.unpersist()
        finally:
            fresh.unpersist()

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_scored_output(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All scored and quarantined rows written so far."""
    parts = []
    for table in ("scored", "quarantine"):
        try:
            parts.append(spark.read.parquet(f"{output_dir}/{table}").select(*SCORED_COLUMNS))
        except Exception as err:  # no batch has written this table yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_failure_counts(
    spark: SparkSession,
    source_dir: str,
    schema,
    saved: DataFrame,
    codes: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
):
    """Keep per-check failure counts of arriving requests.

    Each micro-batch writes the ids that it counted first to the index ``output_path/seen`` and their
    failures to ``output_path/counts/batch=<id>``. A replayed batch replaces its own folders, so the
    sum over all batches neither loses nor repeats a request, in whatever order the files arrive.
    """
    stream = request_stream(spark, source_dir, schema, files_per_batch)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_requests(batch, batch_id, f"{output_path}/seen")
        if fresh is None:
            return
        fresh = fresh.persist()
        try:
            checked = scoring.validation_columns(scoring.fill_defaults(fresh), codes, saved.select("model_id"))
            failed = checked.where(F.col("failed_fields") != "").select(F.explode(F.split("failed_fields", ",")).alias("field"))
            counts = failed.groupBy("field").agg(F.count(F.lit(1)).alias("failures"))
            counts.write.mode("overwrite").parquet(f"{output_path}/counts/batch={batch_id}")
            remember_requests(fresh, batch_id, f"{output_path}/seen")
        finally:
            fresh.unpersist()

    return (
        stream.writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_failure_counts(spark: SparkSession, output_path: str, fields: list[str]) -> DataFrame:
    """The failures of all batches together, every field listed (0 for fields that never failed)."""
    names = spark.createDataFrame([(f, i) for i, f in enumerate(fields)], "field string, ord int")
    try:
        totals = spark.read.parquet(f"{output_path}/counts").groupBy("field").agg(F.sum("failures").alias("failures"))
    except Exception as err:  # no batch has written totals yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        totals = spark.createDataFrame([], "field string, failures bigint")
    return (
        names.join(totals, "field", "left")
        .select("field", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "ord")
        .orderBy("ord")
        .drop("ord")
    )
