"""Reports on deliveries, prices and residuals of the block-group records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import utc_month
from tabwright.operators import regression
from tabwright.plans.housing import ENCODED, KEY, LABEL, clean_state, read_table
from tabwright.plans.model import SEED, fit_final_model
from tabwright.session import fresh_dir, table_path


def run_latest_job(spark: SparkSession, folder: str, output_dir: str) -> str:
    """Write each block group's latest delivered record as the ``block_groups`` table of ``output_dir``.

    The cleaning and training jobs take that folder as their input like any other.
    """
    raw = read_table(spark, folder, "block_groups")
    latest = raw.groupBy(KEY).agg(F.max_by(F.struct(*raw.columns), "loaded_at").alias("latest")).select("latest.*")
    latest.write.parquet(table_path(output_dir, "block_groups"))
    return output_dir


def latest_block_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered record of each block group, whole and unchanged."""
    return read_table(spark, run_latest_job(spark, folder, fresh_dir(spark, "latest_block_groups")), "block_groups")


def county_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean and quartiles of price per county.

    Cleaning keeps every row and its price, so the raw records give the clean table's figures. The
    quartiles come from sketches that merge, so a county with very many rows needs no task of its own.
    """
    price = F.col(LABEL).cast("double")
    quartiles = F.percentile_approx(price, [0.25, 0.5, 0.75], 1000)
    counties = read_table(spark, folder, "block_groups").groupBy("county_code").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(price).alias("mean_price"), quartiles.alias("q")
    )
    return counties.select("county_code", "rows", "mean_price", *(F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))))


def run_corrections_job(spark: SparkSession, folder: str, output_path: str) -> str:
    """Write ``(block_id, loaded_at, replaces)``: every corrected delivery and the one before it."""
    deliveries = read_table(spark, folder, "block_groups").select(KEY, "loaded_at").distinct()
    earlier = F.lag("loaded_at").over(Window.partitionBy(KEY).orderBy("loaded_at"))
    deliveries.withColumn("replaces", earlier).where("replaces is not null").write.parquet(output_path)
    return output_path


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records and corrections per month of survey and month of delivery; the corrections are also written."""
    corrections = spark.read.parquet(run_corrections_job(spark, folder, fresh_dir(spark, "corrections")))
    rows = read_table(spark, folder, "block_groups").select(KEY, "loaded_at", "recorded_at").join(corrections, [KEY, "loaded_at"], "left")
    months = {name: utc_month(F.col(f"{name}_at")).alias(f"{name}_month") for name in ("recorded", "loaded")}
    pairs = rows.groupBy(months["recorded"], months["loaded"]).agg(
        F.count(F.lit(1)).alias("records"), F.count("replaces").alias("corrections")
    )
    late = F.months_between("loaded_month", "recorded_month").cast("int").alias("months_late")
    return pairs.select("recorded_month", "loaded_month", late, "records", "corrections")


def residuals_by_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and spread of the final model's held-out residuals per proximity code, with its label."""
    state = clean_state(spark, folder)
    _, model, z = fit_final_model(spark, folder, state)
    residual = F.col(LABEL) - regression.prediction(model) if model else F.lit(None).cast("double")
    test = z.where(~regression.is_train(F.col(KEY), SEED)).select(ENCODED, residual.alias("residual"))
    spread = test.groupBy(ENCODED).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"), F.stddev_samp("residual").alias("std_residual")
    )
    labels = state.codes.table.select(F.col("code").alias(ENCODED), "label")
    return spread.join(labels, ENCODED).select(ENCODED, "label", "rows", "mean_residual", "std_residual")
