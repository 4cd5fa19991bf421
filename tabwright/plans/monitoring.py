"""Predictions set beside actual prices: around each request, and month by month for every saved model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import utc_month
from tabwright.operators import scoring
from tabwright.operators.nearby import totals_within
from tabwright.plans.housing import CATEGORY, ENCODED, KEY, LABEL, MODEL_FEATURES, read_table

RADIUS_KM = 5.0


def compare_with_neighbours(scored: DataFrame, blocks: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """``(request_id, prediction, nearby_blocks, nearby_mean, ratio)`` for each row of ``scored``.

    The neighbours are the latest records of all block groups within the radius. Without any, the mean
    and the ratio are NULL; the ratio is so too where the mean is 0.
    """
    record = F.struct("longitude", "latitude", LABEL)
    latest = blocks.groupBy(KEY).agg(F.max_by(record, "loaded_at").alias("latest")).select("latest.*")
    near = totals_within(scored, latest, radius_km, LABEL)
    joined = scored.join(near, (F.col("longitude") == F.col("lon")) & (F.col("latitude") == F.col("lat")), "left")
    mean = F.col("total") / F.col("n")
    return joined.select(
        "request_id", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("nearby_blocks"), mean.alias("nearby_mean"),
        F.when(mean != 0, F.col("prediction") / mean).alias("ratio"),
    )


def local_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request's predicted price beside the mean price of the block groups within five kilometres."""
    scored = scoring.score_requests(
        read_table(spark, folder, "score_requests"), read_table(spark, folder, "saved_models"), read_table(spark, folder, "proximity_codes"),
        keep=("longitude", "latitude"),
    )
    return compare_with_neighbours(scored.where("is_valid"), read_table(spark, folder, "block_groups"))


def complete_models(saved: DataFrame, features: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
    """Ids, intercepts and one column of weights per saved model that has every position, for raw feature values."""
    models: dict = {}
    for r in saved.select("model_id", "position", "feature", "mean", "std", "coef", "intercept").distinct().collect():
        models.setdefault(r["model_id"], []).append(r)
    whole = {m: rows for m, rows in sorted(models.items()) if {r["position"] for r in rows} >= set(range(len(features)))}
    intercepts, weights = np.zeros(len(whole)), np.zeros((len(features), len(whole)))
    for k, rows in enumerate(whole.values()):
        intercepts[k] = rows[0]["intercept"]
        for r in rows:
            if r["std"]:
                weights[features.index(r["feature"]), k] += r["coef"] / r["std"]
                intercepts[k] -= r["coef"] * r["mean"] / r["std"]
    return list(whole), intercepts, weights


def error_by_month(rows: DataFrame, saved: DataFrame, features: list[str], label: str, month: str) -> DataFrame:
    """``(model_id, month, rows, bias, rmse, mae)``: every model's errors on the rows of each month.

    All models are applied to a row at once, as one matrix, and each task returns sums per month only.
    Rows with a missing feature or label are left out, and so are models without all their positions.
    """
    ids, intercepts, weights = complete_models(saved, features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns)]
            x, y = np.stack(columns[:-1], axis=1), columns[-1]
            months, number = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            errors = y[:, None] - intercepts - x @ weights
            sums = [np.zeros((len(months), len(ids))) for _ in range(3)]
            for total, part in zip(sums, (errors, errors**2, np.abs(errors)), strict=True):
                np.add.at(total, number, part)
            counts = np.repeat(np.bincount(number, minlength=len(months)), len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids * len(months), pa.int64()), pa.array(np.repeat(months, len(ids))), pa.array(counts), *(pa.array(s.ravel()) for s in sums)],
                ["model_id", "month", "n", "e", "squares", "sizes"],
            )

    present = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in [*features, label]]
    whole = rows.select(F.col(month).alias("month"), *present).dropna()
    sums = whole.mapInArrow(run, "model_id bigint, month date, n bigint, e double, squares double, sizes double")
    n = F.sum("n")
    return sums.groupBy("model_id", "month").agg(
        n.alias("rows"), (F.sum("e") / n).alias("bias"), F.sqrt(F.sum("squares") / n).alias("rmse"), (F.sum("sizes") / n).alias("mae")
    )


def saved_model_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved model's error on the raw records of each month of survey, as a sign of its age."""
    codes = read_table(spark, folder, "proximity_codes").select(F.col("label").alias(CATEGORY), F.col("code").alias(ENCODED))
    rows = read_table(spark, folder, "block_groups").join(codes, CATEGORY).withColumn("month", utc_month(F.col("recorded_at")))
    return error_by_month(rows, read_table(spark, folder, "saved_models"), MODEL_FEATURES, LABEL, "month")


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names).

SAVED_MODEL_ERROR_BY_MONTH_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS rid, b.*, CAST(c.code AS DOUBLE) AS {ENCODED}
           FROM block_groups b JOIN proximity_codes c ON b.{CATEGORY} = c.label),
x AS (UNPIVOT (SELECT rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_FEATURES)} FROM b)
      ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE v),
whole AS (SELECT model_id FROM saved_models GROUP BY model_id HAVING count(DISTINCT position) = 9),
m AS (SELECT DISTINCT model_id, position, feature, mean, std, coef, intercept FROM saved_models JOIN whole USING (model_id)),
p AS (SELECT x.rid, m.model_id, max(m.intercept) + sum(CASE WHEN m.std = 0 THEN 0 ELSE m.coef * (x.v - m.mean) / m.std END) AS prediction
      FROM x JOIN m USING (feature) WHERE NOT isnan(x.v) GROUP BY x.rid, m.model_id HAVING count(*) = 9),
e AS (SELECT p.model_id, CAST(date_trunc('month', b.recorded_at) AS DATE) AS month, b.{LABEL} - p.prediction AS e FROM p JOIN b USING (rid))
SELECT model_id, month, count(*), avg(e), sqrt(avg(e * e)), avg(abs(e)) FROM e GROUP BY ALL"""
