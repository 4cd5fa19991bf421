"""Model parameter tables: saving a fitted model and loading one back for scoring.

A saved model is a folder with two parquet tables:

* ``parameters``: ``(model_id, saved_at, position, feature, mean, std, coef, intercept, lower, upper)``, one row per feature
* ``cleaning_state``: ``(kind, feature, label, value)``, the fitted fill, codes and fences

Scoring reads the parameter table and needs no refit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARAMETERS_SCHEMA = (
    "position int, feature string, mean double, std double, coef double, intercept double, "
    "lower double, upper double"
)


def save_model(parameters: DataFrame, path: str, cleaning_state: DataFrame | None = None, model_id: int = 1) -> None:
    """Write the parameter table (and the cleaning state beside it) under ``path``.

    Every row gets the model's id and the time of saving, by which the scoring jobs choose a model.
    """
    saved = parameters.withColumns({"model_id": F.lit(model_id).cast("bigint"), "saved_at": F.current_timestamp()})
    saved.coalesce(1).write.parquet(f"{path}/parameters")
    if cleaning_state is not None:
        cleaning_state.coalesce(1).write.parquet(f"{path}/cleaning_state")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved parameter table back, ordered by position."""
    return spark.read.parquet(f"{path}/parameters").orderBy("position")


def load_cleaning_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/cleaning_state")


def parameters_frame(spark: SparkSession, features, means, stds, coefs, intercept, fences=None) -> DataFrame:
    """Build the parameter table from fitted arrays (fences: feature -> (lower, upper) or None)."""
    fences = fences or {}
    rows = []
    for i, name in enumerate(features):
        lower, upper = fences.get(name) or (None, None)
        rows.append((i, name, means[i], stds[i], coefs[i], intercept, lower, upper))
    return spark.createDataFrame(rows, PARAMETERS_SCHEMA).select(
        *[F.col(c) for c in ("position", "feature", "mean", "std", "coef", "intercept", "lower", "upper")]
    )
