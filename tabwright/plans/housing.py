"""The housing tables and the cleaning that most jobs start from.

A folder of tables holds ``block_groups`` (raw block-group records), ``csv_lines`` (raw CSV
deliveries as lines), ``score_requests``, ``proximity_codes`` and ``saved_models``, each as
``<name>.parquet``. Every job in ``tabwright.plans`` is a function of ``(spark, folder)``.

The clean table is the raw records with missing bedrooms filled by their truncated mean, the
proximity label replaced by a frequency-ordered code, and the eight features capped at Tukey
fences. Each job fits that state itself, or takes one that was fitted or saved before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.cleaning import CleaningState, apply_cleaning, fit_cleaning
from tabwright.session import table_path

KEY = "block_id"
LABEL = "median_house_value"
CATEGORY = "ocean_proximity"
ENCODED = "ocean_proximity_encoded"
FILL_COLUMNS = ["total_bedrooms"]
FEATURES = [
    "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
    "population", "households", "median_income",
]
MODEL_FEATURES = FEATURES + [ENCODED]
MEASURES = FEATURES + [LABEL]
RAW_COLUMNS = MEASURES + [CATEGORY]
CLEAN_COLUMNS = [KEY] + FEATURES + [LABEL, ENCODED]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fit_clean_state(raw: DataFrame, relative_error: float | None = None) -> CleaningState:
    """Fit the fill, the label codes and the fences on the given raw rows."""
    return fit_cleaning(raw, FILL_COLUMNS, CATEGORY, FEATURES, relative_error=relative_error)


def clean_state(spark: SparkSession, folder: str, relative_error: float | None = None) -> CleaningState:
    """Fit the cleaning state of ``block_groups`` in ``folder`` (exact fences by default)."""
    return fit_clean_state(read_table(spark, folder, "block_groups"), relative_error)


def clean_rows(raw: DataFrame, state: CleaningState) -> DataFrame:
    """Apply a fitted state and return the clean table's columns."""
    return apply_cleaning(raw, state, ENCODED).select(*CLEAN_COLUMNS)


def clean_table(spark: SparkSession, folder: str, relative_error: float | None = None) -> DataFrame:
    """The clean table: one row per raw row, eight capped double features, label, code last."""
    raw = read_table(spark, folder, "block_groups")
    return clean_rows(raw, clean_state(spark, folder, relative_error))


def complete_clean_rows(clean: DataFrame) -> DataFrame:
    """Clean rows where all nine model features are present (the rows a model trains and tests on)."""
    out = clean
    for c in MODEL_FEATURES:
        out = out.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    return out


def present_sql(column: str) -> str:
    """SQL for a column as a double with NaN turned into NULL."""
    return f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"


def long_values_sql(table: str, columns: list[str]) -> str:
    """SQL rows ``(feature, v)`` of the columns' non-missing values."""
    parts = [f"SELECT '{c}' AS feature, {present_sql(c)} AS v FROM {table}" for c in columns]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE v IS NOT NULL"


def feature_list_sql(columns: list[str]) -> str:
    """SQL rows ``(feature, ord)`` naming the columns in order."""
    return "SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(columns)) + ") t(feature, ord)"


def _cap_sql(column: str) -> str:
    v = present_sql(column)
    lo = f"(SELECT lo FROM fences WHERE feature = '{column}')"
    hi = f"(SELECT hi FROM fences WHERE feature = '{column}')"
    return f"CASE WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END AS {column}"


# The bedroom fill as DuckDB CTEs: ``fill`` (the truncated mean) and ``filled`` (the raw rows filled).
FILL_CTES_SQL = """
fill AS (SELECT CAST(trunc(avg(total_bedrooms)) AS INTEGER) AS value FROM block_groups),
filled AS (
  SELECT b.* REPLACE (CAST(coalesce(b.total_bedrooms, (SELECT value FROM fill)) AS INTEGER) AS total_bedrooms)
  FROM block_groups b)"""

# The exact clean table as DuckDB CTEs: the fill, then ``codes``, ``quartiles``, ``fences`` and ``clean``.
CLEAN_TABLE_CTES_SQL = FILL_CTES_SQL + f""",
codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code, n AS rows
  FROM (SELECT ocean_proximity AS label, count(*) AS n FROM block_groups
        WHERE ocean_proximity IS NOT NULL GROUP BY ocean_proximity)),
ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM ({long_values_sql('filled', FEATURES)})),
quartiles AS (
  SELECT feature, max(v) FILTER (WHERE rn = greatest(1, ceil(0.25 * n))) AS q1,
         max(v) FILTER (WHERE rn = greatest(1, ceil(0.75 * n))) AS q3
  FROM ranked GROUP BY feature),
fences AS (SELECT feature, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles),
clean AS (
  SELECT f.block_id, {", ".join(_cap_sql(c) for c in FEATURES)}, f.median_house_value,
         c.code AS ocean_proximity_encoded
  FROM filled f LEFT JOIN codes c ON f.ocean_proximity = c.label)
"""
