"""Profiling jobs on the raw block-group records and on shared measure tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import numeric_columns
from tabwright.operators import profiling
from tabwright.operators.cleaning import apply_fill, fences_table, fit_fences, fit_mean_fill
from tabwright.plans.housing import (
    CATEGORY,
    FILL_CTES_SQL,
    FEATURES,
    FILL_COLUMNS,
    KEY,
    MEASURES,
    RAW_COLUMNS,
    feature_list_sql,
    long_values_sql,
    present_sql,
    read_table,
)

LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and schema of the raw records: position, column name, SQL type, rows."""
    return profiling.table_shape(read_table(spark, folder, "block_groups"))


def describe_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Quick describe of the raw housing columns, the text column included."""
    return profiling.describe_columns(read_table(spark, folder, "block_groups"), RAW_COLUMNS)


def null_counts_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column before (``raw``) and after (``filled``) the bedroom fill."""
    raw = read_table(spark, folder, "block_groups")
    filled = apply_fill(raw, fit_mean_fill(raw, FILL_COLUMNS))
    before = profiling.null_counts(raw).select("column", F.lit("raw").alias("stage"), "nulls")
    after = profiling.null_counts(filled).select("column", F.lit("filled").alias("stage"), "nulls")
    return before.unionByName(after)


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, mean and sample spread of the raw housing measures."""
    return profiling.column_moments(read_table(spark, folder, "block_groups"), MEASURES)


def quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and IQR of the raw housing measures, as observed values."""
    return profiling.quartiles_exact(read_table(spark, folder, "block_groups"), MEASURES)


def quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the raw housing measures at 1% rank error."""
    return profiling.quartiles_approx(read_table(spark, folder, "block_groups"), MEASURES, 0.01)


def column_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each raw housing measure, ties to the smallest."""
    return profiling.column_mode(read_table(spark, folder, "block_groups"), MEASURES)


def summary_table_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-statistic summary over every numeric column of the raw records."""
    raw = read_table(spark, folder, "block_groups")
    return profiling.summary_table(raw, numeric_columns(raw), relative_error=0.01)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw records in (block_id, loaded_at) order."""
    return profiling.preview(read_table(spark, folder, "block_groups"), 5, [KEY, "loaded_at"])


def proximity_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored proximity label, largest first, to expose dirty label variants."""
    return profiling.value_counts(read_table(spark, folder, "block_groups"), CATEGORY)


def iqr_fences_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Tukey fences of the eight features, as stored (no fill)."""
    raw = read_table(spark, folder, "block_groups")
    return fences_table(spark, fit_fences(raw, FEATURES, 1.5, None))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey fences of the eight features from approximate quartiles (1% rank error)."""
    raw = read_table(spark, folder, "block_groups")
    return fences_table(spark, fit_fences(raw, FEATURES, 1.5, 0.01))


def lineitem_measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-statistic summary of the lineitem measures with exact median and IQR."""
    return profiling.summary_table(read_table(spark, folder, "lineitem"), LINEITEM_MEASURES, relative_error=None)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names) for the jobs whose result is exact.


def _moments_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = present_sql(c)
        parts.append(
            f"SELECT '{c}' AS feature, count({v}) AS count, min({v}) AS min, max({v}) AS max, avg({v}) AS mean, "
            f"var_samp({v}) AS variance, stddev_samp({v}) AS std_dev FROM {table}"
        )
    return " UNION ALL ".join(parts)


def _lower_quartiles_sql(table: str, columns: list[str]) -> str:
    return f"""
WITH ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM ({long_values_sql(table, columns)})),
q AS (
  SELECT feature, max(v) FILTER (WHERE rn = greatest(1, ceil(0.25 * n))) AS q1,
         max(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS median,
         max(v) FILTER (WHERE rn = greatest(1, ceil(0.75 * n))) AS q3
  FROM ranked GROUP BY feature)
SELECT f.feature, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr
FROM ({feature_list_sql(columns)}) f LEFT JOIN q ON q.feature = f.feature ORDER BY f.ord"""


def _mode_sql(table: str, columns: list[str]) -> str:
    return f"""
WITH c AS (SELECT feature, v, count(*) AS cnt FROM ({long_values_sql(table, columns)}) GROUP BY feature, v),
r AS (SELECT feature, v, cnt, row_number() OVER (PARTITION BY feature ORDER BY cnt DESC, v) AS rk FROM c)
SELECT f.feature, r.v AS mode, coalesce(r.cnt, 0) AS rows
FROM ({feature_list_sql(columns)}) f LEFT JOIN r ON r.feature = f.feature AND r.rk = 1 ORDER BY f.ord"""


COLUMN_MOMENTS_SQL = _moments_sql("block_groups", MEASURES)
QUARTILES_EXACT_SQL = _lower_quartiles_sql("block_groups", MEASURES)
COLUMN_MODE_SQL = _mode_sql("block_groups", MEASURES)

IQR_FENCES_EXACT_SQL = f"""
SELECT feature, q1, q3, iqr, q1 - 1.5 * iqr AS lower, q3 + 1.5 * iqr AS upper
FROM ({_lower_quartiles_sql("block_groups", FEATURES)})"""

PREVIEW_ROWS_SQL = "SELECT * FROM block_groups ORDER BY block_id, loaded_at LIMIT 5"

PROXIMITY_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, rows
FROM (SELECT ocean_proximity AS label, count(*) AS rows FROM block_groups GROUP BY ocean_proximity)"""

NULL_COUNTS_BEFORE_AFTER_SQL = "WITH " + FILL_CTES_SQL + "\n" + (
    " UNION ALL ".join(
        [f"SELECT '{c}' AS column, 'raw' AS stage, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM block_groups"
         for c in ["block_id", "county_code", *RAW_COLUMNS[:-1], CATEGORY, "recorded_at", "loaded_at"]]
        + [f"SELECT '{c}' AS column, 'filled' AS stage, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM filled"
           for c in ["block_id", "county_code", *RAW_COLUMNS[:-1], CATEGORY, "recorded_at", "loaded_at"]]
    )
)

DESCRIBE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column, count({present_sql(c)}) AS count, avg({present_sql(c)}) AS mean, "
        f"stddev_samp({present_sql(c)}) AS stddev, min({present_sql(c)}) AS min_number, "
        f"max({present_sql(c)}) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text "
        f"FROM block_groups"
        for c in MEASURES
    ]
    + [
        f"SELECT '{CATEGORY}' AS column, count({CATEGORY}) AS count, CAST(NULL AS DOUBLE) AS mean, "
        f"CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, "
        f"min({CATEGORY}) AS min_text, max({CATEGORY}) AS max_text FROM block_groups"
    ]
)

LINEITEM_MEASURE_SUMMARY_SQL = f"""
WITH m AS ({_moments_sql("lineitem", LINEITEM_MEASURES)}),
q AS ({_lower_quartiles_sql("lineitem", LINEITEM_MEASURES)}),
o AS ({_mode_sql("lineitem", LINEITEM_MEASURES)})
SELECT m.feature, CAST(m.count AS DOUBLE) AS count, m.min, m.max, m.mean, q.median, o.mode, m.variance,
       m.std_dev, q.iqr AS IQR
FROM m JOIN q USING (feature) JOIN o USING (feature)"""
