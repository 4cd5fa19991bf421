"""Cleaning jobs: the clean table, its fitted state, the category dictionaries, CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import profiling
from tabwright.operators.cleaning import apply_cleaning, cleaning_state_from_table, cleaning_state_table, fit_category_codes
from tabwright.plans.housing import (
    CATEGORY,
    CLEAN_COLUMNS,
    CLEAN_TABLE_CTES_SQL,
    ENCODED,
    KEY,
    clean_rows,
    clean_state,
    clean_table,
    fit_clean_state,
    read_table,
)
from tabwright.session import fresh_dir
from tabwright.sources.csv import (
    HOUSING_CSV_FIELDS,
    parse_delimited_lines,
    quarantine,
    read_csv,
    read_text_lines,
    valid_rows,
    write_csv,
)
from tabwright.sources.models import load_cleaning_state

CLEAN_SCHEMA = (
    "block_id bigint, longitude double, latitude double, housing_median_age double, total_rooms double, "
    "total_bedrooms double, population double, households double, median_income double, "
    "median_house_value int, ocean_proximity_encoded double"
)


def clean_block_groups_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw records: fill bedrooms, encode the label, cap at exact IQR fences."""
    return clean_table(spark, folder, relative_error=None)


def run_clean_job(spark: SparkSession, input_path: str, output_dir: str, relative_error: float | None = 0.01) -> str:
    """Fit the cleaning on a raw parquet table, write the clean table and its state; returns the table path.

    ``output_dir/clean`` gets the clean table and ``output_dir/cleaning_state`` the fill value,
    label codes and fences.
    """
    raw = spark.read.parquet(input_path)
    state = fit_clean_state(raw, relative_error)
    clean_rows(raw, state).write.parquet(f"{output_dir}/clean")
    cleaning_state_table(spark, state).coalesce(1).write.parquet(f"{output_dir}/cleaning_state")
    return f"{output_dir}/clean"


def clean_block_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with approximate quartiles (1% rank error), written as the clean table."""
    out = fresh_dir(spark, "clean_block_groups")
    path = run_clean_job(spark, f"{folder}/block_groups.parquet", out, relative_error=0.01)
    return spark.read.parquet(path)


def cleaning_state(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted state of the exact cleaning: fill, codes, quartiles and fences."""
    return cleaning_state_table(spark, clean_state(spark, folder, None))


def fit_proximity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Label-to-code dictionary fitted by frequency: ``(label, code, rows)``."""
    codes = fit_category_codes(read_table(spark, folder, "block_groups"), CATEGORY)
    return codes.table


def encode_proximity_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw record's label encoded with the fixed scoring dictionary (exact match, else NULL)."""
    raw = read_table(spark, folder, "block_groups").select(KEY, "loaded_at", CATEGORY)
    codes = read_table(spark, folder, "proximity_codes").select(
        F.col("label").alias("__label"), F.col("code").cast("double").alias("code"))
    return (
        raw.join(codes, F.col(CATEGORY) == F.col("__label"), "left")
        .select(KEY, "loaded_at", CATEGORY, "code")
    )


def dictionary_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted training codes against the fixed scoring codes, label by label."""
    fitted = fit_proximity_dictionary(spark, folder).select("label", F.col("code").alias("fitted_code"))
    fixed = read_table(spark, folder, "proximity_codes").select("label", F.col("code").alias("fixed_code"))
    joined = fitted.join(fixed, "label", "full")
    agree = F.coalesce(F.col("fitted_code") == F.col("fixed_code").cast("double"), F.lit(False))
    return joined.select("label", "fitted_code", "fixed_code", agree.alias("agree"))


def encoded_proximity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category code of the clean table, largest first (the bar chart's data)."""
    clean = clean_table(spark, folder)
    return (
        clean.groupBy(ENCODED).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(ENCODED).asc_nulls_last())
    )


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table as CSV with a header (replacing an earlier export) and read it back typed."""
    path = fresh_dir(spark, "export_clean_csv")
    write_csv(clean_table(spark, folder), path, replace=True)
    return read_csv(spark, path, CLEAN_SCHEMA)


def run_describe_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Summarize a clean parquet table (all columns but the key) and write the summary as CSV."""
    clean = spark.read.parquet(input_path)
    columns = [c for c in clean.columns if c != KEY]
    write_csv(profiling.summary_table(clean, columns, relative_error=0.01).coalesce(1), output_path)
    return output_path


def describe_clean_housing(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-statistic summary of the clean table, written as a CSV file and read back."""
    work = fresh_dir(spark, "describe_clean_housing")
    clean_table(spark, folder).write.parquet(f"{work}/clean")
    path = run_describe_job(spark, f"{work}/clean", f"{work}/summary")
    return read_csv(spark, path, profiling.SUMMARY_SCHEMA)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV lines that cannot become rows, with the first reason that applies."""
    return quarantine(parse_delimited_lines(read_table(spark, folder, "csv_lines")))


def run_csv_clean_job(spark: SparkSession, lines: DataFrame, output_dir: str, relative_error: float = 0.01) -> str:
    """Parse delivery lines, write the quarantine and the clean table (no key column); returns its path."""
    parsed = parse_delimited_lines(lines)
    # Parse once: the typed rows and the quarantine are written, and the fits read the typed rows.
    parsed.write.parquet(f"{output_dir}/parsed")
    parsed = spark.read.parquet(f"{output_dir}/parsed")
    quarantine(parsed).write.parquet(f"{output_dir}/quarantine")
    rows = valid_rows(parsed)
    state = fit_clean_state(rows, relative_error)
    clean = apply_cleaning(rows, state, ENCODED).select(*[c for c in CLEAN_COLUMNS if c != KEY])
    clean.write.parquet(f"{output_dir}/clean")
    cleaning_state_table(spark, state).coalesce(1).write.parquet(f"{output_dir}/cleaning_state")
    return f"{output_dir}/clean"


def run_csv_files_job(spark: SparkSession, input_path: str, output_dir: str, relative_error: float = 0.01) -> str:
    """Read CSV delivery files (header on line 1, declared field types), quarantine bad lines, clean the rest.

    Lines keep their numbers, however many tasks read a file. The header line is checked against
    the declared field names (a leading byte-order mark is ignored) and skipped.
    """
    lines = read_text_lines(spark, input_path)
    header = ",".join(f.name for f in HOUSING_CSV_FIELDS)
    bad_headers = (
        lines.where((F.col("line_no") == 1) & (F.regexp_replace("line", "^\ufeff", "") != F.lit(header)))
        .select("file_name").limit(1).collect()
    )
    if bad_headers:
        raise ValueError(f"{bad_headers[0]['file_name']}: the header does not name the expected fields")
    return run_csv_clean_job(spark, lines, output_dir, relative_error)


def clean_housing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw CSV deliveries, quarantine bad lines, and clean the rest (approximate fences)."""
    out = fresh_dir(spark, "clean_housing_csv")
    path = run_csv_clean_job(spark, read_table(spark, folder, "csv_lines"), out)
    return spark.read.parquet(path)


def save_cleaning_state(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Fit the exact cleaning on a raw parquet table and save its state alone, for rows that are yet to come."""
    state = fit_clean_state(spark.read.parquet(input_path))
    cleaning_state_table(spark, state).write.parquet(f"{output_dir}/cleaning_state")
    return output_dir


def run_new_deliveries_job(spark: SparkSession, lines: DataFrame, state_dir: str, output_dir: str) -> str:
    """Clean newly delivered lines with the state saved under ``state_dir``; nothing is fitted on them.

    Writes ``quarantine`` and ``clean`` under ``output_dir`` and returns the latter's path. Each clean row
    keeps its file and line number, and depends on its own line only.
    """
    parse_delimited_lines(lines).write.parquet(f"{output_dir}/parsed")
    parsed = spark.read.parquet(f"{output_dir}/parsed")
    parsed.where("reason is not null").select("file_name", "line_no", "reason").write.parquet(f"{output_dir}/quarantine")
    state = cleaning_state_from_table(load_cleaning_state(spark, state_dir))
    rows = apply_cleaning(parsed.where("reason is null"), state, ENCODED)
    rows.select("file_name", "line_no", *[c for c in CLEAN_COLUMNS if c != KEY]).write.parquet(f"{output_dir}/clean")
    return f"{output_dir}/clean"


def clean_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """CSV deliveries cleaned with the state that the raw records gave, as rows for a model trained on those."""
    state = save_cleaning_state(spark, f"{folder}/block_groups.parquet", fresh_dir(spark, "state"))
    path = run_new_deliveries_job(spark, read_table(spark, folder, "csv_lines"), state, fresh_dir(spark, "clean_new_deliveries"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names) for the exact cleaning jobs.

CLEAN_BLOCK_GROUPS_EXACT_SQL = f"WITH {CLEAN_TABLE_CTES_SQL} SELECT * FROM clean"

EXPORTED_CLEAN_CSV_SQL = CLEAN_BLOCK_GROUPS_EXACT_SQL

CLEANING_STATE_SQL = f"""
WITH {CLEAN_TABLE_CTES_SQL}
SELECT 'fill' AS kind, 'total_bedrooms' AS feature, CAST(NULL AS VARCHAR) AS label, CAST(value AS DOUBLE) AS value
FROM fill WHERE value IS NOT NULL
UNION ALL SELECT 'code', 'ocean_proximity', label, code FROM codes
UNION ALL SELECT 'q1', feature, NULL, q1 FROM fences WHERE q1 IS NOT NULL
UNION ALL SELECT 'q3', feature, NULL, q3 FROM fences WHERE q3 IS NOT NULL
UNION ALL SELECT 'lower', feature, NULL, lo FROM fences WHERE lo IS NOT NULL
UNION ALL SELECT 'upper', feature, NULL, hi FROM fences WHERE hi IS NOT NULL"""

FITTED_PROXIMITY_DICTIONARY_SQL = f"WITH {CLEAN_TABLE_CTES_SQL} SELECT label, code, rows FROM codes"

FIXED_PROXIMITY_ENCODING_SQL = """
SELECT b.block_id, b.loaded_at, b.ocean_proximity, CAST(c.code AS DOUBLE) AS code
FROM block_groups b LEFT JOIN proximity_codes c ON b.ocean_proximity = c.label"""

DICTIONARY_AGREEMENT_SQL = f"""
WITH {CLEAN_TABLE_CTES_SQL}
SELECT coalesce(f.label, x.label) AS label, f.code AS fitted_code, x.code AS fixed_code,
       coalesce(f.code = CAST(x.code AS DOUBLE), false) AS agree
FROM codes f FULL OUTER JOIN proximity_codes x ON f.label = x.label"""

ENCODED_PROXIMITY_COUNTS_SQL = f"""
WITH {CLEAN_TABLE_CTES_SQL}
SELECT ocean_proximity_encoded, count(*) AS rows FROM clean GROUP BY ocean_proximity_encoded
ORDER BY rows DESC, ocean_proximity_encoded NULLS LAST"""
