"""Chart data jobs: histograms, density curves, box plots, grids and the correlation matrix.

Each returns the numbers a chart draws, aggregated in Spark, instead of collecting the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import distributions, profiling
from tabwright.plans.housing import (
    CLEAN_COLUMNS,
    CLEAN_TABLE_CTES_SQL,
    KEY,
    LABEL,
    clean_table,
    long_values_sql,
    read_table,
)

CHART_COLUMNS = [LABEL, "longitude", "latitude"]


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """40-bin histograms of every clean-table column but the key."""
    columns = [c for c in CLEAN_COLUMNS if c != KEY]
    return distributions.histogram(clean_table(spark, folder), columns, 40)


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histogram of median house value (unchanged by cleaning, so read from the raw records)."""
    raw = read_table(spark, folder, "block_groups")
    return distributions.histogram(raw, [LABEL], 50).drop("feature")


def coordinate_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histograms of the clean longitude and latitude."""
    return distributions.histogram(clean_table(spark, folder), ["longitude", "latitude"], 50)


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density curves of price, longitude and latitude on a 200-point grid."""
    return distributions.density_curve(clean_table(spark, folder), CHART_COLUMNS, 200, 50)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of price, longitude and latitude of the clean table."""
    return distributions.box_stats(clean_table(spark, folder), CHART_COLUMNS)


def coordinate_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records whose stored coordinates lie beyond the box-plot fences."""
    raw = read_table(spark, folder, "block_groups")
    return distributions.box_outliers(raw, ["longitude", "latitude"], [KEY, "loaded_at"])


def income_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of income against price on a 50 x 50 grid."""
    return distributions.grid_2d(clean_table(spark, folder), "median_income", LABEL, 50)


def geo_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean price per cell of a 50 x 50 longitude-latitude grid."""
    return distributions.grid_2d(clean_table(spark, folder), "longitude", "latitude", 50, value=LABEL)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of clean-table columns (label and code included)."""
    columns = [c for c in CLEAN_COLUMNS if c != KEY]
    return profiling.correlation_matrix(clean_table(spark, folder), columns)


def events_value_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the events value column."""
    return distributions.box_stats(read_table(spark, folder, "events"), ["value"]).drop("feature")


def events_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """40-bin histogram of the events value column."""
    return distributions.histogram(read_table(spark, folder, "events"), ["value"], 40).drop("feature")


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names) for the chart jobs.


def _histogram_sql(values_sql: str, bins: int) -> str:
    """Equal-width bins over ``(feature, v)`` rows, empty bins included."""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT feature, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY feature),
e AS (SELECT feature, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}) AS elo,
             CASE WHEN i + 1 = {bins} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS ehi
      FROM s, range(0, {bins}) t(i))
SELECT e.feature, e.bin, e.elo AS lo, e.ehi AS hi, count(v.v) AS count
FROM e LEFT JOIN v ON v.feature = e.feature AND v.v >= e.elo AND (v.v < e.ehi OR (e.bin = {bins - 1}))
GROUP BY e.feature, e.bin, e.elo, e.ehi ORDER BY e.feature, e.bin"""


def _clean_values_sql(columns: list[str]) -> str:
    return f"WITH {CLEAN_TABLE_CTES_SQL} {long_values_sql('clean', columns)}"


NUMERIC_HISTOGRAMS_SQL = _histogram_sql(
    f"SELECT * FROM ({_clean_values_sql([c for c in CLEAN_COLUMNS if c != KEY])})", 40)
COORDINATE_HISTOGRAMS_SQL = _histogram_sql(f"SELECT * FROM ({_clean_values_sql(['longitude', 'latitude'])})", 50)
PRICE_HISTOGRAM_SQL = (
    f"SELECT bin, lo, hi, count FROM ({_histogram_sql(long_values_sql('block_groups', [LABEL]), 50)})")
EVENTS_VALUE_HISTOGRAM_SQL = f"SELECT bin, lo, hi, count FROM ({_histogram_sql(long_values_sql('events', ['value']), 40)})"


def _box_sql(values_sql: str) -> str:
    return f"""
WITH v AS ({values_sql}),
q AS (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY feature),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.feature, f.q1, f.median, f.q3, min(v.v) FILTER (WHERE v.v >= f.lf) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE v.v < f.lf OR v.v > f.uf) AS outliers
FROM f JOIN v USING (feature) GROUP BY f.feature, f.q1, f.median, f.q3"""


BOX_STATS_SQL = _box_sql(f"SELECT * FROM ({_clean_values_sql(CHART_COLUMNS)})")
EVENTS_VALUE_BOX_STATS_SQL = (
    "SELECT q1, median, q3, lower_whisker, upper_whisker, outliers FROM ("
    + _box_sql(long_values_sql("events", ["value"])) + ")")

COORDINATE_BOX_OUTLIERS_SQL = f"""
WITH v AS ({long_values_sql('block_groups', ['longitude', 'latitude'])}),
q AS (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY feature),
f AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT 'longitude' AS feature, b.block_id, b.loaded_at, b.longitude AS value
FROM block_groups b, f WHERE f.feature = 'longitude' AND (b.longitude < f.lf OR b.longitude > f.uf)
UNION ALL
SELECT 'latitude' AS feature, b.block_id, b.loaded_at, b.latitude AS value
FROM block_groups b, f WHERE f.feature = 'latitude' AND (b.latitude < f.lf OR b.latitude > f.uf)"""

DENSITY_CURVES_SQL = f"""
WITH v AS (SELECT * FROM ({_clean_values_sql(CHART_COLUMNS)})),
st AS (SELECT feature, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd
       FROM v GROUP BY feature HAVING min(v) < max(v)),
g AS (SELECT feature, CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS x, sd * pow(n, -0.2) AS h, n, lo, hi
      FROM st, range(0, 200) t(k)),
d AS (SELECT g.feature, g.point, g.x, g.n, g.lo, g.hi,
             sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
      FROM g JOIN v USING (feature) GROUP BY g.feature, g.point, g.x, g.n, g.h, g.lo, g.hi)
SELECT feature, point, x, density, density * n * (hi - lo) / 50 AS scaled_count FROM d ORDER BY feature, point"""


def _grid_sql(x: str, y: str, value: str | None) -> str:
    used = [x, y] + ([value] if value else [])
    where = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in used)
    measures = f"count(*) AS rows, avg(CAST(r.{value} AS DOUBLE)) AS mean_value" if value else "count(*) AS count"

    def edges(axis: str, alias: str) -> str:
        return f"""{alias} AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50) AS elo,
         CASE WHEN i + 1 = 50 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS ehi
  FROM (SELECT CASE WHEN min({axis}) = max({axis}) THEN min({axis}) - 0.5 ELSE min({axis}) END AS lo,
               CASE WHEN min({axis}) = max({axis}) THEN max({axis}) + 0.5 ELSE max({axis}) END AS hi FROM r),
       range(0, 50) t(i))"""

    return f"""
WITH {CLEAN_TABLE_CTES_SQL},
r AS (SELECT * FROM clean WHERE {where}),
{edges(x, 'xe')},
{edges(y, 'ye')}
SELECT xe.bin AS x_bin, ye.bin AS y_bin, xe.elo AS x_lo, xe.ehi AS x_hi, ye.elo AS y_lo, ye.ehi AS y_hi, {measures}
FROM r JOIN xe ON r.{x} >= xe.elo AND (r.{x} < xe.ehi OR xe.bin = 49)
       JOIN ye ON r.{y} >= ye.elo AND (r.{y} < ye.ehi OR ye.bin = 49)
GROUP BY xe.bin, ye.bin, xe.elo, xe.ehi, ye.elo, ye.ehi"""


INCOME_PRICE_GRID_SQL = _grid_sql("median_income", LABEL, None)
GEO_PRICE_GRID_SQL = _grid_sql("longitude", "latitude", LABEL)


def _correlation_sql(columns: list[str]) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in columns)
    parts = []
    for a in columns:
        for b in columns:
            if a == b:
                parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(1.0 AS DOUBLE) AS corr")
                continue
            corr = f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END"
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({corr} AS DOUBLE) AS corr FROM r")
    return f"WITH {CLEAN_TABLE_CTES_SQL}, r AS (SELECT * FROM clean WHERE {complete}) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql([c for c in CLEAN_COLUMNS if c != KEY])
