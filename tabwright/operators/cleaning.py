"""Cleaning: mean fill, frequency-ordered category codes, IQR fences and capping.

Each step is split into a *fit*, which reads the data once and returns small state, and an
*apply*, which is a single projection with that state as literals (plus a broadcast lookup for the
category codes). A caller can therefore fit on training rows and apply to all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import cap_column, present
from tabwright.operators.quantiles import approx_quantiles, exact_quantiles
from tabwright.operators.ranking import consecutive_rank
from tabwright.session import fresh_dir

@dataclass
class Fences:
    q1: float
    q3: float
    lower: float
    upper: float

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1


@dataclass
class CategoryCodes:
    """Label to code dictionary of a column: ``table`` has ``(label, code, rows)``."""

    column: str
    table: DataFrame


@dataclass
class CleaningState:
    fills: dict[str, float | int | None] = field(default_factory=dict)
    codes: CategoryCodes | None = None
    fences: dict[str, Fences | None] = field(default_factory=dict)


def fit_mean_fill(df: DataFrame, columns: list[str]) -> dict[str, float | int | None]:
    """Mean of each column's non-missing values; integral columns get the mean truncated toward zero.

    Truncation is what filling an integer column with a fractional mean does, so the column keeps its
    type. A column without values gets None and is left alone.
    """
    row = df.agg(*[F.avg(present(df, c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    fills: dict[str, float | int | None] = {}
    for i, c in enumerate(columns):
        mean = row[f"m{i}"]
        if mean is None:
            fills[c] = None
        elif isinstance(df.schema[c].dataType, (T.IntegralType,)):
            fills[c] = int(math.trunc(mean))
        else:
            fills[c] = float(mean)
    return fills


def apply_fill(df: DataFrame, fills: dict[str, float | int | None]) -> DataFrame:
    """Replace missing values (NULL, or NaN in float columns) with the fitted constants, keeping types."""
    changes = {}
    for c, value in fills.items():
        if value is None:
            continue
        dtype = df.schema[c].dataType
        changes[c] = F.coalesce(present(df, c), F.lit(value).cast(dtype)).cast(dtype)
    return df.withColumns(changes) if changes else df


def fit_category_codes(df: DataFrame, column: str) -> CategoryCodes:
    """Codes 0, 1, 2 ... for the distinct non-NULL labels by descending row count, ties by label.

    Labels compare exactly as stored (binary order), like a frequency-ordered string indexer.
    """
    return _rank_labels(df.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("rows")), column)


def _rank_labels(groups: DataFrame, column: str) -> CategoryCodes:
    counts = groups.where("label is not null").select("label", "rows")
    ranked = consecutive_rank(counts, [F.col("rows").desc(), F.col("label").asc()])
    return CategoryCodes(column, ranked.select("label", (F.col("rank") - 1).cast("double").alias("code"), "rows"))


def encode_with_codes(df: DataFrame, column: str, codes: DataFrame, out: str, drop_source: bool = True) -> DataFrame:
    """Look each label up in a ``(label, code)`` dictionary; unknown and NULL labels give NULL.

    Spark broadcasts the dictionary if its measured size allows that, and shuffles it otherwise.
    """
    lookup = codes.select(F.col("label").alias("__label"), F.col("code").cast("double").alias(out))
    joined = df.join(lookup, df[column] == lookup["__label"], "left").drop("__label")
    return joined.drop(column) if drop_source else joined


def encode_with_mapping(df: DataFrame, column: str, mapping: dict[str, float], out: str,
                        drop_source: bool = False) -> DataFrame:
    """Encode with a fixed, small dictionary given as a Python dict (a literal map, no join)."""
    pairs = []
    for label, code in mapping.items():
        pairs += [F.lit(label), F.lit(float(code))]
    lookup = F.create_map(*pairs)
    out_df = df.withColumn(out, F.try_element_at(lookup, F.col(column)))
    return out_df.drop(column) if drop_source else out_df


def fit_fences(df: DataFrame, columns: list[str], k: float = 1.5, relative_error: float | None = None
               ) -> dict[str, Fences | None]:
    """Tukey fences ``q1 - k*iqr`` and ``q3 + k*iqr`` per column.

    ``relative_error=None`` uses exact quartiles (smallest value with at least p*n values at or below
    it); a number uses the approximate sketch with that rank error, in one pass.
    """
    if relative_error is None:
        q = exact_quantiles(df, columns, [0.25, 0.75])
    else:
        q = approx_quantiles(df, columns, [0.25, 0.75], relative_error)
    fences: dict[str, Fences | None] = {}
    for c in columns:
        q1, q3 = q[c][0.25], q[c][0.75]
        if q1 is None or q3 is None:
            fences[c] = None
        else:
            iqr = q3 - q1
            fences[c] = Fences(q1, q3, q1 - k * iqr, q3 + k * iqr)
    return fences


def apply_caps(df: DataFrame, fences: dict[str, Fences | None]) -> DataFrame:
    """Move values outside each column's fences onto the fence; the columns become double, NaN becomes NULL."""
    changes = {}
    for c, f in fences.items():
        value = present(df, c)
        changes[c] = cap_column(value, f.lower if f else None, f.upper if f else None)
    return df.withColumns(changes)


def fences_table(spark, fences: dict[str, Fences | None]) -> DataFrame:
    rows = []
    for c, f in fences.items():
        rows.append((c, *(None,) * 5) if f is None else (c, f.q1, f.q3, f.iqr, f.lower, f.upper))
    return spark.createDataFrame(rows, "feature string, q1 double, q3 double, iqr double, lower double, upper double")


def _fit_fill_and_codes(df: DataFrame, fill_columns: list[str], category: str):
    """Fill means and label codes from one grouped pass, written to the shared folder: per label, its
    rows and the fill columns' sums and counts (integer columns summed exactly as integers)."""
    aggs, totals = [F.count(F.lit(1)).alias("rows")], []
    for i, c in enumerate(fill_columns):
        v = present(df, c)
        integral = isinstance(df.schema[c].dataType, T.IntegralType)
        aggs += [F.sum(v.cast("long") if integral else v.cast("double")).alias(f"s{i}"), F.count(v).alias(f"n{i}")]
        total = F.sum(F.col(f"s{i}").cast("decimal(28,0)")) if integral else F.sum(f"s{i}")
        totals += [total.alias(f"s{i}"), F.sum(f"n{i}").alias(f"n{i}")]
    path = fresh_dir(df.sparkSession, "labels")
    df.groupBy(F.col(category).alias("label")).agg(*aggs).write.parquet(path)
    groups = df.sparkSession.read.parquet(path)
    row = groups.agg(*totals).first()
    fills: dict[str, float | int | None] = {}
    for i, c in enumerate(fill_columns):
        total, count = row[f"s{i}"], row[f"n{i}"]
        if not count:
            fills[c] = None
        elif isinstance(df.schema[c].dataType, T.IntegralType):
            fills[c] = int(Fraction(int(total), count))  # truncates toward zero, exactly
        else:
            fills[c] = float(total) / count
    return fills, _rank_labels(groups, category)


def fit_cleaning(
    df: DataFrame,
    fill_columns: list[str],
    category: str | None,
    cap_columns: list[str],
    k: float = 1.5,
    relative_error: float | None = None,
) -> CleaningState:
    """Fit fill, codes and fences in the order the cleaning applies them.

    The quartiles see the filled values, as the fill runs before the capping.
    """
    if fill_columns and category:
        fills, codes = _fit_fill_and_codes(df, fill_columns, category)
    else:
        fills = fit_mean_fill(df, fill_columns) if fill_columns else {}
        codes = fit_category_codes(df, category) if category else None
    filled = apply_fill(df, fills)
    fences = fit_fences(filled, cap_columns, k, relative_error) if cap_columns else {}
    return CleaningState(fills, codes, fences)


def apply_cleaning(df: DataFrame, state: CleaningState, encoded_name: str | None = None) -> DataFrame:
    """Fill, encode (the code column goes last, the label column is dropped), then cap."""
    out = apply_fill(df, state.fills)
    if state.codes is not None:
        name = encoded_name or f"{state.codes.column}_encoded"
        out = encode_with_codes(out, state.codes.column, state.codes.table, name)
    return apply_caps(out, state.fences)


def cleaning_state_table(spark, state: CleaningState) -> DataFrame:
    """The fitted state as rows ``(kind, feature, label, value)``: fill, code, q1, q3, lower, upper."""
    schema = "kind string, feature string, label string, value double"
    rows = [("fill", c, None, float(v)) for c, v in state.fills.items() if v is not None]
    for c, f in state.fences.items():
        if f is not None:
            rows += [("q1", c, None, f.q1), ("q3", c, None, f.q3), ("lower", c, None, f.lower),
                     ("upper", c, None, f.upper)]
    base = spark.createDataFrame(rows, schema)
    if state.codes is None:
        return base
    codes = state.codes.table.select(
        F.lit("code").alias("kind"), F.lit(state.codes.column).alias("feature"), "label", "code"
    )
    return base.unionByName(codes.withColumnRenamed("code", "value"))


def cleaning_state_from_table(saved: DataFrame) -> CleaningState:
    """The fitted state that ``cleaning_state_table`` wrote, ready to be applied to new rows.

    The label codes stay a table; only the fills and fences, a few numbers per column, are read here.
    """
    values: dict[str, dict[str, float]] = {}
    for r in saved.where("kind <> 'code'").collect():
        values.setdefault(r["feature"], {})[r["kind"]] = r["value"]
    fills = {c: v["fill"] for c, v in values.items() if "fill" in v}
    fences = {c: Fences(v["q1"], v["q3"], v["lower"], v["upper"]) for c, v in values.items() if "q1" in v}
    codes = saved.where("kind = 'code'")
    column = codes.select("feature").first()
    table = codes.select("label", F.col("value").alias("code"), F.lit(None).cast("long").alias("rows"))
    return CleaningState(fills, CategoryCodes(column[0], table) if column else None, fences)


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each column's missing values with its mean (truncated for integer columns), in one fit pass."""
    return apply_fill(df, fit_mean_fill(df, columns))


def encode_category(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace labels with frequency-ordered double codes (0 = most frequent); the label column is dropped."""
    codes = fit_category_codes(df, column)
    return encode_with_codes(df, column, codes.table, out or f"{column}_encoded")


def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5, relative_error: float | None = 0.01) -> DataFrame:
    """Per column ``q1, q3, iqr, lower, upper`` as a table (approximate quartiles by default)."""
    return fences_table(df.sparkSession, fit_fences(df, columns, k, relative_error))


def cap_outliers(df: DataFrame, columns: list[str], k: float = 1.5, relative_error: float | None = 0.01) -> DataFrame:
    """Move values outside each column's Tukey fences onto the fence; all rows are kept."""
    return apply_caps(df, fit_fences(df, columns, k, relative_error))


def clean_table(df: DataFrame, impute: list[str], encode: str | None, cap: list[str], k: float = 1.5,
                relative_error: float | None = 0.01) -> tuple[DataFrame, CleaningState]:
    """Fill, encode, then cap (the quartiles see filled values); returns the table and its fitted state."""
    state = fit_cleaning(df, impute, encode, cap, k, relative_error)
    return apply_cleaning(df, state), state
