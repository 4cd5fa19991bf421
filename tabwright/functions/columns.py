"""Column expressions used across the operators.

All of them are plain ``pyspark.sql.functions`` compositions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_float_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of every numeric column (int, bigint, float, double, decimal ...) in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so that "missing" means NULL or NaN."""
    column = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return F.when(~F.isnan(column), column)
    return column


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for floating-point columns."""
    column = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def cap_column(value: Column, lower: float | None, upper: float | None) -> Column:
    """Move values outside [lower, upper] onto the nearer fence; NULL stays NULL.

    ``least``/``greatest`` are avoided on purpose: they would turn NULL into a fence.
    """
    value = value.cast("double")
    if lower is None or upper is None:
        return value
    return (
        F.when(value < F.lit(float(lower)), F.lit(float(lower)))
        .when(value > F.lit(float(upper)), F.lit(float(upper)))
        .otherwise(value)
    )


def safe_z(value: Column, mean: float, std: float | None) -> Column:
    """Standardize ``(x - mean) / std``; a zero or undefined deviation gives 0."""
    if std is None or std == 0.0:
        return F.when(value.isNotNull(), F.lit(0.0))
    return (value.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def keyed_unit(key: Column, seed: int | Column) -> Column:
    """A repeatable number in [0, 1) from a seed and a key.

    It is the first eight hex digits of the MD5 of the text ``'<seed>:<key>'``, read as an
    unsigned 32-bit integer and divided by 2^32. It depends only on the seed and the key, so a
    split made with it does not change when the data is repartitioned or re-read.
    """
    seed_text = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    digest = F.md5(F.concat(seed_text, F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def bin_edge(index: Column, lo: Column, width: Column, hi: Column, bins: int) -> Column:
    """Edge ``i`` of an equal-width histogram: ``lo + i * width`` for i < bins, ``hi`` for i = bins."""
    return F.when(index >= F.lit(bins), hi).otherwise(lo + index.cast("double") * width)


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based equal-width bin of ``x`` over [lo, hi]: edge_i <= x < edge_(i+1), the maximum in the last bin.

    The first guess ``floor((x - lo) / width)`` can be off by one against the edges computed in
    double arithmetic, so it is corrected against those exact edges.
    """
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    low_edge = lo + guess.cast("double") * width
    high_edge = bin_edge(guess + F.lit(1), lo, width, hi, bins)
    return (
        F.when(x < low_edge, guess - F.lit(1))
        .when((guess < F.lit(bins - 1)) & (x >= high_edge), guess + F.lit(1))
        .otherwise(guess)
    )


def dollars(amount: Column) -> Column:
    """``$`` and the amount rounded to whole dollars (halves to even) with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def utc_date(moment: Column) -> Column:
    """A timestamp's calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def utc_month(moment: Column) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_date(moment), "month")
