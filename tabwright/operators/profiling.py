"""Profiling operators: shape, describe, NULL counts, moments, quartiles, mode, summary, counts, correlation.

Statistics for many columns are computed in one wide aggregate (one scan, partial aggregation on
every partition, one tiny final merge) and then turned into one row per column with ``inline``,
so the number of scans does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import numeric_columns, present
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.ranking import consecutive_rank

SUMMARY_SCHEMA = (
    "feature string, count double, min double, max double, mean double, median double, "
    "mode double, variance double, std_dev double, IQR double"
)


def _rows_from_structs(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def project(df: DataFrame, keep: list[str] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Keep the named columns (in that order) or drop some."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns, in schema order."""
    return df.select(*numeric_columns(df))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a top-k, not a full sort)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    return df.limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, SQL type name and the table's row count."""
    structs = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col("rows"))
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_from_structs(df.agg(F.count(F.lit(1)).alias("rows")), structs)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of each column (NaN is a value here), as rows ``(column, nulls)``."""
    columns = columns or df.columns
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    return _rows_from_structs(
        one, [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(columns)]
    )


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric and text columns (one scan).

    Text columns get their min and max in binary string order and a NULL mean and deviation.
    """
    columns = columns or df.columns
    aggs = []
    structs = []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        value = present(df, c)
        if isinstance(dtype, T.NumericType):
            v = value.cast("double")
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.var_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
            structs.append(F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                F.sqrt(F.col(f"s{i}")).alias("stddev"), F.col(f"lo{i}").alias("min_number"),
                F.col(f"hi{i}").alias("max_number"), F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text"),
            ))
        else:
            v = value.cast("string")
            aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
            structs.append(F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("stddev"), F.lit(None).cast("double").alias("min_number"),
                F.lit(None).cast("double").alias("max_number"), F.col(f"lo{i}").alias("min_text"),
                F.col(f"hi{i}").alias("max_text"),
            ))
    return _rows_from_structs(df.agg(*aggs), structs)


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column over non-missing values: count, min, max, mean, sample variance and deviation."""
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.avg(v).alias(f"a{i}"), F.var_samp(v).alias(f"v{i}")]
        structs.append(F.struct(
            F.lit(c).alias("feature"), F.col(f"n{i}").alias("count"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"), F.col(f"a{i}").alias("mean"), F.col(f"v{i}").alias("variance"),
            F.sqrt(F.col(f"v{i}")).alias("std_dev"),
        ))
    return _rows_from_structs(df.agg(*aggs), structs)


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot columns into ``(feature, value double)`` rows, missing values dropped."""
    structs = [F.struct(F.lit(c).alias("feature"), present(df, c).cast("double").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def column_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-missing value per column, ties to the smallest; ``(feature, mode, rows)``.

    Values are counted with a grouped count (combined map-side, so a value holding a third of all
    rows costs one row per partition), and the winner is picked with a second, partial aggregate.
    """
    spark = df.sparkSession
    counted = long_values(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = counted.groupBy("feature").agg(
        F.min_by(F.struct("value", "cnt"), F.struct(-F.col("cnt"), F.col("value"))).alias("best")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, ord int")
    return (
        names.join(best, "feature", "left")
        .select(
            "feature",
            F.col("best.value").alias("mode"),
            F.coalesce(F.col("best.cnt"), F.lit(0)).cast("bigint").alias("rows"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


def quartiles_exact(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact q1, median, q3 (smallest value with at least p*n values at or below it) and iqr."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q1, med, q3 = q[c][0.25], q[c][0.5], q[c][0.75]
        rows.append((c, q1, med, q3, None if q1 is None else q3 - q1))
    return df.sparkSession.createDataFrame(rows, "feature string, q1 double, median double, q3 double, iqr double")


def quartiles_approx(df: DataFrame, columns: list[str], relative_error: float = 0.01) -> DataFrame:
    """Approximate quartiles within ``relative_error * n`` in rank, all columns in one pass."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
        q = F.col(f"q{i}")
        structs.append(F.struct(
            F.lit(c).alias("feature"), q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"),
            (q[2] - q[0]).alias("iqr"),
        ))
    return _rows_from_structs(df.agg(*aggs), structs)


def summary_table(
    df: DataFrame,
    columns: list[str] | None = None,
    relative_error: float | None = 0.01,
) -> DataFrame:
    """One row per numeric column: count, min, max, mean, median, mode, variance, std_dev, IQR.

    Moments and (with ``relative_error``) the approximate quartiles come from one wide aggregate,
    the mode from one grouped count; with ``relative_error=None`` the median and IQR are exact.
    """
    columns = columns if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    exact = None
    if relative_error is None:
        exact = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    accuracy = None if relative_error is None else max(1, int(round(1.0 / relative_error)))
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.avg(v).alias(f"a{i}"), F.var_samp(v).alias(f"v{i}")]
        if exact is None:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
            q = F.col(f"q{i}")
            median, iqr = q[1], q[2] - q[0]
        else:
            e = exact[c]
            median = F.lit(e[0.5]).cast("double")
            iqr = F.lit(None if e[0.25] is None else e[0.75] - e[0.25]).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("feature"), F.col(f"n{i}").cast("double").alias("count"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"), F.col(f"a{i}").alias("mean"), median.alias("median"),
            F.col(f"v{i}").alias("variance"), F.sqrt(F.col(f"v{i}")).alias("std_dev"), iqr.alias("IQR"),
            F.lit(i).alias("ord"),
        ))
    stats = _rows_from_structs(df.agg(*aggs), structs)
    modes = column_mode(df, columns).select("feature", "mode")
    out = stats.join(F.broadcast(modes), "feature", "left").orderBy("ord")
    return out.select("feature", "count", "min", "max", "mean", "median", "mode", "variance", "std_dev", "IQR")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per stored value, largest first: ``(rank, label, rows)``; NULL is its own label, ranked last on ties.

    The grouped count is distributed; only the distinct values are ranked.
    """
    counts = df.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = consecutive_rank(counts, [F.col("rows").desc(), F.col("label").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "label", "rows")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where all the columns are present.

    The matrix comes from MLlib's ``Correlation.corr`` (one distributed Gramian aggregation of the
    assembled rows); a first aggregate counts the rows and finds constant columns. The diagonal is
    1; an undefined correlation (a constant column, or fewer than two rows) is NULL, not NaN.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    complete = df
    for c in columns:
        complete = complete.where(present(df, c).isNotNull())
    first = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        first += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    stats = complete.agg(*first).first()
    n = stats["n"]
    constant = {i for i in range(len(columns)) if stats[f"lo{i}"] == stats[f"hi{i}"]}
    matrix = None
    if n >= 2 and len(constant) < len(columns):
        assembled = VectorAssembler(inputCols=[c for c in columns], outputCol="__v").transform(
            complete.select(*[F.col(c).cast("double").alias(c) for c in columns]))
        matrix = Correlation.corr(assembled, "__v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                value = 1.0
            elif matrix is None or i in constant or j in constant:
                value = None
            else:
                value = float(matrix[i, j])
            rows.append((a, b, value))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")
