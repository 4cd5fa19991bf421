"""Distributions as tables: histograms, kernel density curves, box-plot numbers, 2-D grids.

Charts need numbers, not rows: every operator here returns a small aggregated DataFrame whose size
depends on the number of bins or grid points, never on the number of input rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import bin_index, present
from tabwright.operators.quantiles import exact_quantiles


def value_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None, int]]:
    """Min, max and count of each column's non-missing values, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]) for i, c in enumerate(columns)}


def bin_span(lo: float, hi: float) -> tuple[float, float]:
    """The histogram range: min to max, widened to value +- 0.5 for a constant column."""
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``edge_i = lo + i * ((hi - lo) / bins)`` for i < bins and ``edge_bins = hi``, in double arithmetic."""
    width = (hi - lo) / bins
    return [lo + i * width for i in range(bins)] + [hi]


def histogram(df: DataFrame, columns: list[str], bins: int = 40) -> DataFrame:
    """Equal-width counts ``(feature, bin, lo, hi, count)`` per column, empty bins included.

    One aggregate finds the ranges; one grouped count (combined map-side) fills the bins. A column
    with no values gives no rows.
    """
    spark = df.sparkSession
    ranges = value_ranges(df, columns)
    spans = {c: bin_span(lo, hi) for c, (lo, hi, n) in ranges.items() if n}
    if not spans:
        return spark.createDataFrame([], "feature string, bin int, lo double, hi double, count bigint")
    span_df = spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in spans.items()], "feature string, lo double, hi double")
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), present(df, c).cast("double").alias("value")) for c in spans
    ]))).where(F.col("value").isNotNull())
    counts = (
        values.join(F.broadcast(span_df), "feature")
        .groupBy("feature", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    edge_rows = []
    for c, (lo, hi) in spans.items():
        edges = bin_edges(lo, hi, bins)
        edge_rows += [(c, i, edges[i], edges[i + 1]) for i in range(bins)]
    edges_df = spark.createDataFrame(edge_rows, "feature string, bin int, lo double, hi double")
    return (
        edges_df.join(counts, ["feature", "bin"], "left")
        .select("feature", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("feature", "bin")
    )


KERNEL_REACH = 40.0


def density_curve(df: DataFrame, columns: list[str], points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density ``(feature, point, x, density, scaled_count)`` on a grid from min to max.

    The bandwidth is Scott's rule, ``h = stddev_samp * n^(-1/5)``. Values are first counted per
    distinct value (map-side combine), then each distinct value adds its weighted kernel to the grid
    points within ``KERNEL_REACH`` bandwidths (beyond that every term is exactly zero, and the reach
    shrinks as the data grows); the per-point sums are partial aggregates as well. ``scaled_count``
    puts the curve on the scale of a ``bins``-bin histogram. A column with fewer than two distinct values gives no rows.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}"),
                 F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    params = []
    for i, c in enumerate(columns):
        lo, hi, n, sd = row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"], row[f"s{i}"]
        if not n or lo == hi or sd is None or sd == 0:
            continue
        h = sd * n ** (-1.0 / 5.0)
        params.append((c, lo, hi - lo, h, n * h * math.sqrt(2.0 * math.pi), float(n)))
    schema = "feature string, point int, x double, density double, scaled_count double"
    if not params:
        return spark.createDataFrame([], schema)
    pdf = spark.createDataFrame(params, "feature string, lo double, span double, h double, norm double, n double")
    kept = [p[0] for p in params]
    structs = [F.struct(F.lit(c).alias("feature"), present(df, c).cast("double").alias("value")) for c in kept]
    counted = (
        df.select(F.inline(F.array(*structs)))
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .join(F.broadcast(pdf), "feature")
    )

    def grid_x(k):
        return F.col("lo") + k.cast("double") * F.col("span") / F.lit(float(points - 1))

    # exp(-t^2/2) is exactly 0.0 in double precision once t > 38.6, so grid points farther than
    # KERNEL_REACH bandwidths from a value add nothing; each value visits only the points in reach.
    step = F.col("span") / F.lit(float(points - 1))
    reach = F.lit(KERNEL_REACH) * F.col("h")
    # (value - lo) / step lies in [0, points - 1] and reach / step <= 40 * (points - 1): no overflow.
    first = F.greatest(F.lit(0).cast("long"), F.floor((F.col("value") - reach - F.col("lo")) / step) - 1).cast("int")
    last = F.least(F.lit(points - 1).cast("long"), F.ceil((F.col("value") + reach - F.col("lo")) / step) + 1).cast("int")
    kernel_points = F.sequence(first, F.greatest(first, last))
    contributions = (
        counted.select("feature", "lo", "span", "h", "value", "cnt", F.explode(kernel_points).alias("point"))
        .where(F.col("point") <= F.lit(points - 1))
        .select("feature", "point",
                (F.col("cnt") * F.exp(-F.pow((grid_x(F.col("point")) - F.col("value")) / F.col("h"), 2) / F.lit(2.0)))
                .alias("w"))
    )
    sums = contributions.groupBy("feature", "point").agg(F.sum("w").alias("w"))
    # Every grid point gets a row, also one that no value reaches (its density is exactly 0).
    grid = spark.createDataFrame([(p[0], k) for p in params for k in range(points)], "feature string, point int")
    return (
        grid.join(sums, ["feature", "point"], "left")
        .join(F.broadcast(pdf), "feature")
        .withColumn("density", F.coalesce(F.col("w"), F.lit(0.0)) / F.col("norm"))
        .select(
            "feature",
            F.col("point").cast("int").alias("point"),
            grid_x(F.col("point")).alias("x"),
            "density",
            (F.col("density") * F.col("n") * F.col("span") / F.lit(float(bins))).alias("scaled_count"),
        )
        .orderBy("feature", "point")
    )


def box_fences(df: DataFrame, columns: list[str], whis: float = 1.5) -> dict[str, dict | None]:
    """Interpolated quartiles and the fences ``q1 - whis*iqr``, ``q3 + whis*iqr`` per column."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], interpolate=True)
    out = {}
    for c in columns:
        q1, med, q3 = q[c][0.25], q[c][0.5], q[c][0.75]
        if q1 is None:
            out[c] = None
        else:
            iqr = q3 - q1
            out[c] = {"q1": q1, "median": med, "q3": q3, "lower": q1 - whis * iqr, "upper": q3 + whis * iqr}
    return out


def box_stats(df: DataFrame, columns: list[str], whis: float = 1.5) -> DataFrame:
    """Per column: interpolated q1, median, q3, the two whiskers and the outlier count.

    Whiskers are the most extreme values inside the fences. With the fences known, whiskers and
    outliers are one conditional aggregate over all columns.
    """
    spark = df.sparkSession
    fences = box_fences(df, columns, whis)
    aggs = []
    for i, c in enumerate(columns):
        f = fences[c]
        v = present(df, c).cast("double")
        if f is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("bigint").alias(f"o{i}")]
            continue
        lo, hi = F.lit(f["lower"]), F.lit(f["upper"])
        aggs += [F.min(F.when(v >= lo, v)).alias(f"lw{i}"), F.max(F.when(v <= hi, v)).alias(f"uw{i}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"o{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        f = fences[c] or {}
        structs.append(F.struct(
            F.lit(c).alias("feature"), F.lit(f.get("q1")).cast("double").alias("q1"),
            F.lit(f.get("median")).cast("double").alias("median"), F.lit(f.get("q3")).cast("double").alias("q3"),
            F.col(f"lw{i}").alias("lower_whisker"), F.col(f"uw{i}").alias("upper_whisker"),
            F.col(f"o{i}").cast("bigint").alias("outliers"),
        ))
    return one.select(F.inline(F.array(*structs)))


def box_outliers(df: DataFrame, columns: list[str], keep: list[str], whis: float = 1.5) -> DataFrame:
    """The rows beyond each column's box-plot fences: ``(feature, *keep, value)``, one row per row and column."""
    fences = box_fences(df, columns, whis)
    structs = []
    for c in columns:
        f = fences[c]
        if f is None:
            continue
        v = present(df, c).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("feature"), *[F.col(k) for k in keep], v.alias("value"),
            ((v < F.lit(f["lower"])) | (v > F.lit(f["upper"]))).alias("out"),
        ))
    if not structs:
        return df.select(F.lit(None).cast("string").alias("feature"), *keep,
                         F.lit(None).cast("double").alias("value")).limit(0)
    return (
        df.select(F.inline(F.array(*structs)))
        .where(F.coalesce(F.col("out"), F.lit(False)))
        .drop("out")
    )


def grid_2d(df: DataFrame, x: str, y: str, bins: int = 50, value: str | None = None) -> DataFrame:
    """Rows per cell of a ``bins`` x ``bins`` grid over two columns, with the mean of ``value`` if given.

    Only rows with every used column present count; each axis spans its own min to max over them.
    One row per non-empty cell: ``(x_bin, y_bin, x_lo, x_hi, y_lo, y_hi, rows|count[, mean_value])``.
    """
    used = [x, y] + ([value] if value else [])
    rows = df
    for c in used:
        rows = rows.where(present(df, c).isNotNull())
    ranges = value_ranges(rows, [x, y])
    if not ranges[x][2]:
        cols = "x_bin int, y_bin int, x_lo double, x_hi double, y_lo double, y_hi double, "
        cols += "rows bigint, mean_value double" if value else "count bigint"
        return df.sparkSession.createDataFrame([], cols)
    (xlo, xhi), (ylo, yhi) = bin_span(*ranges[x][:2]), bin_span(*ranges[y][:2])
    xb = bin_index(F.col(x).cast("double"), F.lit(xlo), F.lit(xhi), bins)
    yb = bin_index(F.col(y).cast("double"), F.lit(ylo), F.lit(yhi), bins)
    aggs = [F.count(F.lit(1)).alias("rows" if value else "count")]
    if value:
        aggs.append(F.avg(F.col(value).cast("double")).alias("mean_value"))
    cells = rows.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(*aggs)

    def edge(i, lo, hi):
        width = F.lit((hi - lo) / bins)
        return F.when(i >= F.lit(bins), F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * width)

    return cells.select(
        F.col("x_bin").cast("int"), F.col("y_bin").cast("int"),
        edge(F.col("x_bin"), xlo, xhi).alias("x_lo"), edge(F.col("x_bin") + 1, xlo, xhi).alias("x_hi"),
        edge(F.col("y_bin"), ylo, yhi).alias("y_lo"), edge(F.col("y_bin") + 1, ylo, yhi).alias("y_hi"),
        *(["rows", "mean_value"] if value else ["count"]),
    )


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Joint distribution of two columns as row counts per cell of a ``bins`` x ``bins`` grid."""
    return grid_2d(df, x, y, bins)


def geo_value_grid(df: DataFrame, lon: str, lat: str, value: str, bins: int = 50) -> DataFrame:
    """A measure by location: rows and mean of ``value`` per longitude-latitude cell."""
    return grid_2d(df, lon, lat, bins, value=value)
