import math

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import profiling
from tabwright.operators.quantiles import exact_quantiles
from tabwright.plans import profile
from tests import brute

MEASURES = brute.FEATURES + ["median_house_value"]


@pytest.fixture(scope="module")
def raw_pd(sf):
    return pd.read_parquet(f"{sf}/block_groups.parquet")


def test_column_moments_match_pandas(spark, sf, raw_pd):
    got = {r["feature"]: r for r in profile.column_moments(spark, sf).collect()}
    for c in MEASURES:
        v = brute.values(raw_pd[c])
        assert got[c]["count"] == len(v)
        assert got[c]["min"] == v.min() and got[c]["max"] == v.max()
        assert got[c]["mean"] == pytest.approx(v.mean(), rel=1e-12)
        assert got[c]["variance"] == pytest.approx(v.var(ddof=1), rel=1e-9)


def test_exact_quartiles_match_brute_force(spark, sf, raw_pd):
    got = {r["feature"]: r for r in profile.quartiles_exact(spark, sf).collect()}
    for c in MEASURES:
        v = brute.values(raw_pd[c])
        assert got[c]["q1"] == brute.lower_quantile(v, 0.25)
        assert got[c]["median"] == brute.lower_quantile(v, 0.5)
        assert got[c]["q3"] == brute.lower_quantile(v, 0.75)


def test_exact_quantiles_with_many_refinement_levels(spark):
    # Two buckets per level force several refinement levels; the result must still be exact.
    rows = [(None if x is None else float(x),) for x in list(range(50)) + [7.0] * 30 + [float("nan"), None]]
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9], buckets=2)
    v = brute.values(pd.Series([np.nan if r[0] is None else r[0] for r in rows], dtype="float64"))
    for p in (0.1, 0.25, 0.5, 0.9):
        assert got["x"][p] == brute.lower_quantile(v, p)


def test_exact_quantiles_of_columns_of_different_kinds(spark):
    zeros = [-0.0, 0.0] * 20 + [-1e-9, 1e-9, 3.0, -3.0]
    rows = [(None, 5, z, i if i % 3 else None) for i, z in enumerate(zeros)] * 2
    df = spark.createDataFrame(rows, "empty double, constant int, zeros double, gaps long")
    got = exact_quantiles(df, df.columns, [0.25, 0.5, 0.98], buckets=4)
    assert got["empty"] == {"n": 0, 0.25: None, 0.5: None, 0.98: None}
    for c in ("constant", "zeros", "gaps"):
        v = brute.values(df.select(c).toPandas()[c])
        assert got[c] == {"n": len(v)} | {p: brute.lower_quantile(v, p) for p in (0.25, 0.5, 0.98)}


def test_approx_quartiles_within_rank_bound(spark, sf, raw_pd):
    got = {r["feature"]: r for r in profile.quartiles_approx(spark, sf).collect()}
    for c in MEASURES:
        v = brute.values(raw_pd[c])
        n = len(v)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            value = got[c][name]
            lo_rank = np.searchsorted(v, value, side="left") + 1
            hi_rank = np.searchsorted(v, value, side="right")
            target = math.ceil(p * n)
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,), (None,), (None,), (None,)], "x int")
    row = profiling.column_mode(df, ["x"]).first()
    assert row["mode"] == 1.0 and row["rows"] == 2


def test_mode_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profiling.column_mode(df, ["x"]).first()
    assert row["mode"] is None and row["rows"] == 0


def test_column_mode_matches_brute_force(spark, sf, raw_pd):
    got = {r["feature"]: r for r in profile.column_mode(spark, sf).collect()}
    for c in MEASURES:
        value, count = brute.mode(brute.values(raw_pd[c]))
        assert (got[c]["mode"], got[c]["rows"]) == (value, count)


def test_summary_of_empty_and_single_value(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "a double, b double")
    rows = {r["feature"]: r for r in profiling.summary_table(df, ["a", "b"], relative_error=None).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["median"] is None
    assert rows["b"]["count"] == 1 and rows["b"]["variance"] is None and rows["b"]["median"] == 1.0


def test_table_shape(spark, sf):
    rows = profile.table_shape(spark, sf).collect()
    assert [r["position"] for r in rows] == list(range(1, 15))
    assert rows[0]["column"] == "block_id" and rows[0]["type"] == "bigint"
    assert rows[-1]["type"] == "timestamp"
    assert len({r["rows"] for r in rows}) == 1


def test_null_counts_before_after(spark, sf, raw_pd):
    rows = {(r["column"], r["stage"]): r["nulls"] for r in profile.null_counts_before_after(spark, sf).collect()}
    assert rows[("total_bedrooms", "raw")] == raw_pd["total_bedrooms"].isna().sum()
    assert rows[("total_bedrooms", "filled")] == 0
    # NaN is a value here, not a NULL
    import duckdb

    nulls = duckdb.sql(
        f"SELECT count(*) FILTER (WHERE median_income IS NULL) FROM '{sf}/block_groups.parquet'").fetchall()[0][0]
    assert rows[("median_income", "raw")] == rows[("median_income", "filled")] == nulls


def test_value_counts_rank_and_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,)], "c string")
    rows = profiling.value_counts(df, "c").collect()
    assert [(r["rank"], r["label"], r["rows"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, None, 2)]


def test_describe_text_and_numbers(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "a"), (3.0, None)], "x double, t string")
    rows = {r["column"]: r for r in profiling.describe_columns(df).collect()}
    assert rows["x"]["count"] == 2 and rows["x"]["mean"] == 2.0
    assert rows["t"]["min_text"] == "a" and rows["t"]["max_text"] == "b" and rows["t"]["mean"] is None


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "a double, b double, c double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("b", "b")] == 1.0 and got[("a", "b")] is None
    assert got[("a", "c")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1], rel=1e-12)
    assert got[("a", "c")] == got[("c", "a")]


def test_lineitem_summary_exact_median(spark, sf):
    li = pd.read_parquet(f"{sf}/lineitem.parquet")
    got = {r["feature"]: r for r in profile.lineitem_measure_summary(spark, sf).collect()}
    for c in profile.LINEITEM_MEASURES:
        v = brute.values(li[c])
        assert got[c]["median"] == brute.lower_quantile(v, 0.5)
        assert got[c]["IQR"] == pytest.approx(brute.lower_quantile(v, 0.75) - brute.lower_quantile(v, 0.25))
        assert got[c]["mode"] == brute.mode(v)[0]
