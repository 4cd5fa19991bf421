"""The operator functions on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from tabwright.operators import cleaning, distributions, profiling, scoring


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, 1, "b", 10.0), (2, 2, "a", 20.0), (3, 2, "c", 25.0), (4, 3, "c", 30.0), (5, None, "c", 45.0),
            (6, 4, "a", 40.0), (7, 5, "b", 55.0), (8, 6, "c", 60.0), (9, 100, "d", 90.0), (9, 100, "d", 90.0),
            (10, 7, None, None)]
    return spark.createDataFrame(data, "id int, x int, cat string, y double")


def test_impute_mean_keeps_type(rows):
    out = cleaning.impute_mean(rows, ["x"])
    assert dict(out.dtypes)["x"] == "int" and out.where("x IS NULL").count() == 0


def test_encode_category_codes_and_null(rows):
    out = {r["id"]: r["cat_encoded"] for r in cleaning.encode_category(rows, "cat").collect()}
    assert out[3] == 0.0 and out[10] is None and "cat" not in cleaning.encode_category(rows, "cat").columns


def test_cap_outliers_keeps_rows_and_nulls(rows):
    out = cleaning.cap_outliers(rows, ["x"], relative_error=None)
    assert out.count() == rows.count() and out.where("x IS NULL").count() == 1
    assert out.agg(F.max("x")).first()[0] < 100


def test_clean_table_returns_state(rows):
    table, state = cleaning.clean_table(rows, ["x"], "cat", ["x"], relative_error=None)
    assert state.fills["x"] == 23 and table.count() == rows.count()  # mean of 1,2,2,3,4,5,6,100,100,7


def test_grids_on_constant_axis(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (1.0, 6.0, 4.0), (None, 7.0, 1.0)], "x double, y double, v double")
    cells = distributions.geo_value_grid(df, "x", "y", "v", bins=2).collect()
    # the constant axis spans 0.5 to 1.5, so 1.0 sits on the second bin's lower edge
    assert sum(c["rows"] for c in cells) == 2 and {(c["x_bin"], c["x_lo"]) for c in cells} == {(1, 1.0)}
    assert sum(c["count"] for c in distributions.scatter_density(df, "x", "y", 2).collect()) == 2


def test_box_outliers_rows(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 100, 100])],
                               "id int, v double")
    out = distributions.box_outliers(df, ["v"], ["id"]).collect()
    assert sorted(r["id"] for r in out) == [8, 9]


def test_select_numeric_and_project(rows):
    assert profiling.select_numeric(rows).columns == ["id", "x", "y"]
    assert profiling.project(rows, drop=("cat",)).columns == ["id", "x", "y"]


def test_score_linear_zero_std_and_nan(spark):
    params = [{"feature": "a", "mean": 1.0, "std": 2.0, "coef": 4.0, "intercept": 10.0},
              {"feature": "b", "mean": 0.0, "std": 0.0, "coef": 9.0, "intercept": 10.0}]
    df = spark.createDataFrame([(3.0, 5.0), (float("nan"), 1.0)], "a double, b double")
    got = [r["prediction"] for r in scoring.score_linear(df, params).collect()]
    assert got == [14.0, None]


def test_describe_handles_odd_table(spark, odd):
    raw = spark.read.parquet(f"{odd}/block_groups.parquet")
    rows = {r["column"]: r for r in profiling.describe_columns(raw, ["median_income", "ocean_proximity"]).collect()}
    assert rows["median_income"]["count"] <= raw.count() and rows["ocean_proximity"]["mean"] is None


def test_density_with_unreachable_grid_points(spark):
    import math

    import numpy as np

    values = [float(v) for v in np.random.default_rng(3).normal(size=2000)] + [1.0e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = distributions.density_curve(df, ["x"], points=200).orderBy("point").collect()
    v = np.array(values)
    n, lo, hi = len(v), v.min(), v.max()
    h = v.std(ddof=1) * n ** -0.2
    assert len(got) == 200
    for r in got:
        x = lo + r["point"] * (hi - lo) / 199
        expected = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(expected, rel=1e-9, abs=1e-300)
    assert any(r["density"] == 0.0 for r in got)


def test_encode_with_fixed_mapping(spark):
    df = spark.createDataFrame([("INLAND",), ("inland",), (None,)], "p string")
    got = [r["code"] for r in cleaning.encode_with_mapping(df, "p", {"<1H OCEAN": 0, "INLAND": 1}, "code").collect()]
    assert got == [1.0, None, None]
