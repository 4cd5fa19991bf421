import math

import duckdb
import numpy as np
import pytest

from tabwright.operators import distributions
from tabwright.plans import charts, clean
from tests import brute


@pytest.fixture(scope="module")
def clean_pd(spark, sf):
    return clean.clean_block_groups_exact(spark, sf).toPandas()


def test_histograms_match_brute_force(spark, sf, clean_pd):
    got = charts.numeric_histograms(spark, sf).collect()
    by_feature = {}
    for r in got:
        by_feature.setdefault(r["feature"], []).append((r["bin"], r["lo"], r["hi"], r["count"]))
    for c, rows in by_feature.items():
        assert sorted(rows) == brute.histogram(brute.values(clean_pd[c]), 40)


def test_events_histogram_counts_sum(spark, sf):
    rows = charts.events_value_histogram(spark, sf).collect()
    values = brute.values(duckdb.sql(f"SELECT value FROM '{sf}/events.parquet'").df()["value"])
    assert [(r["bin"], r["lo"], r["hi"], r["count"]) for r in rows] == brute.histogram(values, 40)


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    rows = distributions.histogram(df, ["x"], 4).collect()
    assert rows[0]["lo"] == 1.5 and rows[-1]["hi"] == 2.5 and sum(r["count"] for r in rows) == 2


def test_box_stats_match_numpy(spark, sf, clean_pd):
    got = {r["feature"]: r for r in charts.box_stats(spark, sf).collect()}
    for c in charts.CHART_COLUMNS:
        v = brute.values(clean_pd[c])
        q1, med, q3 = (brute.linear_quantile(v, p) for p in (0.25, 0.5, 0.75))
        assert got[c]["q1"] == pytest.approx(q1, rel=1e-12) and got[c]["q3"] == pytest.approx(q3, rel=1e-12)
        assert got[c]["median"] == pytest.approx(med, rel=1e-12)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[c]["lower_whisker"] == v[v >= lo].min() and got[c]["upper_whisker"] == v[v <= hi].max()
        assert got[c]["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_events_box_stats_known_quartiles(spark, sf):
    row = charts.events_value_box_stats(spark, sf).first()
    assert (row["q1"], row["median"]) == (14.56, 34.59)
    assert row["q3"] == pytest.approx(69.1475, abs=1e-9)


def test_density_matches_direct_sum(spark, sf, clean_pd):
    got = charts.density_curves(spark, sf).toPandas()
    for c in charts.CHART_COLUMNS:
        v = brute.values(clean_pd[c])
        n, lo, hi = len(v), v.min(), v.max()
        h = v.std(ddof=1) * n ** (-0.2)
        part = got[got.feature == c].sort_values("point")
        assert len(part) == 200
        for k in (0, 57, 199):
            x = lo + k * (hi - lo) / 199
            dens = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
            row = part.iloc[k]
            assert row["x"] == pytest.approx(x, rel=1e-12)
            assert row["density"] == pytest.approx(dens, rel=1e-9)
            assert row["scaled_count"] == pytest.approx(dens * n * (hi - lo) / 50, rel=1e-9)


def test_density_single_value_gives_no_rows(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert distributions.density_curve(df, ["x"]).count() == 0


def test_grids_count_every_complete_row(spark, sf, clean_pd):
    grid = charts.income_price_grid(spark, sf).toPandas()
    complete = clean_pd.dropna(subset=["median_income", "median_house_value"])
    assert grid["count"].sum() == len(complete)
    assert grid.x_bin.between(0, 49).all() and grid.y_bin.between(0, 49).all()
    geo = charts.geo_price_grid(spark, sf).toPandas()
    geo_rows = clean_pd.dropna(subset=["longitude", "latitude", "median_house_value"])
    assert geo["rows"].sum() == len(geo_rows)
    total = (geo["rows"] * geo["mean_value"]).sum()
    assert total == pytest.approx(geo_rows["median_house_value"].sum(), rel=1e-9)


def test_coordinate_outliers(spark, sf):
    raw = duckdb.sql(f"SELECT block_id, longitude, latitude FROM '{sf}/block_groups.parquet'").df()
    got = charts.coordinate_box_outliers(spark, sf).toPandas()
    for c in ("longitude", "latitude"):
        v = brute.values(raw[c])
        q1, q3 = brute.linear_quantile(v, 0.25), brute.linear_quantile(v, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected = sorted(raw.loc[(raw[c] < lo) | (raw[c] > hi), "block_id"])
        assert sorted(got.loc[got.feature == c, "block_id"]) == expected


def test_correlation_matrix(spark, sf, clean_pd):
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in charts.correlation_matrix(spark, sf).collect()}
    cols = [c for c in clean_pd.columns if c != "block_id"]
    complete = clean_pd[cols].astype("float64").dropna()
    expected = np.corrcoef(complete.to_numpy().T)
    assert len(got) == 100
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(expected[i, j], rel=1e-9, abs=1e-12)
