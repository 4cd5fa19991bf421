"""Neighbours against all distances, errors by month against SQL, and incomplete models."""

import math
import os

import duckdb
import numpy as np
import pytest

from tabwright.operators.nearby import totals_within
from tabwright.plans import monitoring, scoring
from tests.compare import assert_same, duck


def distances(lon, lat, lons, lats):
    x, y, xs, ys = (np.radians(v) for v in (lon, lat, lons, lats))
    half = np.sin((ys - y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.sin((xs - x) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(half, 1)))


def points_everywhere(draw):
    """Points in one very dense spot, around it, at both sides of the date line, and at the poles."""
    dense = draw.normal([-118.2, 34.05], 0.004, (1500, 2))
    around = draw.normal([-118.2, 34.05], 0.1, (400, 2))
    line = np.column_stack([np.where(draw.random(200) < 0.5, 180 - draw.random(200) / 9, -180 + draw.random(200) / 9), draw.normal(0, 0.05, 200)])
    poles = np.column_stack([draw.uniform(-180, 180, 200), draw.choice([-1, 1], 200) * (90 - draw.random(200) / 9)])
    return np.round(np.concatenate([dense, dense[:300], around, line, poles]), 6)


@pytest.mark.parametrize("radius", [0.4, 5.0, 300.0])
def test_totals_equal_those_of_all_distances(spark, radius):
    draw = np.random.default_rng(6)
    points = points_everywhere(draw)
    values = draw.integers(0, 1000, len(points))
    places = points[draw.choice(len(points), 120)] + np.round(draw.normal(0, 0.01, (120, 2)), 6)
    places[:, 1] = places[:, 1].clip(-90, 90)
    table = spark.createDataFrame([(*p, int(v)) for p, v in zip(points.tolist(), values)] + [(None, 1.0, 5), (1.0, math.nan, 5)], "longitude double, latitude double, v int")
    asked = spark.createDataFrame([*map(tuple, places.tolist()), tuple(places[0].tolist()), (None, None), (60.0, 60.0)], "longitude double, latitude double")
    found = {(r.lon, r.lat): (r.n, r.total) for r in totals_within(asked, table, radius, "v").collect()}
    expected = {}
    for lon, lat in places.tolist():
        near = distances(lon, lat, *points.T) <= radius
        if near.any():
            expected[lon, lat] = (near.sum(), values[near].sum())
    assert found == expected and len(found) > 60


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_local_prices_equal_those_of_all_distances(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    con = duck(folder)
    blocks = np.array(con.sql("SELECT longitude, latitude, median_house_value FROM (SELECT DISTINCT ON (block_id) * FROM block_groups ORDER BY block_id, loaded_at DESC)").fetchall(), float)
    first = "SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id, received_at"
    located = con.sql(f"SELECT request_id, coalesce(longitude, -118.24), coalesce(latitude, 37.77) FROM ({first})").fetchall()
    predictions = {r[0]: r[4] for r in con.sql(scoring.SCORED_REQUESTS_SQL).fetchall() if r[2]}
    places = {r: (x, y) for r, x, y in located if predictions.get(r) is not None}
    rows = {r.request_id: r for r in monitoring.local_price_check(spark, folder).collect()}
    assert rows.keys() == places.keys()
    known = {}
    for request, place in places.items():
        if place not in known:
            near = distances(*place, *blocks[:, :2].T) <= 5
            known[place] = near.sum(), blocks[near, 2].mean() if near.any() else None
        count, mean = known[place]
        row = rows[request]
        assert row.nearby_blocks == count and row.nearby_mean == (mean and pytest.approx(mean))
        assert row.prediction == pytest.approx(predictions[request]) and row.ratio == (mean and pytest.approx(predictions[request] / mean))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_errors_by_month_match_expected_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(monitoring.saved_model_error_by_month(spark, folder), duck(folder), monitoring.SAVED_MODEL_ERROR_BY_MONTH_SQL)


@pytest.fixture
def without_last_position(sf, tmp_path):
    """The tables with one saved model that lacks its last row."""
    for name in ("score_requests", "proximity_codes", "block_groups"):
        os.symlink(f"{sf}/{name}.parquet", tmp_path / f"{name}.parquet")
    kept = f"SELECT * FROM '{sf}/saved_models.parquet' WHERE NOT (model_id = 101 AND position = 8)"
    duckdb.sql(f"COPY ({kept}) TO '{tmp_path}/saved_models.parquet'")
    return str(tmp_path)


def test_models_without_a_row_are_never_used(spark, without_last_position):
    for job in (scoring.score_request_batch, scoring.score_requests_capped, monitoring.local_price_check):
        with pytest.raises(Exception, match="repeated or missing positions"):
            job(spark, without_last_position).collect()
    left = monitoring.saved_model_error_by_month(spark, without_last_position)
    assert {r.model_id for r in left.select("model_id").distinct().collect()} == {102, 103}
