import math

import duckdb
import pytest

from tabwright.operators import scoring
from tabwright.plans import scoring as jobs

FIELDS = [("longitude", -118.24, -125.0, -113.0), ("latitude", 37.77, 32.5, 42.0), ("housing_median_age", 29, 1, 52),
          ("total_rooms", 2635, 100, 40000), ("total_bedrooms", 537, 10, 6500), ("population", 1425, 100, 36000),
          ("households", 499, 50, 6000), ("median_income", 3.87, 0.5, 15.0001)]


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def expected_scores(sf, cap=False):
    con = duckdb.connect()
    requests = con.sql(f"SELECT * FROM '{sf}/score_requests.parquet'").fetchall()
    names = [d[0] for d in con.sql(f"SELECT * FROM '{sf}/score_requests.parquet' LIMIT 0").description]
    codes = dict(con.sql(f"SELECT label, code FROM '{sf}/proximity_codes.parquet'").fetchall())
    params = {}
    for m, pos, feat, mean, std, coef, icpt, lo, hi in con.sql(
            f"SELECT DISTINCT model_id, position, feature, mean, std, coef, intercept, lower, upper "
            f"FROM '{sf}/saved_models.parquet'").fetchall():
        params.setdefault(m, {})[feat] = (mean, std, coef, icpt, lo, hi)
    out = {}
    for row in requests:
        r = dict(zip(names, row))
        if r["request_id"] in out:
            continue
        failed = []
        values = {}
        for name, default, low, high in FIELDS:
            v = default if r[name] is None else r[name]
            if missing(v) or not (low <= v <= high):
                failed.append(name)
            values[name] = v
        label = r["ocean_proximity"] if r["ocean_proximity"] is not None else "<1H OCEAN"
        if label not in codes:
            failed.append("ocean_proximity")
        if r["model_id"] not in params:
            failed.append("model_id")
        pred = None
        if not failed:
            values["ocean_proximity_encoded"] = float(codes[label])
            p = params[r["model_id"]]
            pred = next(iter(p.values()))[3]
            for feat, (mean, std, coef, _, lo, hi) in p.items():
                x = values[feat]
                if cap and lo is not None and hi is not None:
                    x = min(max(x, lo), hi)
                pred += coef * (x - mean) / std
        out[r["request_id"]] = (r["model_id"], not failed, ",".join(failed), pred)
    return out


@pytest.mark.parametrize("cap", [False, True])
def test_score_requests_match_brute_force(spark, sf, cap):
    expected = expected_scores(sf, cap)
    got = (jobs.score_requests_capped if cap else jobs.score_request_batch)(spark, sf).collect()
    assert len(got) == len(expected)
    for r in got:
        model_id, valid, failed, pred = expected[r["request_id"]]
        assert (r["model_id"], r["is_valid"], r["failed_fields"]) == (model_id, valid, failed)
        if pred is None:
            assert r["prediction"] is None and r["display"] is None
        else:
            assert r["prediction"] == pytest.approx(pred, rel=1e-10, abs=1e-6)
            assert r["display"] == "$" + format(r["prediction"], ",.0f")


def test_display_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1234.5,), (1235.5,), (-1234.4,)], "p double")
    got = [r[0] for r in df.select(scoring.dollars_column("p")).collect()]
    assert got == ["$1,234", "$1,236", "$-1,234"]


def test_failure_counts_cover_every_field(spark, sf):
    expected = expected_scores(sf)
    rows = {r["field"]: r["failures"] for r in jobs.request_failure_counts(spark, sf).collect()}
    assert list(rows) == [f[0] for f in FIELDS] + ["ocean_proximity", "model_id"]
    for field in rows:
        assert rows[field] == sum(field in v[2].split(",") for v in expected.values())


def test_validate_requests_without_defaults(spark, odd):
    rows = jobs.validate_requests(spark, odd).collect()
    raw = duckdb.sql(f"SELECT longitude FROM '{odd}/score_requests.parquet'").fetchall()
    assert len(rows) == len(raw)
    bad = sum(1 for (lon,) in raw if missing(lon) or not (-125.0 <= lon <= -113.0))
    assert sum("longitude" in r["failed_fields"].split(",") for r in rows) == bad
    assert all(r["is_valid"] == (r["failed_fields"] == "") for r in rows)


def test_fill_defaults_keeps_types(spark, odd):
    df = jobs.fill_request_defaults(spark, odd)
    assert dict(df.dtypes)["total_rooms"] == "int"
    assert df.where("longitude IS NULL OR ocean_proximity IS NULL").count() == 0


def test_load_saved_model_latest_and_complete(spark, sf):
    rows = jobs.load_saved_model(spark, sf).collect()
    assert [r["position"] for r in rows] == list(range(9)) and {r["model_id"] for r in rows} == {103}


def test_load_saved_model_rejects_incomplete(spark):
    df = spark.createDataFrame([(1, 0), (1, 2)], "model_id bigint, position int")
    with pytest.raises(ValueError):
        scoring.validate_parameter_table(df, 9)


def test_block_groups_scored_with_latest_model(spark, sf):
    got = jobs.score_block_groups_saved_model(spark, sf)
    assert got.count() == duckdb.sql(f"SELECT count(*) FROM '{sf}/block_groups.parquet'").fetchall()[0][0]
    assert got.where("prediction IS NULL").count() > 0
