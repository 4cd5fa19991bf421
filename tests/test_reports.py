"""Reports and saved-state checks against values computed with pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import scoring
from tabwright.operators.quantiles import exact_quantiles
from tabwright.plans import reports


@pytest.fixture(scope="module")
def raw(sf):
    return pd.read_parquet(f"{sf}/block_groups.parquet")


def test_latest_record_of_each_block(spark, sf, raw):
    found = reports.latest_block_groups(spark, sf)
    assert found.columns == list(raw.columns)
    expected = raw.groupby("block_id").loaded_at.max()
    got = found.select("block_id", "loaded_at").toPandas().set_index("block_id").loaded_at
    assert len(got) == len(expected) and (got.sort_index().to_numpy() == expected.sort_index().to_numpy().astype(got.dtype)).all()


def test_county_quartiles_are_within_their_rank_error(spark, sf, raw):
    found = reports.county_price_summary(spark, sf).collect()
    assert sum(r.rows for r in found) == len(raw)
    for r in found:
        price = raw.median_house_value[raw.county_code == r.county_code]
        assert r.mean_price == pytest.approx(price.mean(), rel=1e-12) and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert (price == v).any() and (price < v).sum() <= (p + 0.01) * len(price) and (price <= v).sum() >= (p - 0.01) * len(price)


def test_late_deliveries(spark, sf, raw):
    first = raw.groupby("block_id").loaded_at.transform("min")
    months = [raw[c].dt.tz_localize(None).dt.to_period("M").dt.to_timestamp().dt.date for c in ("recorded_at", "loaded_at")]
    expected = (raw.loaded_at > first).groupby(months).agg(["size", "sum"])
    found = {(r.recorded_month, r.loaded_month): r for r in reports.late_delivery_report(spark, sf).collect()}
    assert {k: (r.records, r.corrections) for k, r in found.items()} == {k: (int(a), int(b)) for k, a, b in expected.itertuples()}
    assert all(r.months_late == (b.year - a.year) * 12 + b.month - a.month for (a, b), r in found.items())


def test_exact_quantiles_with_infinities_and_many_levels(spark):
    values = [math.inf, -math.inf, math.nan, None] + [1e-300 * i for i in range(500)] + [1e300 + i * 1e285 for i in range(498)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = exact_quantiles(df, ["v"], [0.0001, 0.25, 0.5, 0.75, 1.0], buckets=8)["v"]
    ordered = sorted(v for v in values if v is not None and v == v)
    assert [found[p] for p in (0.0001, 0.25, 0.5, 0.75, 1.0)] == [ordered[0], ordered[249], ordered[499], ordered[749], ordered[-1]]


@pytest.mark.parametrize("change", ["repeated", "missing"])
def test_saved_model_with_wrong_positions_fails(spark, sf, change):
    saved = spark.read.parquet(f"{sf}/saved_models.parquet")
    wrong = saved.where("position <> 3") if change == "missing" else saved.unionAll(saved.where("position = 3"))
    with pytest.raises(ValueError, match="exactly once"):
        scoring.validate_parameter_table(scoring.latest_model(wrong), 9)
    with pytest.raises(Exception, match="repeated or missing"):
        scoring.model_parameters(wrong).collect()
