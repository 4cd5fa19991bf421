import duckdb
import pandas as pd
from pyspark.sql import functions as F

from tabwright.operators.cleaning import apply_cleaning, fit_cleaning
from tabwright.plans import clean, housing
from tests import brute

NINE_ROWS = [(1, 1, "b", 10), (2, 2, "a", 20), (3, 2, "c", 25), (4, 3, "c", 30), (5, None, "c", 45),
             (6, 4, "a", 40), (7, 5, "b", 55), (8, 6, "c", 60), (9, 100, "d", 90)]


def test_nine_rows_by_hand(spark):
    df = spark.createDataFrame(NINE_ROWS, "id int, x int, cat string, y int")
    state = fit_cleaning(df, ["x"], "cat", ["x"], relative_error=None)
    assert state.fills == {"x": 15}  # mean 15.375 truncated, as an int column keeps its type
    assert {r[0]: r[1] for r in state.codes.table.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0, "d": 3.0}
    f = state.fences["x"]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 6.0, -4.0, 12.0)
    out = apply_cleaning(df, state, "cat_encoded").orderBy("id").collect()
    assert [r["x"] for r in out] == [1.0, 2.0, 2.0, 3.0, 12.0, 4.0, 5.0, 6.0, 12.0]
    assert out[0].asDict().keys() == {"id", "x", "y", "cat_encoded"}


def test_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5), (3.0, 5), (float("nan"), 5), (None, 5), (None, 5), (None, 5), (None, 5),
                                (None, 99)], "a double, b int")
    state = fit_cleaning(df, ["a"], None, ["b"], relative_error=None)
    assert state.fills["a"] == 2.0
    rows = apply_cleaning(df, state).collect()
    assert [r["a"] for r in rows[:4]] == [1.0, 3.0, 2.0, 2.0]
    assert {r["b"] for r in rows} == {5.0}  # IQR 0 flattens the outlier onto the fence


def test_clean_table_matches_brute_force(spark, sf):
    raw = duckdb.sql(f"SELECT * FROM '{sf}/block_groups.parquet'").df()
    expected, state = brute.clean(raw)
    got = housing.clean_state(spark, sf)
    assert got.fills["total_bedrooms"] == state["fill"]
    assert {r[0]: r[1] for r in got.codes.table.collect()} == state["codes"]
    for c, (q1, q3, lo, hi) in state["fences"].items():
        f = got.fences[c]
        assert (f.q1, f.q3, f.lower, f.upper) == (q1, q3, lo, hi)
    table = clean.clean_block_groups_exact(spark, sf).toPandas()
    key = ["block_id"] + brute.FEATURES
    a = table.sort_values(key + ["median_house_value"]).reset_index(drop=True)
    b = expected.sort_values(key + ["median_house_value"]).reset_index(drop=True)
    assert len(a) == len(raw)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_approximate_cleaning_caps_at_its_own_fences(spark, sf):
    table = clean.clean_block_groups(spark, sf)
    state = housing.clean_state(spark, sf, 0.01)
    bounds = table.agg(*[agg(c) for c in brute.FEATURES for agg in (F.min, F.max)]).first()
    for i, c in enumerate(brute.FEATURES):
        assert bounds[2 * i] >= state.fences[c].lower - 1e-9
        assert bounds[2 * i + 1] <= state.fences[c].upper + 1e-9
    assert table.count() == duckdb.sql(f"SELECT count(*) FROM '{sf}/block_groups.parquet'").fetchall()[0][0]


def test_dictionary_agreement(spark, sf):
    rows = {r["label"]: r for r in clean.dictionary_agreement(spark, sf).collect()}
    assert rows["<1H OCEAN"]["agree"] is True or rows["<1H OCEAN"]["fitted_code"] == 0.0
    assert all(r["agree"] is False for label, r in rows.items() if r["fixed_code"] is None)


def test_encode_fixed_is_exact_match(spark, odd):
    rows = clean.encode_proximity_fixed(spark, odd).collect()
    codes = {"<1H OCEAN": 0.0, "INLAND": 1.0, "NEAR OCEAN": 2.0, "NEAR BAY": 3.0, "ISLAND": 4.0}
    for r in rows:
        assert r["code"] == codes.get(r["ocean_proximity"])


def test_export_round_trip(spark, odd):
    exported = clean.export_clean_csv(spark, odd)
    original = clean.clean_block_groups_exact(spark, odd)
    assert exported.schema == original.schema or exported.dtypes == original.dtypes
    assert exported.exceptAll(original).count() == 0 and original.exceptAll(exported).count() == 0


def test_cleaning_state_rows(spark, sf):
    rows = clean.cleaning_state(spark, sf).collect()
    kinds = {r["kind"] for r in rows}
    assert kinds == {"fill", "code", "q1", "q3", "lower", "upper"}
    assert sum(r["kind"] == "lower" for r in rows) == 8
    assert all(r["label"] is None for r in rows if r["kind"] != "code")
