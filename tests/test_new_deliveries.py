"""New deliveries cleaned with saved state, against the same steps in plain Python."""

import csv as plain_csv
import math
import re

import duckdb
import pandas as pd
import pytest

from tabwright.plans import clean
from tabwright.session import fresh_dir
from tabwright.sources.csv import HOUSING_CSV_FIELDS
from tests import brute

NUMBER = {"decimal": r"[+-]?(\d+(\.\d*)?|\.\d+)", "whole": r"[+-]?\d+"}


def fields_of(line):
    """The typed fields of a valid data line, None for an invalid one."""
    parts = next(plain_csv.reader([line]), [])
    if len(parts) != len(HOUSING_CSV_FIELDS):
        return None
    out = {}
    for field, text in zip(HOUSING_CSV_FIELDS, parts):
        if field.kind == "text":
            out[field.name] = text or None
        elif text in ("", "NaN"):
            out[field.name] = None
        elif re.fullmatch(NUMBER[field.kind], text):
            out[field.name] = float(text)
        else:
            return None
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_lines_are_cleaned_with_the_state_of_the_records(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    _, state = brute.clean(pd.read_parquet(f"{folder}/block_groups.parquet"))
    expected = {}
    for name, number, line in duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/csv_lines.parquet' WHERE line_no > 1").fetchall():
        row = fields_of(line)
        if row is None:
            continue
        if row["total_bedrooms"] is None:
            row["total_bedrooms"] = state["fill"]
        code = state["codes"].get(row.pop("ocean_proximity"))
        for feature, (_, _, low, high) in state["fences"].items():
            if row[feature] is not None:
                row[feature] = min(max(row[feature], low), high)
        expected.setdefault((name, number), []).append([*row.values(), code])
    rows = clean.clean_new_deliveries(spark, folder).collect()
    assert len(rows) == sum(map(len, expected.values())) > 100
    for r in rows:
        assert [None if v is None else pytest.approx(v) for v in r[2:]] in expected[r["file_name"], r["line_no"]]
        assert not any(isinstance(v, float) and math.isnan(v) for v in r)


def test_a_line_does_not_depend_on_the_others(spark, data_root):
    folder = f"{data_root}/sf0.001"
    state = clean.save_cleaning_state(spark, f"{folder}/block_groups.parquet", fresh_dir(spark, "state"))
    lines = spark.read.parquet(f"{folder}/csv_lines.parquet")
    everything = {tuple(r) for r in spark.read.parquet(clean.run_new_deliveries_job(spark, lines, state, fresh_dir(spark, "all"))).collect()}
    part = spark.read.parquet(clean.run_new_deliveries_job(spark, lines.where("line_no % 7 = 3"), state, fresh_dir(spark, "part"))).collect()
    assert part and {tuple(r) for r in part} == {r for r in everything if r[1] % 7 == 3}
