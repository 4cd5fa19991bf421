import os
import tempfile

import duckdb
import pytest

from tabwright.plans import clean
from tabwright.sources import csv

HEADER = ("longitude,latitude,housing_median_age,total_rooms,total_bedrooms,population,households,"
          "median_income,median_house_value,ocean_proximity")

# Made-up delivery lines for the test, covering each way a line can be bad.
LINES = [
    "﻿" + HEADER,
    '-122.23,37.88,41,880,129,322,126,8.3252,452600,NEAR BAY',
    '-122.22,37.86,21,7099,,2401,1138,NaN,358500,"NEAR BAY"',
    '-122.24,37.85,52,1467,190,496,177,7.2574,352100,',
    '',
    '-122.25,37.85,52,1274,235,558,219,5.6431,341300',
    '-122.25,37.85,52,1274,235,558,219,5.6431,341300,NEAR BAY,extra',
    '-122.25;37.85;52;1627;280;565;259;3.8462;342200;NEAR BAY',
    '-122.25,37.84,N/A,2535,489,1094,514,3.6591,299200,NEAR BAY',
    '-122.25,37.84,52.0,2535,489,1094,514,3.6591,299200,NEAR BAY',
    '34,37,52,2535,489,1094,514,3,299200,"A, B"',
]


def test_parse_lines_and_reasons(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    parsed = csv.parse_delimited_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    reasons = {r["line_no"]: r["reason"] for r in csv.quarantine(parsed).collect()}
    assert reasons == {5: "empty", 6: "field_count", 7: "field_count", 8: "field_count", 9: "bad_number",
                       10: "bad_number"}
    valid = {r["longitude"]: r for r in csv.valid_rows(parsed).collect()}
    assert len(valid) == 4
    assert valid[-122.22]["total_bedrooms"] is None and valid[-122.22]["ocean_proximity"] == "NEAR BAY"
    assert valid[-122.22]["median_income"] != valid[-122.22]["median_income"]  # NaN
    assert valid[-122.24]["ocean_proximity"] is None
    assert valid[34.0]["ocean_proximity"] == "A, B" and valid[34.0]["median_income"] == 3.0


def test_text_files_read_as_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "delivery_1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    lines = csv.read_text_lines(spark, folder).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == LINES
    assert lines[0]["file_name"] == "delivery_1.csv" and lines[-1]["line_no"] == len(LINES)


def test_a_large_file_is_numbered_by_several_tasks(spark, tmp_path):
    bodies = {"large.csv": ["\ufeffhead", *(f"{i},é{'x' * (i % 50)}" for i in range(3000)), "", "last"], "small.csv": ["one"], "none.csv": []}
    for name, lines in bodies.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        parts = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
        rows = csv.read_text_lines(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 5
    for name, lines in bodies.items():
        assert [(r.line_no, r.line) for r in rows if r.file_name == name] == list(enumerate(lines, 1))


def test_quarantine_on_the_lines_table(spark, sf):
    got = clean.csv_quarantine(spark, sf)
    total = duckdb.sql(f"SELECT count(*) FROM '{sf}/csv_lines.parquet' WHERE line_no > 1").fetchall()[0][0]
    valid = clean.clean_housing_csv(spark, sf).count()
    assert got.count() + valid == total
    assert {r["reason"] for r in got.collect()} <= {"empty", "field_count", "bad_number"}


def test_csv_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 0.1 + 0.2, None)], "id int, x double, s string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv.write_csv(df, path)
    with pytest.raises(Exception):
        csv.write_csv(df, path)  # an existing output is not removed unless asked
    csv.write_csv(df, path, replace=True)
    back = csv.read_csv(spark, path, "id int, x double, s string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_job_matches_lines_table(spark, sf):
    lines = duckdb.sql(f"SELECT file_name, line_no, line FROM '{sf}/csv_lines.parquet' ORDER BY 1, 2").fetchall()
    folder = tempfile.mkdtemp(prefix="deliveries-")
    files: dict[str, list[str]] = {}
    for name, _, line in lines:
        files.setdefault(name, []).append(line)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    out = tempfile.mkdtemp(prefix="deliveries-out-")
    path = clean.run_csv_files_job(spark, folder, out)
    from_files = spark.read.parquet(path)
    from_table = spark.read.parquet(clean.run_csv_clean_job(spark, spark.read.parquet(f"{sf}/csv_lines.parquet"),
                                                            tempfile.mkdtemp(prefix="lines-out-")))
    assert from_files.count() == from_table.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == clean.csv_quarantine(spark, sf).count()
