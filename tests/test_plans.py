"""Plan shape checks: no Python evaluation nodes, scans that do not multiply with columns, pruning."""

import re

import pytest
from pyspark.sql import functions as F

from tabwright.operators import profiling
from tabwright.operators.quantiles import exact_quantiles
from tabwright.plans import charts, clean, housing, scoring

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture
def plan_text(capsys):
    def text(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return text


@pytest.mark.parametrize("job", [clean.clean_block_groups_exact, charts.numeric_histograms, charts.density_curves,
                                 charts.geo_price_grid, scoring.score_requests_capped,
                                 scoring.score_block_groups_saved_model, clean.csv_quarantine])
def test_no_python_in_plans(spark, sf, job, plan_text):
    text = plan_text(job(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_do_not_grow_with_columns(spark, sf, plan_text):
    raw = housing.read_table(spark, sf, "block_groups")
    few = plan_text(profiling.column_moments(raw, housing.MEASURES[:2]))
    many = plan_text(profiling.column_moments(raw, housing.MEASURES))
    def scans(text):
        return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))

    assert scans(few) == scans(many) == 1


def test_clean_table_reads_only_needed_columns(spark, sf, plan_text):
    text = plan_text(clean.clean_block_groups_exact(spark, sf))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "block_id" in line]
    assert schemas and not any(c in line for line in schemas for c in ("loaded_at", "county_code", "recorded_at"))


@pytest.fixture
def method_sizes(spark, capsys, monkeypatch):
    """Bytes of the largest generated method of each stage that a job collects, its fitting passes included."""
    kind, collect = type(spark.range(1)), type(spark.range(1)).collect

    def explained(df):
        df.explain("codegen")
        return collect(df)

    def sizes(job) -> list[int]:
        monkeypatch.setattr(kind, "collect", explained)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            job()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]

    return sizes


# HotSpot leaves methods of more than 8000 bytes to its interpreter, which is many times slower.
COMPILED_BYTES = 8000


def test_exact_quartiles_run_as_compiled_code(spark, method_sizes):
    frame = spark.range(2000).select(*[(F.col("id") * (i + 1) / 7).alias(f"c{i}") for i in range(9)])
    sizes = method_sizes(lambda: exact_quantiles(frame, frame.columns, [0.25, 0.5, 0.75], buckets=64))
    assert sizes and max(sizes) <= COMPILED_BYTES


@pytest.mark.parametrize("job", [clean.clean_block_groups_exact, clean.cleaning_state])
def test_exact_cleaning_runs_as_compiled_code(spark, sf, method_sizes, job):
    sizes = method_sizes(lambda: job(spark, sf).collect())
    assert sizes and max(sizes) <= COMPILED_BYTES
