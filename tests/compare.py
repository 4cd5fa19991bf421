"""Comparing a Spark result with a DuckDB result as multisets of rows, floats to nine significant digits."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["block_groups", "csv_lines", "score_requests", "proximity_codes", "saved_models", "lineitem", "orders",
          "customer", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, float(f"{v:.9g}")) if isinstance(v, float) else (1, v) if isinstance(v, int) and not isinstance(v, bool) else (2, repr(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str) -> None:
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(con.sql(sql).fetchall())
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if len(a) != len(b) or not all(map(_close, a, b))]
    assert not mismatches, mismatches[:3]
