"""Helpers comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["drivers", "riders", "ride_requests", "upload_documents", "scoring_profiles"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits=6):
    a = sorted((_norm(r, digits) for r in spark_rows), key=repr)
    b = sorted((_norm(r, digits) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
