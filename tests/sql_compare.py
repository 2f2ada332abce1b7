"""Comparing a Spark result with the same question asked in SQL of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["passengers", "holdout_passengers", "holdout_labels", "passenger_lines", "key_values"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in row) for row in df.collect())


def sql_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = list(rel.columns)
    return names, Counter(tuple(_norm(x, digits) for x in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    names, want = sql_rows(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got = spark_rows(df, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
