"""Tables that grow by small parts, and the streams of label history and accuracy.

All labels here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tabwright.operators.keyed_table import KeyedTable

LABELS = "PassengerId long, Survived int, recorded_at timestamp"


def parts(path):
    return sorted(f.split("-")[0] for f in os.listdir(path) if "=" in f)


def test_an_update_writes_only_its_own_rows(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("a", "b"), merge_after=4)
    assert table.read(spark) is None
    want = {}
    for n in range(6):
        rows = [(i, str(i % 2), n) for i in range(n, n + 5)]
        table.add(spark.createDataFrame(rows, "a int, b string, n int"))
        want |= {(a, b): v for a, b, v in rows}
        assert {(r.a, r.b): r.n for r in table.read(spark).collect()} == want
        newest = next(f for f in os.listdir(table.path) if f.startswith(f"part={n}-"))
        assert spark.read.parquet(f"{table.path}/{newest}").count() == 5
    assert parts(table.path) == ["base=3", *(f"part={n}" for n in range(6))]
    os.makedirs(f"{table.path}/part=9-abc")  # an attempt that never ended
    assert {(r.a, r.b): r.n for r in table.read(spark).collect()} == want


def arrivals(seed):
    """Labels with corrections, late and resent rows, and equal times."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 30)
    rows = [(rng.randrange(60), rng.randrange(2), start + dt.timedelta(hours=6 * rng.randrange(12))) for _ in range(300)]
    return rows + rng.sample(rows, 40)


def run(spark, root, rows, start):
    """Land ``rows`` in three arrivals, with a restart after each."""
    for i in range(3):
        spark.createDataFrame(rows[i::3], LABELS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start(spark, f"{root}/landing", f"{root}/checkpoint").awaitTermination()
