"""Keyed aggregates, imputation, de-duplication and latest-record selection on small tables
built here (all rows made up), including nulls, repeats and extreme values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabwright.functions.recode import EMBARKED_CODES, recode
from tabwright.operators import keyed, prepare
from tabwright.plans.labels import current_labels, merge_labels

PAIRS = [
    ("a", 2), ("a", 4), ("a", 6), ("b", 5), ("c", -3), ("c", -4),
    ("d", 2147483647), ("d", 1), ("e", None), ("A", 7), ("a ", 1), ("a", 4),
]


def kv(spark):
    return spark.createDataFrame(PAIRS, "key string, value int")


def test_sum_and_truncated_means(spark):
    got = {r.key: (r.n, r.mean_trunc, r.mean) for r in keyed.mean_by_key(kv(spark), "key", "value").collect()}
    assert got["a"] == (4, 4, 4.0)
    assert got["b"] == (1, 5, 5.0)
    assert got["c"] == (2, -3, -3.5)
    assert got["d"] == (2, 1073741824, 1073741824.0)
    assert got["e"] == (0, None, None)
    assert got["A"] == (1, 7, 7.0) and got["a "] == (1, 1, 1.0)
    sums = {r.key: r.total for r in keyed.sum_by_key(kv(spark), "key", "value").collect()}
    assert sums["d"] == 2147483648 and sums["e"] is None and sums["a"] == 16
    scaled = {r.key: r.scaled for r in keyed.scaled_sum_by_key(kv(spark), "key", "value").collect()}
    assert scaled["c"] == -3 and scaled["d"] == 1073741824 and scaled["e"] is None
    avg = {r.key: (r.sum_half, r.mean_trunc) for r in keyed.average_per_key(kv(spark), "key", "value").collect()}
    assert avg["a"] == (8, 4) and avg["c"] == (-3, -3)


def test_results_survive_repartitioning(spark):
    base = sorted(keyed.mean_by_key(kv(spark), "key", "value").collect())
    for n in (1, 3, 7):
        assert sorted(keyed.mean_by_key(kv(spark).repartition(n), "key", "value").collect()) == base


PEOPLE = [
    (1, 30.0, "S"), (2, None, "C"), (3, float("nan"), None), (4, 20.0, "s"), (5, 40.0, "C"),
    (5, 40.0, "C"), (6, 10.0, "Q"),
]


def people(spark):
    return spark.createDataFrame(PEOPLE, "PassengerId bigint, Age double, Embarked string")


def test_fitted_fills_ignore_nan_and_take_smallest_mode(spark):
    df = people(spark).withColumn("Embarked", recode("Embarked", EMBARKED_CODES))
    fills = prepare.fit_fill_values(df, {"Age": "mean", "Embarked": "mode"})
    assert fills["Age"] == (30 + 20 + 40 + 40 + 10) / 5
    assert fills["Embarked"] == 1  # C (code 1) is the most frequent port
    filled = {r.PassengerId: (r.Age, r.Embarked) for r in prepare.fill_missing(df, fills).collect()}
    assert filled[2][0] == fills["Age"] and filled[3] == (fills["Age"], 1)
    assert filled[4][1] == 1  # 's' is unknown, so it is missing and takes the mode


def test_mode_ties_go_to_smaller_code(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (3, 0), (4, 0), (5, None)], "PassengerId bigint, Embarked int")
    assert prepare.fit_fill_values(df, {"Embarked": "mode"})["Embarked"] == 0


def test_fixed_fill_replaces_null_and_nan_only(spark):
    out = {r.PassengerId: r.Age for r in prepare.fill_missing(people(spark), {"Age": 30.0}).collect()}
    assert out[2] == 30.0 and out[3] == 30.0 and out[4] == 20.0


def test_drop_missing_rows_counts_nan(spark):
    rows = prepare.drop_missing_rows(people(spark), ["Age", "Embarked"]).collect()
    assert len(rows) == 5


def test_dedupe_and_conflicts(spark):
    rows = [(1, "x", None), (1, "x", None), (1, "y", None), (2, "z", 1.0), (2, "z", 1.0), (3, None, None)]
    df = spark.createDataFrame(rows, "PassengerId bigint, Name string, Age double")
    assert prepare.dedupe_rows(df).count() == 4
    conflicts = prepare.conflicting_keys(df, "PassengerId").collect()
    assert [(r.PassengerId, r.rows, r.versions) for r in conflicts] == [(1, 3, 2)]


def test_latest_label_wins_whatever_the_arrival_order(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [
        (1, 0, t + dt.timedelta(hours=5)),
        (1, 1, t + dt.timedelta(hours=1)),  # older, arrives later
        (2, 0, t), (2, 1, t),  # same time: the larger label wins
        (3, 1, t), (3, 1, t),  # resent
    ]
    df = spark.createDataFrame(rows, "PassengerId bigint, Survived int, recorded_at timestamp")
    got = {r.PassengerId: (r.Survived, r.records) for r in current_labels(df).collect()}
    assert got == {1: (0, 2), 2: (1, 2), 3: (1, 2)}
    shuffled = {r.PassengerId: (r.Survived, r.records) for r in current_labels(df.repartition(3).orderBy(F.rand(7))).collect()}
    assert shuffled == got


def test_upsert_rerun_leaves_table_unchanged(spark):
    import tempfile

    from tabwright.operators.keyed_table import KeyedTable

    table = KeyedTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current", ("PassengerId",), merge_after=3)
    t = dt.datetime(2026, 2, 1)
    first = spark.createDataFrame([(1, 0, t), (2, 1, t)], "PassengerId bigint, Survived int, recorded_at timestamp")
    table.add(first)
    before = sorted(table.read(spark).collect())
    table.add(first)
    assert sorted(table.read(spark).collect()) == before
    update = spark.createDataFrame([(2, 0, t), (3, 1, t)], "PassengerId bigint, Survived int, recorded_at timestamp")
    table.add(update)
    got = {r.PassengerId: r.Survived for r in table.read(spark).collect()}
    assert got == {1: 0, 2: 0, 3: 1}
    # Replaying the last merge changes nothing.
    table.add(update)
    assert {r.PassengerId: r.Survived for r in table.read(spark).collect()} == got


def test_reports_of_different_shapes_are_written_in_one_table(spark):
    import tempfile

    from tabwright.plans.manifest import write_reports

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    # Two made-up reports with different columns.
    a = spark.createDataFrame([("Age", 3, 1.5)], "column_name string, count bigint, mean double")
    b = spark.createDataFrame([(0, 7), (2, 1)], "Embarked int, count bigint")
    write_reports({"describe": a, "ports": b}, out)
    got_a = spark.read.json(f"{out}/report=describe").collect()
    got_b = sorted((r.Embarked, r["count"]) for r in spark.read.json(f"{out}/report=ports").collect())
    assert (got_a[0].column_name, got_a[0]["count"], got_a[0].mean) == ("Age", 3, 1.5)
    assert got_b == [(0, 7), (2, 1)]


def test_current_labels_keep_the_newest_record_over_merges(spark, tmp_path):
    schema = "PassengerId long, Survived int, recorded_at timestamp"
    at = [dt.datetime(2024, 1, day) for day in range(1, 5)]
    first = spark.createDataFrame([(1, 0, at[1]), (1, 1, at[2]), (2, 0, at[1]), (2, 1, at[1])], schema)
    want = {(1, 1, at[2], 2), (2, 1, at[1], 2)}
    older = spark.createDataFrame([(1, 0, at[0]), (2, 0, at[1])], schema)
    for labels in (first, first, older):
        assert {tuple(r) for r in merge_labels(spark, labels, f"{tmp_path}/labels").collect()} == want
    newer = spark.createDataFrame([(2, 0, at[3]), (3, 1, at[0])], schema)
    got = {tuple(r) for r in merge_labels(spark, newer, f"{tmp_path}/labels").collect()}
    assert got == {(1, 1, at[2], 2), (2, 0, at[3], 1), (3, 1, at[0], 1)}
