"""Retraining with new manifests, and training from CSV files."""

from __future__ import annotations

import pytest

from tabwright.plans import modeling, retraining
from tabwright.plans.common import PASSENGER_COLUMNS, holdout_labels, holdout_passengers, passenger_lines, passengers
from tabwright.sources.csv import write_csv


def test_new_records_are_well_formed_distinct_and_unknown(spark):
    """Made-up lines: a repeat, a revision, a known number and a broken record."""
    good = '7,1,2,"Ek, Miss. A ""B""",female,,0,0,T 1,7.25,,S'
    lines = [good, good, good.replace("7,1", "7,0", 1), good.replace("7,1", "8,1", 1), "9,1,2", "# end", good.replace("7,1", "11,1", 1)]
    rows = [(i, "f", i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string").selectExpr("*", "timestamp'2026-02-01' AS received_at")
    known = [spark.createDataFrame([(n,)], "PassengerId long") for n in (8, 11)]
    got = retraining.new_records(df, *known).collect()
    assert sorted((r.PassengerId, r.Survived) for r in got) == [(7, 0), (7, 1)]
    assert got[0].asDict() | {"Survived": 1} == dict(
        zip(PASSENGER_COLUMNS, [7, 1, 2, 'Ek, Miss. A "B"', "female", None, 0, 0, "T 1", 7.25, None, "S"])
    )


def test_promotion():
    assert retraining.promotes(0.8, 0.8) and retraining.promotes(0.8, None)
    assert not retraining.promotes(0.79, 0.8) and not retraining.promotes(None, None)


def test_retraining_reports_both_models(spark, tiny):
    got = {r.model: r for r in retraining.retrain_with_manifests(spark, tiny).collect()}
    latest = modeling.evaluate_with_latest_labels(spark, tiny).first()
    assert (got["current"].holdout_rows, got["current"].accuracy) == (latest["rows"], latest["accuracy"])
    added = retraining.new_records(passenger_lines(spark, tiny), passengers(spark, tiny), holdout_passengers(spark, tiny))
    complete = modeling.complete_training_rows(added).count()
    assert got["candidate"].train_rows - got["current"].train_rows == complete > 0
    better = got["candidate"].accuracy >= got["current"].accuracy
    assert (got["candidate"].promoted, got["current"].promoted) == (better, not better)


@pytest.mark.parametrize("files", [1, 5])
def test_csv_files_give_the_row_of_the_typed_tables(spark, tiny, tmp_path, files):
    tables = passengers(spark, tiny), holdout_passengers(spark, tiny), holdout_labels(spark, tiny).select("PassengerId", "Survived")
    for i, table in enumerate(tables):
        write_csv(table.repartition(files), f"{tmp_path}/{i}")
    got = modeling.train_on_csv(spark, *(f"{tmp_path}/{i}" for i in range(3))).first()
    want = modeling.train_on_tables(*tables).first()
    assert got[:2] == want[:2] and got.accuracy == want.accuracy
    assert got.explained_variance == pytest.approx(want.explained_variance)
    assert got.weights == pytest.approx(want.weights, abs=1e-6) and got.intercept == pytest.approx(want.intercept, abs=1e-6)
