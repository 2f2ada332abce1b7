"""Jobs without a SQL statement of their result, checked against brute force in Python.

Lines are parsed with the standard ``csv`` module; approximate statistics are checked
against their rank and error bounds on the sorted values; reports that describe the same
predictions are checked against each other.
"""

from __future__ import annotations

import csv
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.functions.records import DECIMAL_NUMBER, WHOLE_NUMBER
from tabwright.plans import lines, manifest, modeling
from tabwright.plans.common import PASSENGER_COLUMNS, passenger_lines, passengers

NUMERIC = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


@pytest.fixture(scope="module")
def raw_lines(spark, sf001):
    return [(r.line_id, r.file_name, r.value) for r in passenger_lines(spark, sf001).collect()]


def _fields(value: str) -> list[str]:
    return next(csv.reader([value], quotechar='"', doublequote=True))


def brute_reason(value: str) -> str | None:
    if value.strip(" ") == "":
        return "empty"
    if not ("0" <= value[0] <= "9"):
        return "no_digit"
    f = _fields(value)
    if len(f) != 12:
        return "field_count"
    for name in ("PassengerId", "Survived", "Pclass", "SibSp", "Parch"):
        if not re.match(WHOLE_NUMBER, f[PASSENGER_COLUMNS.index(name)].strip(" ")):
            return "bad_number"
    for name in ("Age", "Fare"):
        v = f[PASSENGER_COLUMNS.index(name)]
        if v != "" and not re.match(DECIMAL_NUMBER, v.strip(" ")):
            return "bad_number"
    return None


def test_quarantine_and_file_counts_match_brute_force(spark, sf001, raw_lines):
    want = {line_id: brute_reason(v) for line_id, _, v in raw_lines}
    got = {r.line_id: r.reason for r in lines.quarantine(passenger_lines(spark, sf001)).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}
    per_file = Counter()
    for line_id, name, value in raw_lines:
        per_file[(name, "lines")] += 1
        per_file[(name, "data")] += bool(value) and "0" <= value[0] <= "9"
        per_file[(name, "ok")] += want[line_id] is None
    for r in lines.validate_manifest_files(spark, sf001).collect():
        assert (r.lines, r.data_lines, r.well_formed) == (
            per_file[(r.file_name, "lines")], per_file[(r.file_name, "data")], per_file[(r.file_name, "ok")]
        )
        assert r.rejected == r.lines - r.well_formed


def brute_typed(value: str):
    f = [x if x != "" else None for x in _fields(value)][:12]
    f += [None] * (12 - len(f))
    rec = dict(zip(PASSENGER_COLUMNS, f))
    name = rec.pop("Name")
    if name is not None and "," in name:
        surname, given = (part.strip(" ") for part in name.split(",", 1))
    else:
        surname, given = (name.strip(" ") if name is not None else None), None
    rec["surname"], rec["given_names"] = surname, given
    if any(v is None for v in rec.values()):
        return None
    for c in NUMERIC:
        rec[c] = float(rec[c].strip(" "))
    return rec


def test_lines_to_table_matches_brute_force(spark, sf001, raw_lines):
    want = {}
    for line_id, _, value in raw_lines:
        if value and "0" <= value[0] <= "9":
            rec = brute_typed(value)
            if rec is not None:
                want[line_id] = rec
    got = {r.line_id: r.asDict() for r in lines.typed_records(passenger_lines(spark, sf001)).collect()}
    assert set(got) == set(want)
    for line_id, rec in want.items():
        row = got[line_id]
        assert all(row[k] == v for k, v in rec.items()), (line_id, row, rec)


def _rank_ok(sorted_values: np.ndarray, value: float, q: float, slack: float) -> bool:
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    # Some 1-based rank r of the value must satisfy |r - q n| <= slack n + 1.
    return lo <= hi and (max(lo, min(hi, q * n)) - q * n) ** 2 <= (slack * n + 1) ** 2


@pytest.fixture(scope="module")
def manifest_rows(spark, sf001):
    return passengers(spark, sf001).select("Age", "Fare", "Name", "Ticket", "Cabin").toPandas()


def test_quantiles_respect_their_rank_bound(spark, sf001, manifest_rows):
    for r in manifest.approx_quantiles(spark, sf001).collect():
        values = np.sort(manifest_rows[r.column_name].dropna().to_numpy())
        assert _rank_ok(values, r.value, r.q, 0.01), r
    for r in manifest.describe_with_percentiles(spark, sf001).where(F.col("column_name").isin("Age", "Fare")).collect():
        values = np.sort(manifest_rows[r.column_name].dropna().to_numpy())
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, v, q, 0.01)


def test_median_fill_respects_its_rank_bound(spark, sf001, manifest_rows):
    from tabwright.operators.prepare import fit_fill_values

    ages = np.sort(manifest_rows["Age"].dropna().to_numpy())
    m = fit_fill_values(passengers(spark, sf001), {"Age": "median"})["Age"]
    assert m in set(ages.tolist()) and _rank_ok(ages, m, 0.5, 0.001)
    train = passengers(spark, sf001)
    filled = manifest.impute_median_age(spark, sf001).where(F.col("split") == "train")
    missing = train.where(F.col("Age").isNull()).count()
    already = train.where(F.col("Age") == m).count()
    assert filled.where(F.col("Age").isNull()).count() == 0
    assert filled.where(F.col("Age") == m).count() == already + missing


def test_distinct_estimates_within_five_percent(spark, sf001, manifest_rows):
    exact = {
        "Name": manifest_rows["Name"].dropna().nunique(),
        "Ticket": manifest_rows["Ticket"].dropna().nunique(),
        "Cabin": manifest_rows["Cabin"].dropna().nunique(),
        "surname": manifest_rows["Name"].dropna().map(lambda s: s.split(",", 1)[0].strip(" ")).nunique(),
    }
    for r in manifest.approx_distinct_counts(spark, sf001).collect():
        assert abs(r.distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name], r


def test_preview_holds_the_smallest_ids(spark, sf001):
    ids = sorted(r.PassengerId for r in passengers(spark, sf001).select("PassengerId").collect())
    got = sorted(r.PassengerId for r in manifest.preview_rows(spark, sf001).collect())
    assert got == ids[:5]


def test_scoring_reports_agree(spark, sf001):
    preds = modeling.predict_labels(spark, sf001)
    rows = preds.count()
    correct = preds.where(F.col("prediction") == F.col("Survived").cast("double")).count()
    matrix = modeling.holdout_confusion_matrix(spark, sf001).collect()
    assert sum(r.rows for r in matrix) == rows
    assert sum(r.rows for r in matrix if r.prediction == float(r.Survived)) == correct
    by_class = modeling.accuracy_by_class(spark, sf001).collect()
    assert sum(r.rows for r in by_class) == rows and sum(r.correct for r in by_class) == correct
    probs = [r.probability for r in preds.collect()]
    assert all(0.0 < p < 1.0 for p in probs) and not any(math.isnan(p) for p in probs)
