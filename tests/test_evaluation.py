"""Ranking, cut-offs, drift and the comparison of learners against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwright.operators.running import running_totals
from tabwright.plans import evaluation, modeling
from tabwright.plans.common import MODEL_INPUTS, holdout_labels, holdout_passengers, passengers
from tabwright.plans.labels import current_labels


def test_running_totals(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), i, rng.randrange(-5, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at int, n long").repartition(7)
    got = {(r.g, r.at): r.n for r in running_totals(df, ["g"], "at", ["n"]).collect()}
    sums, want = Counter(), {}
    for g, at, n in rows:
        sums[g] += n
        want[g, at] = sums[g]
    assert got == want


@pytest.mark.parametrize("rows", [400, 1, 0])
def test_cutoffs_and_area_equal_a_count_of_pairs(spark, rows):
    rng = random.Random(rows)
    data = [(rng.choice([0.05, 0.1, 0.3, 0.31, 0.5, 0.77, 0.95]), rng.randrange(2)) for _ in range(rows)]
    got = evaluation.cutoff_table(spark.createDataFrame(data, "p double, y int"), "p", "y").collect()
    up, down = [p for p, y in data if y], [p for p, y in data if not y]
    area = sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down)) if up and down else None
    assert [r.cutoff for r in got] == evaluation.CUTOFFS
    for r in got:
        called = [y for p, y in data if p > r.cutoff]
        assert (r.predicted, r.hits) == (len(called), sum(called))
        assert r.precision == (pytest.approx(sum(called) / len(called)) if called else None)
        assert r.recall == (pytest.approx(sum(called) / len(up)) if up else None)
        assert r.auc == (pytest.approx(area) if area is not None else None)


def plain_index(train, holdout, numeric):
    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    known = sorted(v for v in train if not missing(v))
    edges = sorted({next(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)}) if numeric and known else []

    def place(v):
        if missing(v):
            return "missing"
        return next((e for e in edges if v <= e), "above") if numeric else ("=", v)

    t, h = Counter(map(place, train)), Counter(map(place, holdout))
    total = 0.0
    for b in {*t, *h}:
        a, c = max(t[b] / len(train), 1e-4), max(h[b] / len(holdout), 1e-4)
        total += (c - a) * math.log(c / a)
    return total


def test_drift(spark):
    rng = random.Random(2)
    schema = "age double, cabin string"
    ages = [None, float("nan"), 1.0, 2.5, 2.5, 2.5, 7.0, 30.0]
    train = [(rng.choice(ages), rng.choice(["A", "a", "missing", None])) for _ in range(157)]
    holdout = [(rng.choice([*ages, 99.0, -1.0]), rng.choice(["A", "B", "", None])) for _ in range(83)]
    t, h = spark.createDataFrame(train, schema), spark.createDataFrame(holdout, schema)
    for left in (t, t.union(t).union(t)):
        got = {r.input_name: r for r in evaluation.drift_profile(left, h, ["age"], ["cabin"]).collect()}
        for i, name in enumerate(("age", "cabin")):
            want = plain_index([r[i] for r in train], [r[i] for r in holdout], i == 0)
            assert got[name].psi == pytest.approx(want, abs=1e-9) and got[name].drifted == (want > 0.1)
    for pair in ((t.limit(0), h), (t, h.limit(0)), (t.limit(0), h.limit(0))):
        got = evaluation.drift_profile(*pair, ["age"], ["cabin"]).collect()
        assert sorted((r.input_name, r.psi, r.drifted) for r in got) == [("age", None, None), ("cabin", None, None)]


def test_drift_of_the_model_inputs(spark, tiny):
    got = {r.input_name: r.psi for r in evaluation.holdout_drift_profile(spark, tiny).collect()}
    train, holdout = (df.select(*MODEL_INPUTS).collect() for df in (passengers(spark, tiny), holdout_passengers(spark, tiny)))
    assert set(got) == set(MODEL_INPUTS)
    for i, name in enumerate(MODEL_INPUTS):
        assert got[name] == pytest.approx(plain_index([r[i] for r in train], [r[i] for r in holdout], name not in ("Sex", "Embarked")), abs=1e-9)


def test_classifiers(spark, tiny):
    """Trees are at least about as good as the rule that women survive, and the best one is chosen."""
    got = {r.model: r for r in evaluation.compare_classifiers(spark, tiny).collect()}
    assert list(got) == ["logistic", "decision_tree", "random_forest", "gradient_boosting"]
    best = max(r.cv_accuracy for r in got.values())
    assert [r.model for r in got.values() if r.chosen] == [next(r.model for r in got.values() if r.cv_accuracy == best)]
    rule = F.avg(((F.col("Sex") == "female") == (F.col("Survived") == 1)).cast("double"))
    folds = [r[1] for r in modeling.training_rows(spark, tiny).groupBy("fold").agg(rule).collect()]
    pairs = modeling.scoring_rows(spark, tiny).join(current_labels(holdout_labels(spark, tiny)), "PassengerId")
    count, accuracy = pairs.agg(F.count("*"), rule).first()
    for r in got.values():
        assert r.holdout_rows == count
        if r.model != "logistic":
            assert r.cv_accuracy > sum(folds) / len(folds) - 0.05 and r.holdout_accuracy > accuracy - 0.05


def test_rows_that_trees_cannot_tell_apart_are_counted_once(spark):
    """Many rows with ever new numbers become few, and none is lost."""
    df = spark.range(50_000).selectExpr("CAST(id % 2 AS DOUBLE) AS label", "CAST(id % 7 AS DOUBLE) AS few", "CAST(id AS DOUBLE) AS many")
    steps = evaluation.value_steps(df, ["few", "many"])
    few, many = steps.getSplitsArray()
    assert few[1:-1] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0] and len(many) == evaluation.STEPS + 1
    alike = evaluation.counted(df, steps, ["label"]).collect()
    assert sum(r.rows for r in alike) == 50_000 and len(alike) == 2 * 7 * evaluation.STEPS
