"""Logistic regressions fitted together, against Spark's own estimator and special cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabwright.operators.regression import Fit, _shared_columns, _State, fit_together


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: one slot is constant, one is large, and the label follows two of them."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 4)) * [1, 500, 0, 0.1] + [0, 9000, 7, 0]
    y = rng.random(1500) < 1 / (1 + np.exp(-(x[:, 0] - (x[:, 1] - 9000) / 400 + 0.3)))
    data = [(row.tolist(), int(v), int(i % 3)) for i, (row, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "x array<double>, y int, part int").repartition(5).cache()


@pytest.mark.parametrize("reg,mix", [(0.0, 0.0), (0.01, 0.0), (0.05, 0.5), (0.02, 1.0), (2.0, 1.0)])
def test_equals_the_estimator_of_spark(rows, reg, mix):
    fits = [Fit(reg_param=reg, elastic_net=mix), Fit(without=1, reg_param=reg, elastic_net=mix)]
    for got, part in zip(fit_together(rows, "x", "y", fits, "part"), (rows, rows.where("part <> 1"))):
        data = part.select(array_to_vector("x").alias("x"), "y")
        estimator = LogisticRegression(featuresCol="x", labelCol="y", regParam=reg, elasticNetParam=mix, tol=1e-12, maxIter=500)
        want = estimator.fit(data)
        np.testing.assert_allclose(got.weights, want.coefficients.toArray(), rtol=1e-3, atol=1e-5)
        assert got.intercept == pytest.approx(want.intercept, rel=1e-3, abs=1e-3)
        assert got.weights[2] == 0 and got.rows == part.count()


def test_models_with_rows_slots_and_fills_of_their_own(spark, rows):
    gaps = rows.withColumn("x", F.when(F.hash("y", "x") % 5 == 0, F.array(F.lit(None).cast("double"), F.get("x", 1), F.get("x", 2), F.lit(float("nan")))).otherwise(F.col("x")))
    gaps = gaps.cache()
    early, narrow = fit_together(gaps, "x", "y", [Fit(before=2), Fit(slots=(0, 3))], "part")
    own = gaps.where("part < 2")
    means = [own.agg(F.avg(F.nanvl(F.get("x", i), F.lit(None).cast("double")))).first()[0] for i in range(4)]
    np.testing.assert_allclose(early.fill, means, rtol=1e-12)
    filled = own.withColumn("x", F.array(*[F.coalesce(F.nanvl(F.get("x", i), F.lit(None).cast("double")), F.lit(m)) for i, m in enumerate(means)]))
    same = fit_together(filled, "x", "y", [Fit()])[0]
    np.testing.assert_allclose([early.intercept, *early.weights], [same.intercept, *same.weights], rtol=1e-6, atol=1e-9)
    assert narrow.weights[1] == narrow.weights[2] == 0 and narrow.weights[0] > 0.5


def test_one_label_no_rows_and_separable_rows(spark):
    data = [([float(i)], int(i > 4), int(i > 4)) for i in range(10)]
    df = spark.createDataFrame(data, "x array<double>, y int, part int")
    every, first, none = fit_together(df, "x", "y", [Fit(), Fit(before=1), Fit(before=0)], "part")
    assert every.weights[0] > 5 and 4 < -every.intercept / every.weights[0] < 5
    assert first.intercept == -math.inf and first.weights == [0.0] and none is None
    assert fit_together(df.limit(0), "x", "y", [Fit()]) == [None]


def test_models_are_judged_on_the_part_they_did_not_learn_from(spark, rows):
    gaps = rows.withColumn("x", F.transform("x", lambda v, i: F.when((i == 1) & (F.get("x", 0) > 1), F.lit(None)).otherwise(v)))
    for model, part in zip(fit_together(gaps, "x", "y", [Fit(without=0), Fit(without=2, slots=(0, 1))], "part"), (0, 2)):
        own = gaps.where(F.col("part") == part).toPandas()
        x = np.array([[f if v is None or np.isnan(v) else v for v, f in zip(row, model.fill)] for row in own["x"]])
        margin = model.intercept + x @ np.array(model.weights)
        y = own["y"].to_numpy()
        assert (model.unseen, model.right) == (len(own), int(((margin > 0) == (y == 1)).sum()))
        assert model.loss == pytest.approx(float((np.logaddexp(0, margin) - y * margin).sum()), rel=1e-9)


def test_many_models_with_gaps_take_the_products_of_columns_once():
    """Forty models with rows, slots and fills of their own use the same 15 columns."""
    rng = np.random.default_rng(5)
    x = np.where(rng.random((20_000, 7)) < 0.1, np.nan, rng.normal(size=(20_000, 7)))
    y, part = (rng.random(20_000) < 0.4).astype(float), (np.arange(20_000) % 5).astype(float)
    slots = [tuple(j for j in range(7) if j != out) for out in range(-1, 7)]
    models = [_State(Fit(without=f), s, 1, tuple(rng.normal(size=7)), np.ones(len(s)), rng.normal(size=1 + len(s))) for s in slots for f in range(5)]
    columns, used, maps = _shared_columns(models, x, np.zeros(7), np.ones(7))
    assert columns.shape == (20_000, 15)
    for m, own, to in zip(models, used, maps):
        filled = np.where(np.isnan(x), np.array(m.fill), x)[:, list(m.slots)]
        np.testing.assert_allclose(columns[:, own] @ to, np.column_stack([np.ones(20_000), filled]), atol=1e-12)
