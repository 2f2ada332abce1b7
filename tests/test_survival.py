"""The complete-scoring survival jobs against plain versions in NumPy."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.operators.models import LinearModel
from tabwright.plans import survival
from tabwright.plans.common import MODEL_INPUTS, holdout_labels, holdout_passengers, passenger_lines, passengers
from tabwright.plans.lines import with_rejection

FIXED = {"Sex": {"male": 1.0, "female": 0.0}, "Embarked": {"S": 0.0, "C": 1.0, "Q": 2.0}}


def numbers(pdf: pd.DataFrame) -> np.ndarray:
    """Inputs as numbers; only Sex and Fare may stay missing."""
    out = pdf[MODEL_INPUTS].copy()
    for c, codes in FIXED.items():
        out[c] = out[c].map(codes)
    return out.fillna({"Age": 30.0, "Embarked": 0.0}).to_numpy(float)


def newton(x: np.ndarray, y: np.ndarray):
    """Fills missing values by the mean, fits without penalty, and returns a scorer of margins."""
    fill = np.nanmean(x, axis=0)
    mean, std = np.where(np.isnan(x), fill, x).mean(axis=0), np.nanstd(x, axis=0) + 1e-300

    def design(m):
        return np.column_stack([np.ones(len(m)), (np.where(np.isnan(m), fill, m) - mean) / std])

    a, w = design(x), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.lstsq((a * (p * (1 - p))[:, None]).T @ a, a.T @ (y - p), rcond=None)[0]
    return lambda m: design(m) @ w


@pytest.fixture(scope="module")
def train(spark, tiny):
    pdf = passengers(spark, tiny).toPandas()
    return pdf, numbers(pdf), pdf["Survived"].to_numpy(float), (pdf["PassengerId"].to_numpy() // 15) % 5


@pytest.fixture(scope="module")
def holdout(spark, tiny):
    pdf = holdout_passengers(spark, tiny).toPandas().drop_duplicates("PassengerId")
    return pdf["PassengerId"].to_numpy(), numbers(pdf)


def test_every_holdout_passenger_is_scored(spark, tiny, train, holdout):
    _, x, y, _ = train
    got = survival.predict_all_passengers(spark, tiny).toPandas().set_index("PassengerId")
    want = 1 / (1 + np.exp(-newton(x, y)(holdout[1])))
    assert got.index.is_unique and set(got.index) == set(holdout[0])
    np.testing.assert_allclose(got.loc[holdout[0], "probability"], want, atol=1e-6)
    assert (got["Survived"] == (got["probability"] > 0.5)).all()


def test_saved_model_scores_a_passenger_alone_with_the_same_fills(spark, tiny, tmp_path):
    model = survival.fit_survival_model(passengers(spark, tiny))
    model.save(spark, f"{tmp_path}/model")
    everyone = holdout_passengers(spark, tiny)
    gap = everyone.where(F.col("Fare").isNull() | ~F.col("Sex").isin("male", "female")).limit(1).union(everyone.limit(1))
    alone = survival.predict(gap, LinearModel.load(spark, f"{tmp_path}/model")).collect()
    among = {r.PassengerId: r.probability for r in survival.predict(everyone, model).collect()}
    assert alone and all(among[r.PassengerId] == pytest.approx(r.probability, abs=1e-12) for r in alone)


def rising(p: np.ndarray, y: np.ndarray):
    """Pools neighbours until the means never fall; linear between the points."""
    points = pd.DataFrame({"p": p, "y": y}).groupby("p")["y"].agg(["mean", "size"]).reset_index()
    pools = []
    for at, mean, n in points.itertuples(index=False):
        pools.append([mean, n, [at]])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m, k, ats = pools.pop()
            o = pools[-1]
            pools[-1] = [(o[0] * o[1] + m * k) / (o[1] + k), o[1] + k, o[2] + ats]
    xs = [at for _, _, ats in pools for at in ats]
    ys = [m for m, _, ats in pools for _ in ats]
    return lambda q: np.interp(q, xs, ys)


def test_calibration(spark, tiny, train, holdout):
    _, x, y, fold = train
    judged = np.empty(len(y))
    for f in range(5):
        judged[fold == f] = 1 / (1 + np.exp(-newton(x[fold != f], y[fold != f])(x[fold == f])))
    raw = 1 / (1 + np.exp(-newton(x, y)(holdout[1])))
    labels = holdout_labels(spark, tiny).toPandas().sort_values(["recorded_at", "Survived"]).drop_duplicates("PassengerId", keep="last")
    both = pd.DataFrame({"PassengerId": holdout[0], "raw": raw, "calibrated": rising(judged, y)(raw)}).merge(labels, on="PassengerId")
    got = {r.version: r for r in survival.calibrate_predictions(spark, tiny).collect()}
    assert set(got) == {"raw", "calibrated"}
    for version, r in got.items():
        assert r.rows == len(both) and r.survival_rate == pytest.approx(both["Survived"].mean())
        assert r.mean_probability == pytest.approx(both[version].mean(), abs=2e-3)
        assert r.brier == pytest.approx(((both[version] - both["Survived"]) ** 2).mean(), abs=2e-3)


def test_input_importance(spark, tiny, train):
    _, x, y, fold = train
    got = {r.omitted: r for r in survival.input_importance(spark, tiny).collect()}
    assert set(got) == {"none", *MODEL_INPUTS}
    for name, r in got.items():
        own = [i for i, c in enumerate(MODEL_INPUTS) if c != name]
        margin = np.empty(len(y))
        for f in range(5):
            margin[fold == f] = newton(x[fold != f][:, own], y[fold != f])(x[fold == f][:, own])
        assert r.log_loss == pytest.approx(np.logaddexp(0, np.where(y == 1, -margin, margin)).mean(), abs=1e-6)
        assert r.accuracy == pytest.approx(((margin > 0) == (y == 1)).mean(), abs=2e-3)


def test_walk_forward(spark, tiny):
    lines = with_rejection(passenger_lines(spark, tiny)).where("reason IS NULL").drop("reason").toPandas()
    import csv

    from tabwright.plans.common import PASSENGER_COLUMNS

    once = lines.sort_values("received_at").drop_duplicates("value")
    pdf = pd.DataFrame(list(csv.reader(once["value"])), columns=PASSENGER_COLUMNS).replace("", None)
    for c in ("Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"):
        pdf[c] = pd.to_numeric(pdf[c])
    day = pd.to_datetime(once["received_at"]).dt.normalize().reset_index(drop=True)
    monday = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    x, y = numbers(pdf), pdf["Survived"].to_numpy(float)
    got = {r.week: r for r in survival.walk_forward_validation(spark, tiny).collect()}
    assert set(got) == set(monday) and all(isinstance(w, datetime.date) and w.weekday() == 0 for w in got)
    for week, r in got.items():
        now, before = (monday == week).to_numpy(), (monday < week).to_numpy()
        assert (r.test_rows, r.train_rows) == (now.sum(), before.sum())
        if before.any():
            assert r.accuracy == pytest.approx(((newton(x[before], y[before])(x[now]) > 0) == (y[now] == 1)).mean(), abs=0.01)
        else:
            assert r.accuracy is None
