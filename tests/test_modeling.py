"""Feature stages and logistic models checked against brute force in NumPy.

NumPy recomputes everything from the collected training rows: category order, one-hot
features, standardisation, oriented principal components, explained variance, and an
unpenalised logistic regression by Newton's method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.operators.features import components_of_all, fit_feature_model, fit_feature_models
from tabwright.operators.models import cross_validate, fit_logistic
from tabwright.plans import modeling as M
from tabwright.plans.common import KEY, MODEL_COLUMNS

ORDER = [KEY] + MODEL_COLUMNS


@pytest.fixture(scope="module")
def t_rows(spark, sf001):
    t = M.training_rows(spark, sf001)
    pdf = t.toPandas().sort_values(ORDER).reset_index(drop=True)
    return t, pdf


def _categories(series: pd.Series) -> list[str]:
    counts = series.value_counts()
    return sorted(counts.index, key=lambda v: (-counts[v], v.encode("utf-8")))


def numpy_features(pdf: pd.DataFrame) -> tuple[np.ndarray, dict]:
    cats = {c: _categories(pdf[c]) for c in ("Sex", "Embarked")}
    cols = [pdf["Pclass"].astype(float)]
    cols += [(pdf["Sex"] == v).astype(float) for v in cats["Sex"][:-1]]
    cols += [pdf[c].astype(float) for c in ("Age", "SibSp", "Parch", "Fare")]
    cols += [(pdf["Embarked"] == v).astype(float) for v in cats["Embarked"][:-1]]
    return np.column_stack(cols), cats


def numpy_pca(x: np.ndarray, k: int = 3):
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1)
    scaled = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    cov = np.cov(scaled, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(k):
        i = np.argmax(np.abs(comps[:, j]))
        if comps[i, j] < 0:
            comps[:, j] *= -1
    return scaled, scaled @ comps, vals[order] / np.trace(cov)


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (y - p)
        hess = (a * (p * (1 - p))[:, None]).T @ a
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def _by_row(df, pdf, column):
    """Spark arrays aligned with the pandas rows (rows of T are matched on all columns)."""
    got = df.toPandas().sort_values(ORDER).reset_index(drop=True)
    assert len(got) == len(pdf)
    return np.array(got[column].tolist())


def test_categories_features_scaling_and_components(spark, t_rows):
    t, pdf = t_rows
    fm = M.fit_features(t)
    x, cats = numpy_features(pdf)
    assert fm.categories == cats
    out = fm.transform(t, keep=ORDER)
    np.testing.assert_allclose(_by_row(out, pdf, "features"), x, rtol=0, atol=1e-12)
    scaled, pcs, ratios = numpy_pca(x)
    np.testing.assert_allclose(_by_row(out, pdf, "scaled"), scaled, atol=1e-8)
    np.testing.assert_allclose(_by_row(out, pdf, "pcs"), pcs, atol=1e-7)
    np.testing.assert_allclose(fm.explained_variance(), ratios, atol=1e-9)
    assert 0 < sum(ratios) <= 1


def test_logistic_fit_matches_newton(spark, t_rows):
    t, pdf = t_rows
    fm = M.fit_features(t)
    x, _ = numpy_features(pdf)
    _, pcs, _ = numpy_pca(x)
    want = newton_logistic(pcs, pdf["Survived"].to_numpy(float))
    model = fit_logistic(fm.transform(t, keep=["Survived"]), "pcs", "Survived")
    np.testing.assert_allclose([model.intercept] + model.weights, want, atol=1e-4)


def test_mixing_grid_without_penalty_ties_and_first_wins(spark, t_rows):
    t, _ = t_rows
    fm = M.fit_features(t)
    train = fm.transform(t, keep=["Survived", "fold"]).cache()
    result, _ = cross_validate(train, "pcs", "Survived", "fold", M.MIXING_GRID, M.FOLDS)
    assert len(set(round(a, 12) for a in result.mean_accuracy)) == 1
    assert result.best_index() == 0
    train.unpersist()


def test_fold_accuracy_matches_numpy(spark, t_rows):
    t, pdf = t_rows
    fm = M.fit_features(t)
    x, _ = numpy_features(pdf)
    _, pcs, _ = numpy_pca(x)
    folds = ((pdf[KEY] // 15) % 5).to_numpy()
    y = pdf["Survived"].to_numpy(float)
    accs = []
    for f in range(5):
        w = newton_logistic(pcs[folds != f], y[folds != f])
        margin = w[0] + pcs[folds == f] @ w[1:]
        accs.append(np.mean((margin > 0).astype(float) == y[folds == f]))
    train = fm.transform(t, keep=["Survived", "fold"]).cache()
    result, _ = cross_validate(train, "pcs", "Survived", "fold", [(0.0, 0.0)], M.FOLDS)
    train.unpersist()
    assert result.mean_accuracy[0] == pytest.approx(np.mean(accs), abs=2e-3)


def test_unseen_category_fails_or_gives_zeros(spark):
    rows = [(1, 0, 3, "male", 20.0, 0, 0, 7.0, "S"), (2, 1, 1, "female", 30.0, 1, 0, 70.0, "C"),
            (3, 1, 2, "female", 40.0, 0, 1, 20.0, "S")]
    schema = "PassengerId bigint, Survived int, Pclass int, Sex string, Age double, SibSp int, Parch int, Fare double, Embarked string"
    train = spark.createDataFrame(rows, schema)
    # A made-up hold-out row with a port code never seen in training.
    other = spark.createDataFrame([(9, 0, 3, "male", 25.0, 0, 0, 8.0, "Q")], schema)
    strict = fit_feature_model(train, M.LAYOUT, k=2, unseen="error")
    with pytest.raises(Exception, match=r"Embarked.*Q"):
        strict.transform(other, keep=[KEY]).collect()
    lenient = fit_feature_model(train, M.LAYOUT, k=2, unseen="zeros")
    feats = lenient.transform(other, keep=[KEY]).first().features
    # Pclass, Sex slot "female" (female is the more frequent), Age, SibSp, Parch, Fare,
    # port slot "S"; the unseen Q gets an all-zero indicator.
    assert feats == [3.0, 0.0, 25.0, 0.0, 0.0, 8.0, 0.0]


def test_fitted_state_ignores_holdout_rows(spark, t_rows):
    t, _ = t_rows
    a = M.fit_features(t)
    b = M.fit_features(t.union(t.limit(0)))
    assert a.to_json() == b.to_json()


def test_saved_stages_round_trip(spark, t_rows, tmp_path):
    t, _ = t_rows
    fm = M.fit_features(t)
    from tabwright.operators.features import FeatureModel

    fm.save(spark, str(tmp_path / "stages"))
    assert FeatureModel.load(spark, str(tmp_path / "stages")) == fm


def test_scoring_uses_no_python(spark, t_rows):
    t, _ = t_rows
    fm = M.fit_features(t)
    model = fit_logistic(fm.transform(t, keep=["Survived"]), "pcs", "Survived")
    out = M.scored(t, fm, model, [KEY])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange" not in plan
    assert out.where(F.col("probability").isNull()).count() == 0


def _numpy_stages(x: np.ndarray, k: int):
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1)
    scaled = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order]
    for j in range(k):
        i = np.argmax(np.abs(comps[:, j]))
        if comps[i, j] < 0:
            comps[:, j] *= -1
    return mean, std, comps.T


def test_fit_handles_other_layouts_null_categories_and_fallback(spark):
    rng = np.random.default_rng(7)
    n = 200
    a = rng.normal(10, 3, n)
    b = 0.5 * a + rng.normal(0, 1, n)
    c = rng.choice(["x", "y", "z", None], n, p=[0.5, 0.3, 0.15, 0.05])
    rows = [(float(a[i]), float(b[i]), c[i]) for i in range(n)] + [(None, 1.0, "x")]
    df = spark.createDataFrame(rows, "a double, b double, c string")
    # Numeric inputs only; the row missing ``a`` is left out of the fit.
    fm = fit_feature_model(df, [("num", "a"), ("num", "b")], k=2)
    mean, std, comps = _numpy_stages(np.column_stack([a, b]), 2)
    np.testing.assert_allclose(fm.mean, mean, atol=1e-9)
    np.testing.assert_allclose(fm.std, std, atol=1e-9)
    np.testing.assert_allclose(fm.components, comps, atol=1e-9)
    # A category column with nulls (null rows get zero indicators).
    fm = fit_feature_model(df, [("cat", "c"), ("num", "a")], k=2)
    present = pd.Series([v for v in c if v is not None]).value_counts()
    order = sorted(present.index, key=lambda v: (-present[v], v))
    assert fm.categories["c"] == order
    x = np.column_stack([(c == v).astype(float) for v in order[:-1]] + [a])
    mean, std, comps = _numpy_stages(x, 2)
    np.testing.assert_allclose(fm.mean, mean, atol=1e-9)
    np.testing.assert_allclose(fm.std, std, atol=1e-9)
    np.testing.assert_allclose(fm.components, comps, atol=1e-8)


def test_constant_input_scales_to_zero_and_leaves_the_components(spark):
    rng = np.random.default_rng(5)
    rows = [(0.1, float(x), float(x + y)) for x, y in rng.normal(size=(3000, 2))]
    df = spark.createDataFrame(rows, "flat double, x double, y double")
    with_flat = fit_feature_model(df, [("num", "flat"), ("num", "x"), ("num", "y")], k=2)
    without = fit_feature_model(df, [("num", "x"), ("num", "y")], k=2)
    assert with_flat.std[0] == 0.0
    assert {r[0] for r in with_flat.transform(df).select(F.col("scaled")[0]).distinct().collect()} == {0.0}
    np.testing.assert_allclose(np.array(with_flat.components)[:, 1:], without.components, atol=1e-12)
    np.testing.assert_allclose(with_flat.explained_variance(), without.explained_variance(), atol=1e-12)


def test_many_categories_fit_like_the_plain_matrix(spark):
    rows = [(f"a{i:03}", f"b{j:03}", float(i * j % 7)) for i in range(110) for j in range(110) if (i + j) % 3 or i < j]
    df = spark.createDataFrame(rows, "a string, b string, x double")
    fm = fit_feature_model(df, [("cat", "a"), ("num", "x"), ("cat", "b")], k=1)
    a, b, x = (np.array(v) for v in zip(*rows))
    slots = [a == v for v in fm.categories["a"][:-1]] + [x] + [b == v for v in fm.categories["b"][:-1]]
    matrix = np.column_stack(slots).astype(float)
    np.testing.assert_allclose(fm.mean, matrix.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(fm.std, matrix.std(axis=0, ddof=1), atol=1e-9)
    top = np.linalg.eigvalsh(np.corrcoef(matrix.T))[-1]
    assert fm.eigenvalues[0] == pytest.approx(top, abs=1e-8)


def test_fitted_state_survives_repartitioning(spark, t_rows):
    t, _ = t_rows
    base = M.fit_features(t)
    for n in (1, 5, 13):
        other = M.fit_features(t.repartition(n))
        assert other.categories == base.categories and other.counts == base.counts
        np.testing.assert_allclose(other.mean, base.mean, atol=1e-9)
        np.testing.assert_allclose(other.std, base.std, atol=1e-9)
        np.testing.assert_allclose(other.components, base.components, atol=1e-8)
    train = base.transform(t.repartition(9), keep=["Survived", "fold"]).cache()
    moved, _ = cross_validate(train, "pcs", "Survived", "fold", [(0.0, 0.0)], M.FOLDS)
    train.unpersist()
    train = base.transform(t, keep=["Survived", "fold"]).cache()
    kept, _ = cross_validate(train, "pcs", "Survived", "fold", [(0.0, 0.0)], M.FOLDS)
    train.unpersist()
    assert moved.fold_rows == kept.fold_rows
    assert moved.mean_accuracy[0] == pytest.approx(kept.mean_accuracy[0], abs=1e-3)


def test_row_index_follows_the_category_order(spark, t_rows):
    t, pdf = t_rows
    fm = M.fit_features(t)
    got = fm.transform(t, keep=ORDER).select(*ORDER, fm.index_expr("Sex").alias("i")).toPandas()
    got = got.sort_values(ORDER).reset_index(drop=True)
    want = pdf["Sex"].map({v: float(i) for i, v in enumerate(fm.categories["Sex"])})
    assert (got["i"].to_numpy() == want.to_numpy()).all()


def test_stages_of_all_folds_from_one_set_of_sums(spark):
    """Each fold's stages equal those fitted on its rows alone, also where a category or a second value is only in one fold."""
    rows = [(i % 3, "abcd"[i % 4] if i % 3 else "abz"[i % 7 % 3], float(i * i % 17), 5.0 if i % 3 else float(i), 1e6 + i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "fold int, c string, x double, flat double, large double").cache()
    layout = [("num", "x"), ("cat", "c"), ("num", "flat"), ("num", "large")]
    together = fit_feature_models(df, layout, [0, 1, 2, None], "fold", k=2, unseen="zeros")
    alone = [fit_feature_model(df.where(f"fold <> {f}"), layout, k=2, unseen="zeros") for f in range(3)] + [fit_feature_model(df, layout, k=2, unseen="zeros")]
    for a, b in zip(together, alone):
        assert (a.categories, a.counts) == (b.categories, b.counts)
        np.testing.assert_allclose(a.mean, b.mean, rtol=1e-9)
        np.testing.assert_allclose(a.std, b.std, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(a.components, b.components, atol=1e-8)
    assert together[0].std[together[0].width - 2] == 0.0
    got = np.array([r.pcs for r in components_of_all(df, together, ["fold", "x"]).collect()])
    want = [np.array([r.pcs for r in m.transform(df, keep=["fold", "x"]).collect()]) for m in together]
    np.testing.assert_allclose(got, np.hstack(want), atol=1e-6)
