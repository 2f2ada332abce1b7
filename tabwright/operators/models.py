"""Logistic regression models: fitting, k-fold tuning and scoring.

A fitted model is a handful of numbers, so scoring applies it as a column expression
(``intercept + w . x`` through the logistic function): it stays in whole-stage code generation
and needs no model object on the executors.

Tuning fits every candidate on every fold in the same passes over one persisted input (see
``regression``) and scores all of them in one aggregate pass.  Candidates whose objective is
identical share one fit: with ``reg_param = 0`` the mixing parameter weights no penalty.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.regression import Fit, Fitted, fit_together


@dataclass
class LinearModel:
    """A fitted logistic regression: intercept and one weight per feature slot.

    With ``fill``, a missing slot counts as that slot's fill value.
    """

    intercept: float
    weights: list[float]
    reg_param: float = 0.0
    elastic_net: float = 0.0
    fill: list[float] | None = None

    @classmethod
    def of(cls, fitted: Fitted, fit: Fit = Fit(), fill: bool = False) -> LinearModel:
        return cls(fitted.intercept, fitted.weights, fit.reg_param, fit.elastic_net, fitted.fill if fill else None)

    def _slot(self, features: str, i: int) -> Column:
        value = F.get(F.col(features), i)
        if self.fill is None:
            return value
        return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(self.fill[i]))

    def margin(self, features: str = "features") -> Column:
        terms = [self._slot(features, i) * F.lit(w) for i, w in enumerate(self.weights) if w != 0.0]
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: str = "features") -> Column:
        return (F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))).cast("double")

    def prediction(self, features: str = "features") -> Column:
        """1.0 when the probability exceeds 0.5 (the margin is positive), else 0.0."""
        return F.when(self.margin(features) > 0, 1.0).otherwise(0.0)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LinearModel:
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode(
            "errorifexists"
        ).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls.from_json(spark.read.text(path).first()[0])


def fit_logistic(
    df: DataFrame, features: str, label: str, reg_param: float = 0.0, elastic_net: float = 0.0
) -> LinearModel:
    """Fit ``P(label = 1) = 1 / (1 + exp(-(b + w . x)))`` with an intercept.

    The penalty is ``reg_param * (elastic_net * |w|_1 + (1 - elastic_net) / 2 * |w|_2^2)``
    on standardised inputs (never on the intercept), added to the mean log-loss.
    """
    fit = Fit(reg_param=reg_param, elastic_net=elastic_net)
    fitted = fit_together(df, features, label, [fit])[0]
    if fitted is None:
        raise ValueError("there are no rows to fit a model on")
    return LinearModel.of(fitted, fit)


def effective_penalty(reg_param: float, elastic_net: float) -> tuple[float, float]:
    """Candidates with equal effective penalties have the same objective and optimum."""
    return (float(reg_param), float(elastic_net) if reg_param > 0 else 0.0)


def fold_accuracies(
    df: DataFrame,
    models: dict[tuple[int, tuple[float, float]], LinearModel],
    features: str,
    label: str,
    fold: str,
    sizes: dict[int, int] | None = None,
) -> dict[tuple[int, tuple[float, float]], float]:
    """Accuracy of each ``(fold, penalty)`` model on its fold's rows, in one pass.  When
    ``sizes`` is given it receives each fold's row count from the same pass."""
    y = F.col(label).cast("double")
    aggs = []
    keys = list(models)
    folds = sorted({f for f, _ in keys})
    for f in folds:
        aggs.append(F.count_if(F.col(fold) == f).alias(f"n{f}"))
    for i, (f, _) in enumerate(keys):
        m = models[keys[i]]
        aggs.append(F.count_if((F.col(fold) == f) & (m.prediction(features) == y)).alias(f"k{i}"))
    row = df.agg(*aggs).first()
    if sizes is not None:
        sizes.update({f: int(row[f"n{f}"]) for f in folds})
    out = {}
    for i, (f, p) in enumerate(keys):
        n = row[f"n{f}"]
        out[(f, p)] = (row[f"k{i}"] / n) if n else float("nan")
    return out


@dataclass
class TuningResult:
    """Mean fold accuracy per candidate, in candidate order."""

    candidates: list[tuple[float, float]]
    mean_accuracy: list[float]
    fold_accuracy: list[list[float]]
    fold_rows: list[int]

    def best_index(self, tolerance: float = 1e-9) -> int:
        """The first candidate (in the given order) within ``tolerance`` of the best."""
        best = max(self.mean_accuracy)
        for i, a in enumerate(self.mean_accuracy):
            if a >= best - tolerance:
                return i
        return 0


def cross_validate(
    df: DataFrame,
    features: str,
    label: str,
    fold: str,
    candidates: Sequence[tuple[float, float]],
    folds: Sequence[int] | None = None,
) -> tuple[TuningResult, dict[tuple[float, float], LinearModel]]:
    """k-fold accuracy of each ``(reg_param, elastic_net)`` candidate, and its model on all rows.

    Fold accuracy is the share of the fold's rows whose prediction, by a model fitted on the other
    folds, equals the label; a candidate's score is the unweighted mean over folds.  Models on all
    rows are given by effective penalty.
    """
    if folds is None:
        folds = sorted(r[0] for r in df.select(fold).distinct().collect())
    penalties = sorted({effective_penalty(r, e) for r, e in candidates})
    jobs = [(f, p) for f in [*folds, None] for p in penalties]
    fits = [Fit(without=f, reg_param=p[0], elastic_net=p[1]) for f, p in jobs]
    done = fit_together(df, features, label, fits, part=fold)
    if None in done:
        raise ValueError("every fold needs rows in the other folds")
    models = {job: LinearModel.of(fitted, fit) for job, fitted, fit in zip(jobs, done, fits)}
    sizes: dict[int, int] = {}
    acc = fold_accuracies(df, {job: m for job, m in models.items() if job[0] is not None}, features, label, fold, sizes)
    per_candidate = [[acc[(f, effective_penalty(r, e))] for f in folds] for r, e in candidates]
    means = [sum(a) / len(a) for a in per_candidate]
    result = TuningResult(list(candidates), means, per_candidate, [sizes[f] for f in folds])
    return result, {p: models[(None, p)] for p in penalties}


def accuracy_of(df: DataFrame, model: LinearModel, features: str, label: str) -> float:
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(model.prediction(features) == F.col(label).cast("double")).alias("k"),
    ).first()
    return row["k"] / row["n"] if row["n"] else float("nan")
