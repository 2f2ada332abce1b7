"""Feature stages fitted on training rows and applied as JVM-side column expressions.

The chain is: category indexes (most frequent first, ties by binary value order), one-hot
indicators without the last category, assembly into one ``array<double>``, standardising
each slot by its training mean and sample deviation, and projection on the top principal
components of the standardised slots.

Fitting takes two jobs over the training rows.  The first finds each numeric input's mean,
minimum and maximum.  The second sums the numeric inputs and their products, taken from
their means, per combination of categorical values, and then adds these sums up per pair of
categories.  Indicator slots are constant within a pair, so every count, mean and covariance
follows from those sums.  They are never more numbers than the covariance matrix itself, which
is all that reaches the driver, where the symmetric eigenproblem is solved.  A numeric input
with one value has a deviation of exactly 0.  Applying the stages is a projection with no
shuffle and no Python.

Components are oriented so that each one's entry of largest absolute value is positive,
which makes the projection repeatable across runs and engines.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FeatureModel:
    """Fitted feature stages; ``layout`` lists ``("num", column)`` and ``("cat", column)``
    inputs in slot order."""

    layout: list[tuple[str, str]]
    categories: dict[str, list[str]]
    counts: dict[str, list[int]]
    mean: list[float] = field(default_factory=list)
    std: list[float] = field(default_factory=list)
    components: list[list[float]] = field(default_factory=list)
    eigenvalues: list[float] = field(default_factory=list)
    total_variance: float = 0.0
    unseen: str = "error"

    # --- expressions -------------------------------------------------------------------

    def indicator_expr(self, column: str) -> Column:
        """The one-hot array of a categorical column: one slot per category but the last."""
        cats = self.categories[column]
        c = F.col(column).cast("string")
        return F.array(*[F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in cats[:-1]]).cast("array<double>")

    def index_expr(self, column: str) -> Column:
        """The category index of a categorical column as a double (null when unseen)."""
        c = F.col(column).cast("string")
        expr = None
        for i, v in enumerate(self.categories[column]):
            cond = c == F.lit(v)
            expr = F.when(cond, float(i)) if expr is None else expr.when(cond, float(i))
        return expr.cast("double")

    def _checked(self, value: Column) -> Column:
        """Fail the job on a category absent from the training rows (``unseen='error'``).

        The check wraps one slot rather than the whole array, so the array stays a plain
        constructor and later ``scaled[i]`` / ``pcs[k]`` lookups fold into the slots.
        """
        if self.unseen != "error":
            return value
        out = None
        for column, cats in self.categories.items():
            c = F.col(column).cast("string")
            bad = c.isNotNull() & ~c.isin(cats)
            message = F.concat(F.lit(f"category unseen in training rows, column {column}: '"), c, F.lit("'"))
            failure = F.raise_error(message).cast("double")
            out = F.when(bad, failure) if out is None else out.when(bad, failure)
        return value if out is None else out.otherwise(value)

    def slot_exprs(self) -> list[Column]:
        slots: list[Column] = []
        for kind, column in self.layout:
            if kind == "num":
                slots.append(F.col(column).cast("double"))
            else:
                cats = self.categories[column]
                c = F.col(column).cast("string")
                slots += [F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in cats[:-1]]
        if slots:
            slots[0] = self._checked(slots[0])
        return slots

    def features_expr(self) -> Column:
        return F.array(*self.slot_exprs()).cast("array<double>")

    @property
    def width(self) -> int:
        return sum(1 if k == "num" else len(self.categories[c]) - 1 for k, c in self.layout)

    def scaled_expr(self, features: str = "features") -> Column:
        f = F.col(features)
        return F.array(
            *[
                ((F.get(f, i) - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0)
                for i, (m, s) in enumerate(zip(self.mean, self.std))
            ]
        ).cast("array<double>")

    def pcs_expr(self, scaled: str = "scaled") -> Column:
        x = F.col(scaled)
        out = []
        for comp in self.components:
            terms = [F.get(x, j) * F.lit(w) for j, w in enumerate(comp) if w != 0.0]
            out.append(sum(terms[1:], terms[0]) if terms else F.lit(0.0))
        return F.array(*out).cast("array<double>")

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus ``features``, ``scaled`` and ``pcs``."""
        return (
            df.select(*keep, self.features_expr().alias("features"))
            .withColumn("scaled", self.scaled_expr("features"))
            .withColumn("pcs", self.pcs_expr("scaled"))
        )

    # --- reports -----------------------------------------------------------------------

    def explained_variance(self) -> list[float]:
        if self.total_variance <= 0:
            return [0.0 for _ in self.eigenvalues]
        return [v / self.total_variance for v in self.eigenvalues]

    # --- persistence -------------------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureModel:
        d = json.loads(text)
        d["layout"] = [tuple(x) for x in d["layout"]]
        return cls(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state as one JSON line through Spark (any Hadoop file system)."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode(
            "errorifexists"
        ).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        return cls.from_json(spark.read.text(path).first()[0])


def components_of_all(df: DataFrame, models: Sequence[FeatureModel], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and ``pcs``: the components of each model in turn, in one array.

    The models have one layout, and categories they don't know get zero indicators.  What a category
    adds to every component is looked up once per row and column, however many categories there are.
    """
    numbers: dict[str, list[float]] = {}
    known: dict[str, dict[str, list[float]]] = {}
    start: list[float] = []
    for m in models:
        weights = np.array(m.components) * np.divide(1.0, m.std, out=np.zeros(len(m.std)), where=np.array(m.std) > 0)
        first, slot = len(start), 0
        start += (-weights @ np.array(m.mean)).tolist()
        for kind, c in m.layout:
            if kind == "num":
                numbers.setdefault(c, []).extend(weights[:, slot].tolist())
                slot += 1
                continue
            for v in m.categories[c][:-1]:
                added = known.setdefault(c, {}).setdefault(v, [0.0] * sum(len(o.components) for o in models))
                added[first : len(start)] = weights[:, slot].tolist()
                slot += 1
    looked_up = [
        F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(c).cast("string")).alias(f"_{c}")
        for c, values in known.items()
    ]
    rows = df.select(*keep, *[F.col(c).cast("double").alias(f"_{c}") for c in numbers], *looked_up)
    pcs = []
    for i, constant in enumerate(start):
        terms = [F.col(f"_{c}") * F.lit(w[i]) for c, w in numbers.items()]
        terms += [F.coalesce(F.get(f"_{c}", F.lit(i)), F.lit(0.0)) for c in known]
        pcs.append(sum(terms, F.lit(constant)))
    return rows.select(*keep, F.array(*pcs).alias("pcs"))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, count)`` of every non-null value of ``columns``, one pass."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _binary_key(value: str) -> bytes:
    return value.encode("utf-8")


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest absolute value is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, k])))
        if out[j, k] < 0:
            out[:, k] = -out[:, k]
    return out


def _ordered_categories(totals: dict[str, dict[str, int]]) -> tuple[dict[str, list[str]], dict[str, list[int]]]:
    """Categories of each column, most frequent first, equal counts in binary value order."""
    cats: dict[str, list[str]] = {}
    counts: dict[str, list[int]] = {}
    for c, per_value in totals.items():
        if not per_value:
            raise ValueError(f"column {c} has no values in the training rows")
        cats[c] = sorted(per_value, key=lambda v: (-per_value[v], _binary_key(v)))
        counts[c] = [per_value[v] for v in cats[c]]
    return cats, counts


def _sums_by_category_pair(rows: DataFrame, cats: int, centres: Sequence[float]) -> DataFrame:
    """Per ``_part``, counts and centred sums of ``_x<k>`` over all rows (``a = b = -1``), per
    category (``a = b``) and per pair of categories of two columns (``a < b``).

    Rows are first summed per combination of categories, before the shuffle, so that a frequent
    category costs one row per task.
    """
    nums = range(len(centres))
    centred = rows.select(
        "_part", *[f"_c{i}" for i in range(cats)], *[(F.col(f"_x{k}") - F.lit(m)).alias(f"_x{k}") for k, m in enumerate(centres)]
    )
    sums = [F.sum(f"_x{k}").alias(f"s{k}") for k in nums]
    sums += [F.sum(F.col(f"_x{k}") * F.col(f"_x{m}")).alias(f"p{k}_{m}") for k in nums for m in nums if k <= m]
    groups = centred.groupBy("_part", *[f"_c{i}" for i in range(cats)]).agg(F.count(F.lit(1)).alias("n"), *sums)

    def pair(a: int, b: int):
        value = [F.col(f"_c{i}") if i >= 0 else F.lit(None).cast("string") for i in (a, b)]
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), value[0].alias("va"), value[1].alias("vb"))

    pairs = [pair(-1, -1)] + [pair(a, b) for a in range(cats) for b in range(a, cats)]
    totals = [c for c in groups.columns if not c.startswith("_")]
    return (
        groups.select("_part", F.explode(F.array(*pairs)).alias("pair"), *totals)
        .where("pair.a < 0 OR (pair.va IS NOT NULL AND pair.vb IS NOT NULL)")
        .groupBy("_part", "pair")
        .agg(*[F.sum(c).alias(c) for c in totals])
        .select("_part", "pair.*", *totals)
    )


def fit_feature_model(
    df: DataFrame, layout: Sequence[tuple[str, str]], k: int = 3, unseen: str = "error"
) -> FeatureModel:
    """Fit indexes, indicators, standardisation and ``k`` principal components on ``df``.

    Rows with a missing numeric input are left out of the fit.  ``unseen`` is what applying
    the model does with a category absent from ``df``: ``"error"`` fails the job naming the
    column and value, ``"zeros"`` gives all-zero indicators.  The covariance matrix, one row
    and column per slot, has to fit in the driver's memory.
    """
    return fit_feature_models(df, layout, [None], None, k, unseen)[0]


def fit_feature_models(
    df: DataFrame, layout: Sequence[tuple[str, str]], without: Sequence[int | None], part: str | None, k: int = 3, unseen: str = "error"
) -> list[FeatureModel]:
    """``fit_feature_model`` on all rows but those of one ``part``, for each part in ``without``
    (None leaves nothing out).  Each part is summed up once, whatever the number of models."""
    cat_cols = [c for kind, c in layout if kind == "cat"]
    num_cols = [c for kind, c in layout if kind == "num"]
    xs = [f"_x{i}" for i in range(len(num_cols))]
    rows = df.select(
        (F.col(part) if part else F.lit(0)).alias("_part"),
        *[F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(cat_cols)],
        *[F.col(c).cast("double").alias(x) for x, c in zip(xs, num_cols)],
    ).dropna(subset=xs)
    ranges = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), *[f(x) for x in xs for f in (F.avg, F.min, F.max)]).collect()
    n = sum(r["n"] for r in ranges)
    centres = [math.fsum(r["n"] * r[2 + 3 * i] for r in ranges) / max(1, n) for i in range(len(xs))]
    for i in range(len(xs)):
        if len({v for r in ranges for v in r[3 + 3 * i : 5 + 3 * i]}) == 1:
            centres[i] = ranges[0][3 + 3 * i]
    sums = _sums_by_category_pair(rows, len(cat_cols), centres).collect()
    return [
        _feature_model(
            [r for r in ranges if p is None or r["_part"] != p], _added([r for r in sums if p is None or r["_part"] != p]), layout, centres, k, unseen
        )
        for p in without
    ]


def _added(sums: list) -> list[dict]:
    """The sums of several parts per pair of categories."""
    out: dict[tuple, dict] = {}
    for r in sums:
        new = r.asDict()
        held = out.setdefault((r["a"], r["b"], r["va"], r["vb"]), new)
        if held is not new:
            for c in held:
                if c == "n" or c[0] in "sp":
                    held[c] += new[c]
    return list(out.values())


def _feature_model(
    ranges: list, sums: list[dict], layout: Sequence[tuple[str, str]], centres: Sequence[float], k: int, unseen: str
) -> FeatureModel:
    """The stages that follow from the rows' ranges and sums."""
    cat_cols = [c for kind, c in layout if kind == "cat"]
    num_cols = [c for kind, c in layout if kind == "num"]
    n = sum(r["n"] for r in ranges)
    if n < 2:
        raise ValueError("at least two training rows are needed to fit the feature stages")
    low = np.array([min(r[3 + 3 * i] for r in ranges) for i in range(len(num_cols))], float)
    high = np.array([max(r[4 + 3 * i] for r in ranges) for i in range(len(num_cols))], float)
    totals: dict[str, dict[str, int]] = {c: {} for c in cat_cols}
    for r in sums:
        if r["a"] == r["b"] >= 0:
            totals[cat_cols[r["a"]]][r["va"]] = int(r["n"])
    cats, counts = _ordered_categories(totals)
    model = FeatureModel(layout=list(layout), categories=cats, counts=counts, unseen=unseen)

    # The slot of each numeric input and of each category but the last of its column.
    num_slot: list[int] = []
    cat_slot: list[dict[str, int]] = []
    width = 0
    for kind, c in layout:
        if kind == "num":
            num_slot.append(width)
            width += 1
        else:
            cat_slot.append({v: width + i for i, v in enumerate(cats[c][:-1])})
            width += len(cats[c]) - 1
    total = np.zeros(width)
    gram = np.zeros((width, width))
    for r in sums:
        if r["a"] < 0:
            total[num_slot] = [r[f"s{i}"] for i in range(len(num_cols))]
            for i, si in enumerate(num_slot):
                for j, sj in enumerate(num_slot[i:], i):
                    gram[si, sj] = gram[sj, si] = r[f"p{i}_{j}"]
            continue
        a, b = cat_slot[r["a"]].get(r["va"]), cat_slot[r["b"]].get(r["vb"])
        if a is None or b is None:
            continue
        gram[a, b] = gram[b, a] = r["n"]
        if a == b:
            total[a] = r["n"]
            gram[a, num_slot] = gram[num_slot, a] = [r[f"s{i}"] for i in range(len(num_cols))]

    cov = (gram - np.outer(total, total) / n) / (n - 1)
    mean = total / n
    mean[num_slot] = np.where(low == high, low, mean[num_slot] + centres)
    std = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    std[np.array(num_slot, int)[low == high]] = 0.0
    inv = np.divide(1.0, std, out=np.zeros(width), where=std > 0)
    scaled_cov = cov * np.outer(inv, inv)
    values, vectors = np.linalg.eigh(scaled_cov)
    order = np.argsort(values)[::-1][:k]
    model.mean = mean.tolist()
    model.std = std.tolist()
    model.components = _orient(vectors[:, order]).T.tolist()
    model.eigenvalues = values[order].tolist()
    model.total_variance = float(np.trace(scaled_cov))
    return model
