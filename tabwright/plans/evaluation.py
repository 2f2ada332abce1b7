"""How good the survival model is: ranking and cut-offs, drift of its inputs, and other learners."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel, PredictionModel, Predictor
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tabwright.operators.running import running_totals
from tabwright.plans import modeling
from tabwright.plans.common import CATEGORICAL, KEY, MODEL_INPUTS, holdout_labels, holdout_passengers, passengers
from tabwright.plans.labels import accuracy, current_labels
from tabwright.session import fresh_path

# --- ranking and cut-offs ----------------------------------------------------------------------

CUTOFFS = [i / 10 for i in range(1, 10)]


def area_under_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """One row with ``auc``: the share of (positive, negative) pairs in which the positive has the
    greater score, equal scores counting half.

    Rows are summed per distinct score, and each score's positives beat all negatives below it,
    so no pairs are built.
    """
    per_score = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("up"), F.count_if(F.col(label) == 0).alias("down")
    )
    upto = running_totals(per_score.withColumn("below", F.col("down")), [], "score", ["below"])
    won = F.sum((F.col("below") - F.col("down") / 2) * F.col("up"))
    pairs = F.sum("up").cast("double") * F.sum("down")
    return upto.agg(F.when(pairs > 0, won / pairs).alias("auc"))


def cutoff_table(scored: DataFrame, score: str, label: str, cutoffs=CUTOFFS) -> DataFrame:
    """Precision and recall of calling rows positive whose score exceeds each cut-off, and the AUC."""
    positive = F.col(label) == 1
    counts = [(F.count_if(F.col(score) > c), F.count_if((F.col(score) > c) & positive)) for c in cutoffs]
    rows = [F.struct(F.lit(c).alias("cutoff"), n.alias("predicted"), k.alias("hits")) for c, (n, k) in zip(cutoffs, counts)]
    one = scored.agg(F.count_if(positive).alias("positives"), F.array(*rows).alias("rows"))
    each = one.select("positives", F.explode("rows").alias("r")).select("positives", "r.*")
    return each.crossJoin(F.broadcast(area_under_curve(scored, score, label))).select(  # one row
        "cutoff",
        "predicted",
        "hits",
        F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("hits") / F.col("positives")).alias("recall"),
        "auc",
    )


def cutoff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the chosen model at nine cut-offs, and how well it ranks passengers."""
    run = modeling.tune(spark, folder)
    run.release()
    judged = modeling.judged_passengers(run, holdout_passengers(spark, folder), holdout_labels(spark, folder))
    path = fresh_path(spark, "judged")
    judged.write.parquet(path)
    return cutoff_table(spark.read.parquet(path), "probability", "Survived")


# --- drift -------------------------------------------------------------------------------------

LEAST_SHARE = 0.0001
DRIFTED = 0.1


def _value_counts(train: DataFrame, holdout: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """``input_name``, ``value``, and how often each table has the value (``t`` and ``h``)."""
    parts = []
    for df, t, h in ((train, 1, 0), (holdout, 0, 1)):
        cells = F.array(*[F.struct(F.lit(c).alias("input_name"), F.col(c).cast(dtype).alias("value")) for c in columns])
        parts.append(df.select(F.explode(cells).alias("c"), F.lit(t).alias("t"), F.lit(h).alias("h")))
    value = F.nanvl("c.value", F.lit(None).cast("double")) if dtype == "double" else F.col("c.value")
    return parts[0].union(parts[1]).groupBy("c.input_name", value.alias("value")).agg(F.sum("t").alias("t"), F.sum("h").alias("h"))


def decile_edges(counts: DataFrame) -> DataFrame:
    """``input_name`` and its ``edges``: for k = 1 to 9 the smallest training value with at least
    k tenths of the training values up to it, equal ones once."""
    values = counts.where("value IS NOT NULL AND t > 0").select("input_name", "value", F.col("t").alias("upto"))
    whole = values.groupBy("input_name").agg(F.sum("upto").alias("all"))
    placed = running_totals(values, ["input_name"], "value", ["upto"]).join(whole, "input_name")
    edges = [F.min(F.when(F.col("upto") * 10 >= F.col("all") * k, F.col("value"))) for k in range(1, 10)]
    return placed.groupBy("input_name").agg(F.array_distinct(F.array(*edges)).alias("edges"))


def drift_profile(train: DataFrame, holdout: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Population stability index of each column between two tables, and whether it has drifted.

    Numeric values fall into bins between the training deciles, each text value is a bin, and
    missing values are one more.  Without rows on either side the index is null.
    """
    numbers = _value_counts(train, holdout, numeric, "double")
    path = fresh_path(train.sparkSession, "value-counts")
    numbers.write.parquet(path)
    numbers = train.sparkSession.read.parquet(path)
    edge = F.array_min(F.filter("edges", lambda e: e >= F.col("value")))
    place = F.when(F.col("value").isNull(), "missing").otherwise(F.coalesce(edge.cast("string"), F.lit("above")))
    binned = numbers.join(F.broadcast(decile_edges(numbers)), "input_name", "left").select("input_name", place.alias("bin"), "t", "h")
    words = _value_counts(train, holdout, text, "string").select("input_name", F.col("value").alias("bin"), "t", "h")
    bins = binned.union(words).groupBy("input_name", "bin").agg(F.sum("t").alias("t"), F.sum("h").alias("h"))
    sizes = bins.groupBy("input_name").agg(F.sum("t").alias("all_t"), F.sum("h").alias("all_h"))
    t, h = (F.greatest(F.col(c) / F.nullif(F.col(f"all_{c}"), F.lit(0)), F.lit(LEAST_SHARE)) for c in "th")
    part = F.when((F.col("all_t") > 0) & (F.col("all_h") > 0), (h - t) * F.ln(h / t))
    found = bins.join(sizes, "input_name").groupBy("input_name").agg(F.sum(part).alias("psi"))
    names = train.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "input_name string")
    return names.join(found, "input_name", "left").select("input_name", "psi", (F.col("psi") > DRIFTED).alias("drifted"))


def holdout_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input of the hold-out rows has drifted from the training rows."""
    numeric = [c for c in MODEL_INPUTS if c not in CATEGORICAL]
    return drift_profile(passengers(spark, folder), holdout_passengers(spark, folder), numeric, CATEGORICAL)


# --- other learners ----------------------------------------------------------------------------

#: Steps into which the trees cut the values of a feature, the learners' own default.
STEPS = 32


def _share(least: int, rows: float) -> float:
    """The share of ``rows`` that ``least`` rows are; half a row less, so that rounding never costs one."""
    return min((least - 0.5) / max(rows, 1), 0.499)


#: Each kind of trees for a number of training rows, of which a leaf keeps at least 20 or 10.
TREES: dict[str, Callable[[float], Predictor]] = {
    "decision_tree": lambda n: DecisionTreeClassifier(maxDepth=6, minWeightFractionPerNode=_share(20, n), weightCol="rows", seed=1),
    "random_forest": lambda n: RandomForestClassifier(
        numTrees=20, maxDepth=6, minWeightFractionPerNode=_share(10, n), weightCol="rows", seed=1
    ),
    "gradient_boosting": lambda n: GBTClassifier(
        maxIter=10, maxDepth=4, minWeightFractionPerNode=_share(20, n), weightCol="rows", seed=1
    ),
}


def value_steps(df: DataFrame, columns: list[str]) -> Bucketizer:
    """Cuts each column into at most ``STEPS`` steps with about as many rows each.

    A column with few values gets a step for each; only values rarer than a thousandth may share one.
    """
    splits = []
    for values in df.approxQuantile(columns, [k / 1000 for k in range(1001)], 0.0001):
        starts = sorted(set(values))
        if len(starts) > STEPS:
            starts = sorted({values[k * 1000 // STEPS] for k in range(STEPS)})
        inner = [v for v in starts[1:] if math.isfinite(v)] or [0.0]
        splits.append([-math.inf, *inner, math.inf])
    return Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"{c}_step" for c in columns])


def counted(df: DataFrame, steps: Bucketizer, by: list[str]) -> DataFrame:
    """``by``, the steps as ``features``, and how many ``rows`` are alike in all of them.

    Trees can't tell such rows apart, so they learn the same from their number.
    """
    alike = steps.transform(df).groupBy(*by, *steps.getOutputCols()).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    return _vector(steps).transform(alike).select(*by, "features", "rows")


def _vector(steps: Bucketizer) -> VectorAssembler:
    return VectorAssembler(inputCols=steps.getOutputCols(), outputCol="features")


def _right(model: PredictionModel, alike: DataFrame) -> tuple[int, float | None]:
    """Number of rows, and the share of them whose label the model predicts."""
    right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("rows")).otherwise(0.0))
    n, k = model.transform(alike).agg(F.sum("rows"), right).first()
    return int(n or 0), k / n if n else None


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated and hold-out accuracy of the logistic regression and of three kinds of trees.

    The best by cross-validation is chosen and saved; hold-out labels play no part in that.  Trees
    learn from the assembled features in steps.  Rows that are alike in them are counted once for
    all fits, so the trees' work depends on how varied the passengers are, not on their number.
    """
    out = fresh_path(spark, "compare_classifiers")
    run = modeling.tune(spark, folder)
    run.release()
    labels = holdout_labels(spark, folder)
    judged = accuracy(modeling.judged_passengers(run, holdout_passengers(spark, folder), labels), "Survived", "prediction").first()
    found = {"logistic": (run.tuning.mean_accuracy[run.chosen], judged["rows"], judged["accuracy"])}

    slots = [f"slot{i}" for i in range(run.features.width)]
    inputs = [F.col("Survived").cast("double").alias("label"), *(e.alias(c) for e, c in zip(run.features.slot_exprs(), slots, strict=True))]
    rows = modeling.training_rows(spark, folder).select("fold", *inputs)
    steps = value_steps(rows, slots)
    train = counted(rows, steps, ["label", "fold"]).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = modeling.scoring_rows(spark, folder).join(current_labels(labels).select(KEY, "Survived"), KEY).select(*inputs)
    holdout = counted(holdout, steps, ["label"]).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.sum("rows").alias("n")).collect()}

    def fit(kind: str, fold: int | None) -> PredictionModel:
        learner = TREES[kind](sum(n for f, n in sizes.items() if f != fold))
        return learner.fit(train if fold is None else train.where(F.col("fold") != fold))

    def fold_accuracy(kind: str, fold: int) -> float | None:
        return _right(fit(kind, fold), train.where(F.col("fold") == fold))[1]

    jobs = [(kind, fold) for kind in TREES for fold in modeling.FOLDS]
    with ThreadPoolExecutor(4) as pool:  # each fit caches its own binned rows while it runs
        scores = dict(zip(jobs, pool.map(lambda job: fold_accuracy(*job), jobs)))
        models = dict(zip(TREES, pool.map(lambda kind: fit(kind, None), TREES)))
    for kind, model in models.items():
        folds = [a for f in modeling.FOLDS if (a := scores[kind, f]) is not None]
        found[kind] = (sum(folds) / len(folds), *_right(model, holdout))
    train.unpersist()
    holdout.unpersist()

    best = max(found, key=lambda kind: found[kind][0])  # the first of equals
    run.features.save(spark, f"{out}/feature_stages")
    if best == "logistic":
        run.model.save(spark, f"{out}/{best}")
    else:
        PipelineModel([steps, _vector(steps), models[best]]).save(f"{out}/{best}")
    table = [(kind, float(cv), n, None if a is None else float(a), kind == best) for kind, (cv, n, a) in found.items()]
    return spark.createDataFrame(table, "model string, cv_accuracy double, holdout_rows long, holdout_accuracy double, chosen boolean")
