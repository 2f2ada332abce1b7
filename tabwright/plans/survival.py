"""A survival model that scores every passenger, however incomplete, and checks of it.

The model is a logistic regression on seven numbers of the cleaned manifest: class, sex code, age,
siblings, parents, fare and port code.  What cleaning leaves missing counts as the mean of the
model's own training rows.  All models of a job (folds, weeks, left-out inputs) are fitted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.models import LinearModel
from tabwright.operators.regression import Fit, Fitted, fit_together
from tabwright.plans.common import (
    KEY,
    MODEL_INPUTS,
    fold_of,
    holdout_labels,
    holdout_passengers,
    passenger_lines,
    passengers,
    write_parquet,
)
from tabwright.plans.labels import current_labels
from tabwright.plans.lines import well_formed_records
from tabwright.plans.manifest import clean_manifest
from tabwright.session import fresh_path
from tabwright.sources.csv import write_csv

FOLDS = range(5)
_DAY = 86_400_000_000


def model_rows(manifest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key, label (if there is one), ``keep`` and the seven numbers as the array ``x``."""
    columns = [KEY, *(["Survived"] if "Survived" in manifest.columns else []), *keep]
    numbers = F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS])
    return clean_manifest(manifest, keep).select(*columns, numbers.alias("x"))


def _model(fitted: Fitted | None) -> LinearModel | None:
    return None if fitted is None else LinearModel.of(fitted, fill=True)


def _by_part(part: str, values: dict[int, Column | None]) -> Column:
    """The value that belongs to each row's part; null where there is none."""
    out = F.lit(None).cast("double")
    for p, value in values.items():
        if value is not None:
            out = F.when(F.col(part) == p, value).otherwise(out)
    return out


# --- every hold-out passenger ------------------------------------------------------------------


def fit_survival_model(train: DataFrame) -> LinearModel:
    """The model of ``train``'s rows, repeats included, with its fill values."""
    model = _model(fit_together(model_rows(train), "x", "Survived", [Fit()])[0])
    if model is None:
        raise ValueError("there are no training rows")
    return model


def predict(manifest: DataFrame, model: LinearModel) -> DataFrame:
    """Probability and predicted label of each distinct passenger number, none left out."""
    once = model_rows(manifest.drop("Survived")).dropDuplicates([KEY])
    return once.select(KEY, model.probability("x").alias("probability"), model.prediction("x").cast("int").alias("Survived"))


def predict_all_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of every hold-out passenger, also of those with missing values.

    Writes the predictions as a table and as CSV files (PassengerId, Survived), and the model with
    its fill values, which scores later manifests in the same way (``LinearModel.load``).
    """
    out = fresh_path(spark, "predict_all_passengers")
    model = fit_survival_model(passengers(spark, folder))
    model.save(spark, f"{out}/model")
    write_parquet(predict(holdout_passengers(spark, folder), model), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_csv(predictions.select(KEY, "Survived"), f"{out}/csv")
    return predictions


# --- calibration -------------------------------------------------------------------------------


def fit_calibration(train: DataFrame) -> IsotonicRegressionModel:
    """The never-falling curve from probability to observed survival that fits ``train`` best.

    Each row is judged by a model that never saw its fold.  Rows of equal probability are summed
    up first, so the curve's fit sorts distinct probabilities only.
    """
    rows = model_rows(train).withColumn("fold", fold_of())
    models = [_model(m) for m in fit_together(rows, "x", "Survived", [Fit(without=f) for f in FOLDS], "fold")]
    judged = rows.select("Survived", _by_part("fold", {f: m and m.probability("x") for f, m in zip(FOLDS, models)}).alias("probability"))
    points = judged.where(F.col("probability").isNotNull()).groupBy("probability").agg(
        F.avg("Survived").alias("rate"), F.count(F.lit(1)).cast("double").alias("rows")
    )
    curve = IsotonicRegression(featuresCol="features", labelCol="rate", weightCol="rows")
    return curve.fit(_as_vector(points))


def _as_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["probability"], outputCol="features").transform(df)


def calibrate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How well raw and calibrated probabilities match the survival of labelled hold-out passengers.

    Both probabilities of every hold-out passenger and the model are written.
    """
    out = fresh_path(spark, "calibrate_predictions")
    train = passengers(spark, folder)
    model = fit_survival_model(train)
    model.save(spark, f"{out}/model")
    curve = fit_calibration(train)
    curve.save(f"{out}/calibration")
    raw = _as_vector(predict(holdout_passengers(spark, folder), model))
    both = curve.transform(raw).select(KEY, F.col("probability").alias("raw"), F.col("prediction").alias("calibrated"))
    write_parquet(both, f"{out}/probabilities")
    labelled = spark.read.parquet(f"{out}/probabilities").join(current_labels(holdout_labels(spark, folder)), KEY)
    error = {v: F.avg(F.pow(F.col(v) - F.col("Survived"), 2)).alias(f"{v}_brier") for v in ("raw", "calibrated")}
    one = labelled.agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Survived").alias("survival_rate"), F.avg("raw").alias("raw"), F.avg("calibrated").alias("calibrated"), *error.values()
    )
    versions = [F.struct(F.lit(v).alias("version"), F.col(v).alias("mean_probability"), F.col(f"{v}_brier").alias("brier")) for v in error]
    return one.select("rows", "survival_rate", F.explode(F.array(*versions)).alias("v")).select(
        "v.version", "rows", "v.mean_probability", "survival_rate", "v.brier"
    )


# --- what each input adds ----------------------------------------------------------------------


def input_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and log-loss over all training rows with all inputs and without each of them.

    Every row is judged by a model fitted on the other folds.  All 40 models are fitted and judged
    together.
    """
    rows = model_rows(passengers(spark, folder)).withColumn("fold", fold_of())
    omitted = ["none", *MODEL_INPUTS]
    slots = {name: tuple(i for i, c in enumerate(MODEL_INPUTS) if c != name) for name in omitted}
    fits = [Fit(without=f, slots=slots[name]) for name in omitted for f in FOLDS]
    fitted = fit_together(rows, "x", "Survived", fits, "fold")
    found = []
    for i, name in enumerate(omitted):
        own = [m for m in fitted[i * len(FOLDS) : (i + 1) * len(FOLDS)] if m]
        n = sum(m.unseen for m in own)
        found.append((name, sum(m.right for m in own) / n if n else None, sum(m.loss for m in own) / n if n else None))
    if not any(fitted) and rows.isEmpty():
        found = []
    return spark.createDataFrame(found, "omitted string, accuracy double, log_loss double")


# --- week after week ---------------------------------------------------------------------------


def week_of(ts: str) -> Column:
    """The number of the timestamp's week (Monday to Sunday, UTC); Monday 1970-01-05 starts week 1."""
    return F.floor((F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY)) + 3) / 7).cast("int")


def walk_forward_validation(spark: SparkSession, folder: str) -> DataFrame:
    """For each week of arriving records, the accuracy of the model fitted on all earlier weeks."""
    records = well_formed_records(passenger_lines(spark, folder)).where(F.col("Survived").isin(0, 1))
    out = fresh_path(spark, "walk_forward_validation")
    write_parquet(model_rows(records.withColumn("week", week_of("received_at")), ["week"]), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    weeks = sorted(r["week"] for r in rows.select("week").distinct().collect())
    fitted = fit_together(rows, "x", "Survived", [Fit(before=w) for w in weeks], "week")
    models = [_model(m) for m in fitted]
    prediction = _by_part("week", {w: m and m.prediction("x") for w, m in zip(weeks, models)})
    found = rows.withColumn("right", (prediction == F.col("Survived")).cast("double")).groupBy("week").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("right").alias("accuracy")
    )
    known = spark.createDataFrame([(w, m.rows if m else 0) for w, m in zip(weeks, fitted)], "week int, train_rows long")
    monday = F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week")
    return found.join(F.broadcast(known), "week").select(monday, "train_rows", "test_rows", "accuracy")
