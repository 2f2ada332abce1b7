"""Feature building, logistic regression tuning and hold-out scoring for the survival model.

Training set T: training rows with no missing model column (label and seven inputs),
repeats kept.  Hold-out set H: hold-out rows left-joined to their label records (one row
per record), kept when no model column is missing.  Every fitted stage learns from T only.

T's three components (with key, label, class and fold) are persisted while the model is
tuned, so the many passes of the fits read them rather than re-running the scan, the
filters and the feature expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tabwright.operators import prepare
from tabwright.operators.features import FeatureModel, category_counts, components_of_all, fit_feature_model, fit_feature_models
from tabwright.operators.models import (
    LinearModel,
    TuningResult,
    accuracy_of,
    cross_validate,
    effective_penalty,
    fit_logistic,
)
from tabwright.operators.regression import Fit, fit_together
from tabwright.plans.common import (
    CATEGORICAL,
    KEY,
    MODEL_COLUMNS,
    MODEL_INPUTS,
    fold_of,
    holdout_labels,
    holdout_passengers,
    passengers,
    write_parquet,
    written,
)
from tabwright.plans.labels import accuracy, current_labels
from tabwright.plans.manifest import TITLE_PATTERN, write_reports
from tabwright.session import fresh_path
from tabwright.sources.csv import read_csv

# Slot order of the feature array: Pclass, Sex indicators, Age, SibSp, Parch, Fare,
# Embarked indicators.
LAYOUT = [
    ("num", "Pclass"), ("cat", "Sex"), ("num", "Age"), ("num", "SibSp"),
    ("num", "Parch"), ("num", "Fare"), ("cat", "Embarked"),
]
COMPONENTS = 3
FOLDS = [0, 1, 2, 3, 4]
# Elastic-net mixing values 0, 0.1, ..., 1.0, each with no penalty strength.
MIXING_GRID = [(0.0, i / 10) for i in range(11)]
# Penalty strengths crossed with mixing values.
PENALTY_GRID = [(r, e) for r in (0.0, 0.001, 0.01, 0.1, 1.0) for e in (0.0, 0.5, 1.0)]
# Functions below that build the model's input row sets rather than run a job.
INPUT_SETS = ("training_rows", "holdout_rows", "scoring_rows")


def complete_training_rows(train: DataFrame) -> DataFrame:
    """The rows of a training manifest that have all model columns, with their fold."""
    return prepare.drop_missing_rows(train, [KEY] + MODEL_COLUMNS).withColumn("fold", fold_of())


def complete_labelled_rows(holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """Hold-out rows with each of their label records, complete on the model columns."""
    return prepare.drop_missing_rows(prepare.attach_labels(holdout, labels, KEY), [KEY] + MODEL_COLUMNS)


def complete_passengers(holdout: DataFrame) -> DataFrame:
    """One hold-out row per passenger number with all seven model inputs (no label needed)."""
    return prepare.drop_missing_rows(holdout, [KEY] + MODEL_INPUTS).dropDuplicates([KEY])


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """T: complete training rows with their fold."""
    return complete_training_rows(passengers(spark, folder))


def holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """H: hold-out rows with each of their label records, complete on the model columns."""
    return complete_labelled_rows(holdout_passengers(spark, folder), holdout_labels(spark, folder))


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One hold-out row per passenger number with all seven model inputs (no label needed)."""
    return complete_passengers(holdout_passengers(spark, folder))


def fit_features(t: DataFrame, unseen: str = "error") -> FeatureModel:
    return fit_feature_model(t, LAYOUT, k=COMPONENTS, unseen=unseen)


@dataclass
class ChosenModel:
    features: FeatureModel
    train: DataFrame  # T's key, label, class, fold and components (persisted)
    tuning: TuningResult
    chosen: int
    model: LinearModel

    def release(self) -> None:
        self.train.unpersist()


def model_input_train(t: DataFrame, fm: FeatureModel) -> DataFrame:
    """T's components with key, label, class and fold, persisted for the fits (only the
    three components are kept, not the wider feature arrays).  Its lineage is one narrow
    scan, filter and projection, so a partition lost with an executor is recomputed cheaply."""
    keep = [KEY, "Survived", "Pclass", "fold"]
    return fm.transform(t, keep=keep).select(*keep, "pcs").persist(StorageLevel.MEMORY_AND_DISK)


def tune(spark: SparkSession, folder: str, grid=MIXING_GRID) -> ChosenModel:
    """The model chosen on the folder's training rows."""
    return choose_model(training_rows(spark, folder), grid)


def choose_model(t: DataFrame, grid=MIXING_GRID) -> ChosenModel:
    """Fit the feature stages on ``t`` (see ``complete_training_rows``), score the grid by 5-fold
    accuracy, and take the first best candidate's model on all of ``t``."""
    fm = fit_features(t)
    train = model_input_train(t, fm)
    result, models = cross_validate(train, "pcs", "Survived", "fold", grid, FOLDS)
    best = result.best_index()
    return ChosenModel(fm, train, result, best, models[effective_penalty(*grid[best])])


def scored(df: DataFrame, fm: FeatureModel, model: LinearModel, keep: list[str]) -> DataFrame:
    """Apply the fitted stages and model: probability of survival and predicted label."""
    feats = fm.transform(df, keep=keep)
    return feats.select(
        *keep, model.probability("pcs").alias("probability"), model.prediction("pcs").alias("prediction")
    )


# --- feature stages ------------------------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)
INDEX_CATEGORIES_SQL = f"""
WITH t AS (SELECT * FROM passengers WHERE {_COMPLETE} AND NOT isnan(Age) AND NOT isnan(Fare)),
c AS (
  SELECT 'Sex' AS column_name, Sex AS value, COUNT(*) AS count FROM t GROUP BY Sex
  UNION ALL
  SELECT 'Embarked' AS column_name, Embarked AS value, COUNT(*) AS count FROM t GROUP BY Embarked
)
SELECT column_name, value, count,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS DOUBLE) AS idx
FROM c
"""


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category indexes of Sex and Embarked learnt from T, most frequent first."""
    counts = category_counts(training_rows(spark, folder), CATEGORICAL)
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator arrays of Sex and Embarked for every row of T (last category dropped)."""
    t = training_rows(spark, folder)
    fm = fit_features(t)
    return t.select(KEY, fm.indicator_expr("Sex").alias("sex_vec"), fm.indicator_expr("Embarked").alias("embarked_vec"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of T with its assembled feature array."""
    t = training_rows(spark, folder)
    fm = fit_features(t)
    return t.select(KEY, "Survived", fm.features_expr().alias("features"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of T with its features standardised by T's means and sample deviations."""
    t = training_rows(spark, folder)
    return fit_features(t).transform(t, keep=[KEY, "Survived"]).select(KEY, "Survived", "scaled")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of T projected on the top three principal components."""
    t = training_rows(spark, folder)
    return fit_features(t).transform(t, keep=[KEY, "Survived"]).select(KEY, "Survived", "pcs")


def explained_variance_table(spark: SparkSession, fm: FeatureModel) -> DataFrame:
    rows = [(i + 1, float(r)) for i, r in enumerate(fm.explained_variance())]
    return spark.createDataFrame(rows, "component int, ratio double")


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total variance of each kept component."""
    return explained_variance_table(spark, fit_features(training_rows(spark, folder)))


# --- model fitting and tuning -----------------------------------------------------------------


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic regression of survival on T's components, applied to T."""
    t = training_rows(spark, folder)
    fm = fit_features(t)
    train = model_input_train(t, fm)
    model = fit_logistic(train, "pcs", "Survived")
    out = train.select(
        KEY, "Survived", model.probability("pcs").alias("probability"), model.prediction("pcs").alias("prediction")
    )
    train.unpersist()
    return out


def tuning_table(spark: SparkSession, result: TuningResult) -> DataFrame:
    rows = [(float(e), float(r), float(a)) for (r, e), a in zip(result.candidates, result.mean_accuracy)]
    return spark.createDataFrame(rows, "elastic_net double, reg_param double, mean_accuracy double")


def param_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold accuracy of each elastic-net mixing value (no penalty strength)."""
    t = training_rows(spark, folder)
    fm = fit_features(t)
    train = model_input_train(t, fm)
    result, _ = cross_validate(train, "pcs", "Survived", "fold", MIXING_GRID, FOLDS)
    train.unpersist()
    return tuning_table(spark, result)


def choose_by_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The best grid candidate, its cross-validated accuracy and its accuracy over T
    after refitting on all of T."""
    run = tune(spark, folder)
    reg, mix = MIXING_GRID[run.chosen]
    train_acc = accuracy_of(run.train, run.model, "pcs", "Survived")
    run.release()
    return spark.createDataFrame(
        [(float(mix), float(reg), float(run.tuning.mean_accuracy[run.chosen]), float(train_acc))],
        "elastic_net double, reg_param double, mean_accuracy double, train_accuracy double",
    )


def coefficients_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [("intercept", model.intercept)] + [(f"pc{i + 1}", w) for i, w in enumerate(model.weights)]
    return spark.createDataFrame([(n, float(w)) for n, w in rows], "term string, weight double")


def best_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and per-component weights of the chosen, refitted model."""
    run = tune(spark, folder)
    run.release()
    return coefficients_table(spark, run.model)


def tune_regularization(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold accuracy over penalty strength x mixing; the best is marked chosen (ties to
    the smaller strength, then the smaller mixing)."""
    t = training_rows(spark, folder)
    fm = fit_features(t)
    train = model_input_train(t, fm)
    result, _ = cross_validate(train, "pcs", "Survived", "fold", PENALTY_GRID, FOLDS)
    train.unpersist()
    best = result.best_index()  # the grid is ordered by strength, then mixing
    rows = [
        (float(r), float(e), float(a), i == best)
        for i, ((r, e), a) in enumerate(zip(result.candidates, result.mean_accuracy))
    ]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, mean_accuracy double, chosen boolean")


def leak_free_scores(t: DataFrame, layout, candidates) -> dict[tuple[int, tuple[float, float]], float]:
    """Fold accuracy per ``(fold, effective penalty)`` with the whole chain refitted inside
    each fold: indexes, scaling and components are fitted on the other folds only, and a
    category unseen there gets zero indicators.  ``t`` should be persisted.

    Every row carries the components of all folds, so the folds share each pass over the rows.
    """
    penalties = sorted({effective_penalty(r, e) for r, e in candidates})
    stages = fit_feature_models(t, layout, FOLDS, "fold", k=COMPONENTS, unseen="zeros")
    feats = components_of_all(t, stages, keep=["Survived", "fold"])
    slots, width = {}, 0
    for f, fm in zip(FOLDS, stages):
        slots[f] = tuple(range(width, width := width + len(fm.components)))
    jobs = [(f, p) for f in FOLDS for p in penalties]
    fits = [Fit(without=f, slots=slots[f], reg_param=p[0], elastic_net=p[1]) for f, p in jobs]
    fitted = fit_together(feats, "pcs", "Survived", fits, part="fold")
    return {job: m.right / m.unseen if m.unseen else float("nan") for job, m in zip(jobs, fitted)}


def _mean_over_folds(acc, reg: float, mix: float) -> float:
    scores = [acc[(f, effective_penalty(reg, mix))] for f in FOLDS]
    return float(sum(scores) / len(scores))


def leak_free_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold accuracy of the whole chain: indexes, scaling, components and the model are
    all refitted on each fold's training part; unseen fold categories get zero indicators."""
    t = training_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    acc = leak_free_scores(t, LAYOUT, MIXING_GRID)
    t.unpersist()
    rows = [(float(e), float(r), _mean_over_folds(acc, r, e)) for r, e in MIXING_GRID]
    return spark.createDataFrame(rows, "elastic_net double, reg_param double, mean_accuracy double")


# Slot layout with the name title as a third categorical input.
TITLE_LAYOUT = LAYOUT + [("cat", "title")]


def title_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """What the title in the name adds to the model: leak-free 5-fold accuracy of the
    unpenalised model with the usual inputs, and with the title as an extra category."""
    base = prepare.drop_missing_rows(passengers(spark, folder), [KEY] + MODEL_COLUMNS, project=False)
    t = base.select(
        KEY, *MODEL_COLUMNS, F.nullif(F.regexp_extract("Name", TITLE_PATTERN, 1), F.lit("")).alias("title")
    ).withColumn("fold", fold_of()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for name, layout in (("model inputs", LAYOUT), ("model inputs and title", TITLE_LAYOUT)):
        acc = leak_free_scores(t, layout, [(0.0, 0.0)])
        slots = fit_feature_model(t, layout, k=COMPONENTS).width
        rows.append((name, slots, _mean_over_folds(acc, 0.0, 0.0)))
    t.unpersist()
    return spark.createDataFrame(rows, "feature_set string, slots int, mean_accuracy double")


# --- hold-out scoring -------------------------------------------------------------------------


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled hold-out row scored by the chosen model."""
    run = tune(spark, folder)
    run.release()
    out = scored(holdout_rows(spark, folder), run.features, run.model, [KEY, "Survived"])
    return written(spark, out, "predict_labels")


def holdout_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled hold-out rows counted by actual and predicted survival."""
    run = tune(spark, folder)
    run.release()
    out = scored(holdout_rows(spark, folder), run.features, run.model, [KEY, "Survived"])
    return out.groupBy("Survived", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def accuracy_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the chosen model per ticket class."""
    run = tune(spark, folder)
    run.release()
    out = scored(holdout_rows(spark, folder), run.features, run.model, [KEY, "Survived", "Pclass"])
    return out.groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("Survived").cast("double")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def score_holdout_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every hold-out passenger with complete inputs; the predictions table and the
    fitted stages and model are written for reuse."""
    out = fresh_path(spark, "score_holdout_batch")
    run = tune(spark, folder)
    run.features.save(spark, f"{out}/feature_stages")
    run.model.save(spark, f"{out}/model")
    run.release()
    preds = scored(scoring_rows(spark, folder), run.features, run.model, [KEY])
    write_parquet(preds, f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def judged_passengers(run: ChosenModel, holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled hold-out passenger once: probability, prediction and latest label."""
    preds = scored(complete_passengers(holdout), run.features, run.model, [KEY])
    return preds.join(current_labels(labels).select(KEY, "Survived"), on=KEY, how="inner")


def evaluate_with_latest_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy with one prediction and one (latest) label per passenger."""
    run = tune(spark, folder)
    run.release()
    judged = judged_passengers(run, holdout_passengers(spark, folder), holdout_labels(spark, folder))
    return accuracy(judged, "Survived", "prediction")


def build_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Features, scaled features and components of T and H from stages fitted on T; the
    table and the fitted stages are written."""
    out = fresh_path(spark, "build_model_input")
    t = training_rows(spark, folder)
    fm = fit_features(t)
    fm.save(spark, f"{out}/feature_stages")
    keep = ["split", KEY, "Survived"]
    both = prepare.label_splits(
        {"train": t, "holdout": holdout_rows(spark, folder)}, [KEY] + MODEL_COLUMNS
    )
    write_parquet(fm.transform(both, keep=keep), f"{out}/model_input")
    return spark.read.parquet(f"{out}/model_input")


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """From the three inputs to a tuned model and its hold-out accuracy.

    Writes the explained variance of the components and the chosen model's weights (JSON
    lines, one folder per report) beside the one-row result: training rows, hold-out rows
    and hold-out accuracy.
    """
    found = train_on_tables(passengers(spark, folder), holdout_passengers(spark, folder), holdout_labels(spark, folder))
    return found.select("train_rows", "holdout_rows", "accuracy")


def train_on_tables(train: DataFrame, holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """``train_and_evaluate`` on given tables, wherever they were read from.

    The one row also has the components' ``explained_variance`` and the model's ``intercept`` and
    ``weights``.
    """
    spark = train.sparkSession
    out = fresh_path(spark, "train_and_evaluate")
    run = choose_model(complete_training_rows(train))
    write_reports(
        {
            "explained_variance": explained_variance_table(spark, run.features),
            "coefficients": coefficients_table(spark, run.model),
        },
        f"{out}/reports",
    )
    train_rows = sum(run.tuning.fold_rows)  # every row of T lies in exactly one fold
    run.release()
    h = scored(complete_labelled_rows(holdout, labels), run.features, run.model, [KEY, "Survived"])
    result = accuracy(h, "Survived", "prediction").select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("holdout_rows"),
        F.lit(run.features.explained_variance()).cast("array<double>").alias("explained_variance"),
        F.lit(run.model.intercept).alias("intercept"),
        F.lit(run.model.weights).cast("array<double>").alias("weights"),
        F.col("accuracy"),
    )
    write_parquet(result, f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def train_on_csv(spark: SparkSession, train: str, holdout: str, labels: str) -> DataFrame:
    """``train_on_tables`` on CSV files with a header line, their column types inferred."""
    return train_on_tables(*(read_csv(spark, path) for path in (train, holdout, labels)))
