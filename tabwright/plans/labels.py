"""Jobs over the hold-out manifest and its recorded labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import prepare
from tabwright.operators.keyed_table import KeyedTable
from tabwright.plans.common import HOLDOUT_COLUMNS, KEY, holdout_labels, holdout_passengers
from tabwright.session import fresh_path

LATEST_LABELS_SQL = """
SELECT PassengerId, Survived, recorded_at, records FROM (
  SELECT PassengerId, Survived, recorded_at,
         COUNT(*) OVER (PARTITION BY PassengerId) AS records,
         ROW_NUMBER() OVER (PARTITION BY PassengerId ORDER BY recorded_at DESC, Survived DESC) AS rn
  FROM holdout_labels
) WHERE rn = 1
"""


def current_labels(labels: DataFrame) -> DataFrame:
    """One current label per passenger: the record with the greatest ``recorded_at`` (ties
    to the larger label), whatever order records arrived in, and how many records it has."""
    return prepare.latest_per_key(labels, KEY, ["recorded_at"], ["Survived"], count_name="records").select(
        KEY, "Survived", "recorded_at", "records"
    )


def merge_labels(spark: SparkSession, labels: DataFrame, target: str) -> DataFrame:
    """Merge label records into the current-label table at ``target`` and return the table.

    Per passenger the newest record wins, stored or new, so older labels that arrive late and
    records merged before change nothing.  ``records`` belongs to the winning merge: it counts the
    passenger's records among the labels given there.
    """

    def newest(rows: DataFrame) -> DataFrame:
        return prepare.latest_per_key(rows, KEY, ["recorded_at", "Survived"], ["records"]).select(
            KEY, "Survived", "recorded_at", "records"
        )

    table = KeyedTable(target, (KEY,), keep=newest)
    table.add(current_labels(labels))
    return table.read(spark)


def latest_labels(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the folder's recorded labels into the current-label table at ``target``, or into a
    new table."""
    return merge_labels(spark, holdout_labels(spark, folder), target or fresh_path(spark, "latest_labels"))


LABEL_COVERAGE_SQL = """
WITH h AS (SELECT DISTINCT PassengerId FROM holdout_passengers),
l AS (SELECT PassengerId, COUNT(*) AS n, MIN(Survived) AS lo, MAX(Survived) AS hi
      FROM holdout_labels GROUP BY PassengerId)
SELECT
  (SELECT COUNT(*) FROM h) AS holdout_ids,
  (SELECT COUNT(*) FROM h WHERE PassengerId IN (SELECT PassengerId FROM l)) AS labelled_ids,
  (SELECT COUNT(*) FROM h WHERE PassengerId NOT IN (SELECT PassengerId FROM l)) AS unlabelled_ids,
  (SELECT COUNT(*) FROM l WHERE PassengerId NOT IN (SELECT PassengerId FROM h)) AS orphan_ids,
  (SELECT COUNT(*) FROM l WHERE n >= 2) AS repeated_ids,
  (SELECT COUNT(*) FROM l WHERE lo <> hi) AS conflicting_ids
"""


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of hold-out ids with and without labels, orphan label ids, and ids with
    repeated or conflicting label records.

    Both sides are first reduced to one row per id (each a partial + final aggregate on
    PassengerId), then joined on that same key, so the full outer join adds no shuffle.
    """
    ids = holdout_passengers(spark, folder).select(KEY).distinct().withColumn("_h", F.lit(True))
    per_id = holdout_labels(spark, folder).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min("Survived") != F.max("Survived")).alias("_conflict"),
    )
    both = ids.join(per_id, on=KEY, how="full")
    has_h = F.col("_h").isNotNull()
    has_l = F.col("_n").isNotNull()
    return both.agg(
        F.count_if(has_h).alias("holdout_ids"),
        F.count_if(has_h & has_l).alias("labelled_ids"),
        F.count_if(has_h & ~has_l).alias("unlabelled_ids"),
        F.count_if(~has_h & has_l).alias("orphan_ids"),
        F.count_if(F.col("_n") >= 2).alias("repeated_ids"),
        F.count_if(F.coalesce(F.col("_conflict"), F.lit(False))).alias("conflicting_ids"),
    )


ATTACH_LABELS_SQL = f"""
SELECT h.PassengerId, {', '.join('h.' + c for c in HOLDOUT_COLUMNS[1:])}, l.Survived, l.recorded_at
FROM holdout_passengers h LEFT JOIN holdout_labels l ON h.PassengerId = l.PassengerId
"""


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows left-joined to every label record of their id."""
    return prepare.attach_labels(holdout_passengers(spark, folder), holdout_labels(spark, folder), KEY).select(
        *HOLDOUT_COLUMNS, "Survived", "recorded_at"
    )


ACCURACY_SCORE_SQL = """
SELECT COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE (CASE WHEN h.Sex = 'female' THEN 1 ELSE 0 END) = l.Survived) AS correct,
       CASE WHEN COUNT(*) > 0 THEN
         COUNT(*) FILTER (WHERE (CASE WHEN h.Sex = 'female' THEN 1 ELSE 0 END) = l.Survived) / COUNT(*)
       END AS accuracy
FROM holdout_passengers h JOIN holdout_labels l ON h.PassengerId = l.PassengerId
"""


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """rows, correct predictions and their share (null when there are no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction).cast("double") == F.col(label).cast("double")).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")))


def accuracy_score(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the stand-in rule "female passengers survive"."""
    pairs = holdout_passengers(spark, folder).select(
        KEY, F.when(F.col("Sex") == "female", 1).otherwise(0).alias("prediction")
    ).join(holdout_labels(spark, folder).select(KEY, "Survived"), on=KEY, how="inner")
    return accuracy(pairs, "Survived", "prediction")
