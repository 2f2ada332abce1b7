"""Shared pieces of the passenger jobs: table names, column lists, written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import fresh_path
from tabwright.sources.tables import read_table

# Columns of the training manifest, in file order.
PASSENGER_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]
# Columns of the hold-out manifest (no label).
HOLDOUT_COLUMNS = [c for c in PASSENGER_COLUMNS if c != "Survived"]
# The model's columns: the label and the seven inputs.
MODEL_COLUMNS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
MODEL_INPUTS = MODEL_COLUMNS[1:]
NUMERIC_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
CATEGORICAL = ["Sex", "Embarked"]
KEY = "PassengerId"


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def holdout_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_passengers")


def holdout_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_labels")


def passenger_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passenger_lines")


def key_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_values")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and return the written table.

    Reading the written table back cuts the lineage: later steps and retries start from
    committed files instead of recomputing the plan.
    """
    path = fresh_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def fold_of(key: str = KEY, block: int = 15, folds: int = 5):
    """A row's cross-validation fold, ``(key div block) mod folds``, so every row of one
    passenger number lands in the same fold."""
    return F.pmod(F.expr(f"`{key}` div {block}"), F.lit(folds)).cast("int")
