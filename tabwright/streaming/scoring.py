"""Scoring arriving hold-out passengers with feature stages and a model fitted beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tabwright.operators import prepare
from tabwright.operators.features import FeatureModel
from tabwright.operators.models import LinearModel

KEY = "PassengerId"
MODEL_INPUTS = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
HOLDOUT_SCHEMA = StructType(
    [
        StructField("PassengerId", LongType()),
        StructField("Pclass", IntegerType()),
        StructField("Name", StringType()),
        StructField("Sex", StringType()),
        StructField("Age", DoubleType()),
        StructField("SibSp", IntegerType()),
        StructField("Parch", IntegerType()),
        StructField("Ticket", StringType()),
        StructField("Fare", DoubleType()),
        StructField("Cabin", StringType()),
        StructField("Embarked", StringType()),
    ]
)


def start_scoring(
    spark: SparkSession,
    landing: str,
    stages: str,
    model: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one prediction per new passenger number to ``table``.

    The fitted stages and model are loaded once; the stream keeps the passenger numbers
    it has scored in its state store, so a repeated row yields no second prediction.
    """
    fm = FeatureModel.load(spark, stages)
    lm = LinearModel.load(spark, model)
    rows: DataFrame = spark.readStream.schema(HOLDOUT_SCHEMA).parquet(landing)
    complete = prepare.drop_missing_rows(rows, [KEY] + MODEL_INPUTS).dropDuplicates([KEY])
    feats = fm.transform(complete, keep=[KEY])
    preds = feats.select(KEY, lm.probability("pcs").alias("probability"), lm.prediction("pcs").alias("prediction"))
    writer = preds.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", table).option("checkpointLocation", checkpoint).queryName("score_holdout")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
