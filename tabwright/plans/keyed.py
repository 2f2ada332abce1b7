"""Jobs over the key/value pairs: per-key sums, scaled sums and means, and text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import keyed
from tabwright.plans.common import key_values, write_parquet
from tabwright.session import fresh_path
from tabwright.sources.text import write_lines

SUM_BY_KEY_SQL = "SELECT key, CAST(SUM(value) AS BIGINT) AS total FROM key_values GROUP BY key"


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sum of each key's values."""
    return keyed.sum_by_key(key_values(spark, folder), "key", "value")


SCALED_SUM_BY_KEY_SQL = """
SELECT key, CAST(TRUNC(SUM(value) / 2) AS BIGINT) AS scaled FROM key_values GROUP BY key
"""


def scaled_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's sum divided by 2, truncated towards zero."""
    return keyed.scaled_sum_by_key(key_values(spark, folder), "key", "value", divisor=2)


MEAN_BY_KEY_SQL = """
SELECT key, COUNT(value) AS n,
       CASE WHEN COUNT(value) > 0 THEN CAST(TRUNC(SUM(value) / COUNT(value)) AS BIGINT) END AS mean_trunc,
       AVG(value) AS mean
FROM key_values GROUP BY key
"""


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: non-null count, truncated integer mean and exact mean."""
    return keyed.mean_by_key(key_values(spark, folder), "key", "value")


AVERAGE_PER_KEY_SQL = """
SELECT key, CAST(TRUNC(SUM(value) / 2) AS BIGINT) AS sum_half,
       CASE WHEN COUNT(value) > 0 THEN CAST(TRUNC(SUM(value) / COUNT(value)) AS BIGINT) END AS mean_trunc
FROM key_values GROUP BY key
"""


def average_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the halved sum and the true truncated mean, written as text lines.

    The aggregate is written once as Parquet; the text lines are rendered from that
    written table, which is also what the job returns.
    """
    out = fresh_path(spark, "average_per_key")
    write_parquet(keyed.average_per_key(key_values(spark, folder), "key", "value"), f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_lines(result, f"{out}/lines", ["key", "sum_half", "mean_trunc"])
    return result


TEXT_SINK_SQL = """
SELECT CASE WHEN regexp_matches(key, '[,"' || chr(13) || chr(10) || ']')
            THEN '"' || replace(key, '"', '""') || '"' ELSE COALESCE(key, 'null') END
       || ',' || COALESCE(CAST(value AS VARCHAR), 'null') AS line
FROM key_values
"""


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every key/value row written as one text line; returns the lines read back."""
    out = fresh_path(spark, "text_sink")
    write_lines(key_values(spark, folder), out, ["key", "value"])
    return spark.read.text(out).withColumnRenamed("value", "line")

