"""Per-key sums and means of integer values.

Sums are taken in 64 bits (a 32-bit input never wraps) and integral results truncate
towards zero (SQL ``div``).  Spark combines the ``(sum, count)`` pair on each executor
before the shuffle, so a key holding a large share of the rows costs one partial row per
task, not one task holding all of the key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum64(value: str) -> Column:
    return F.sum(F.col(value).cast("bigint"))


def _trunc_div(numerator: str, denominator: str | int) -> Column:
    """``numerator div denominator`` on columns already computed; null when either is
    null or the denominator is 0."""
    d = str(int(denominator)) if isinstance(denominator, int) else f"`{denominator}`"
    return F.expr(f"CASE WHEN {d} <> 0 THEN `{numerator}` div {d} END").cast("bigint")


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """64-bit sum of the non-null values of each key (null when all are null)."""
    return df.groupBy(key).agg(_sum64(value).alias(name))


def scaled_sum_by_key(
    df: DataFrame, key: str, value: str, divisor: int = 2, name: str = "scaled"
) -> DataFrame:
    """Each key's 64-bit sum divided by ``divisor``, truncated towards zero."""
    return df.groupBy(key).agg(_sum64(value).alias("_s")).select(
        key, _trunc_div("_s", divisor).alias(name)
    )


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: ``n`` non-null values, the truncated integer mean and the exact mean."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.col(value)).alias("n"),
            _sum64(value).alias("_s"),
            F.avg(F.col(value).cast("double")).alias("mean"),
        )
        .select(key, "n", _trunc_div("_s", "n").alias("mean_trunc"), "mean")
    )


def average_per_key(df: DataFrame, key: str, value: str, divisor: int = 2) -> DataFrame:
    """Per key: the sum divided by ``divisor`` and the true integer mean, both truncated."""
    return (
        df.groupBy(key)
        .agg(F.count(F.col(value)).alias("_n"), _sum64(value).alias("_s"))
        .select(
            key,
            _trunc_div("_s", divisor).alias("sum_half"),
            _trunc_div("_s", "_n").alias("mean_trunc"),
        )
    )
