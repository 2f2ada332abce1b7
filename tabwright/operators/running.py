"""Running totals over a table of any size, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.session import fresh_path


def running_totals(df: DataFrame, groups: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the group's rows up to this one by ``order``.

    Rows are cut into ranges of ``order`` and written, so that the ranges hold if a task is
    repeated.  Each range is summed by itself and raised by the totals of the ranges before it,
    of which there is one row per range and group.  ``order`` should be unique in a group.
    """
    path = fresh_path(df.sparkSession, "ranges")
    df.repartitionByRange(order, *groups).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(*groups, "_range", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({v: F.sum(v).over(inside) for v in values}).join(shifts, [*groups, "_range"])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*df.columns)
