"""Written intermediate tables and distributed running totals.

A table written to the shared folder cuts the plan's lineage: a lost executor costs a re-read,
never a recomputation of the earlier steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[str], value: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are dealt out by ranges of ``order``, summed inside each range, and shifted by the
    totals of the ranges before it, so no task ever sees more than its own range.  Only one
    total per range reaches the driver.  ``order`` should be unique; tied rows keep any order.
    The result is a written table.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField(name, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for b in batches:
            v = b.column(b.schema.get_field_index(value)).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(v, dtype=np.int64)
            extra = [pa.array(np.full(len(v), part, np.int32)), pa.array(ends - v)]
            yield pa.RecordBatch.from_arrays([*b.columns, *extra], [*b.schema.names, "_part", name])
            total = int(ends[-1]) if len(v) else total

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = written(ranged.mapInArrow(add, schema), f"running-{name}")
    totals = local.groupBy("_part").agg(F.sum(value).alias("n")).orderBy("_part").collect()
    shifts, total = [], 0
    for row in totals:
        shifts.append((row["_part"], total))
        total += row["n"]
    spark: SparkSession = df.sparkSession
    shift = spark.createDataFrame(shifts, "_part int, _shift long")
    return (
        local.join(F.broadcast(shift), "_part")
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_part", "_shift")
    )
