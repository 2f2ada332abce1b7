"""Parquet tables named by a folder and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_table_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its storage order as columns ``_file`` and ``_row``.

    ``_row`` is the row's position inside its Parquet file, so ``(_file, _row)`` orders
    rows as they were written (arrival order for append-only tables) without a shuffle.
    """
    return spark.read.parquet(table_path(folder, name)).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
