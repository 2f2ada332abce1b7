"""Keyed Parquet tables to which updates are added without rewriting what is there.

Each update is a small part of its own, ``<path>/part=<n>-<attempt>``, and readers reduce the rows of
each key to one.  From time to time the parts are merged into one ``base=<n>-<attempt>``, which
stands for all parts up to ``n``; so reading stays cheap and writing costs no more than the update.
A folder counts once it holds Spark's ``_SUCCESS`` marker, so an attempt interrupted half-way is
ignored.  Adding the same update again changes nothing, which lets a restarted stream repeat its
last batch.  A table has one writer at a time.  Merged parts are left in place for readers that
still use them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import path_exists

_FOLDER = re.compile(r"^(part|base)=(\d+)-[0-9a-f]+$")


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with one row per ``key``.

    ``keep`` reduces rows with the same key to one whatever their order, for example to the newest
    by a time of its own; without it the latest update wins.  Merging starts after
    ``merge_after`` parts.
    """

    path: str
    key: tuple[str, ...]
    keep: Callable[[DataFrame], DataFrame] | None = None
    merge_after: int = 20

    def _committed(self, spark: SparkSession) -> tuple[int, str | None, dict[int, str]]:
        """The last number in use, the newest base, and the parts after it."""
        found: dict[str, dict[int, str]] = {"part": {}, "base": {}}
        if path_exists(spark, self.path):
            jvm = spark.sparkContext._jvm
            root = jvm.org.apache.hadoop.fs.Path(self.path)
            fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            for status in fs.listStatus(root):
                name = status.getPath().getName()
                m = _FOLDER.match(name)
                if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found[m.group(1)].setdefault(int(m.group(2)), f"{self.path}/{name}")
        covered = max(found["base"], default=-1)
        parts = {n: p for n, p in found["part"].items() if n > covered}
        return max(parts, default=covered), found["base"].get(covered), parts

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame | None:
        """The current row of every key, or None when nothing has been added yet.

        With ``only``, just the keys found there are read; other rows are dropped before any are reduced.
        """
        _, base, parts = self._committed(spark)
        folders = [*([base] if base else []), *parts.values()]
        if not folders:
            return None
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:part|base)=(\d+)-", 1).cast("int")
        rows = spark.read.parquet(*folders)
        columns = rows.columns
        if self.keep is None and len(folders) > 1:
            rows = rows.withColumn("_number", number)
        if only is not None:
            rows = rows.join(only.select(*self.key), [*self.key], "left_semi")
        if self.keep is not None:
            return self.keep(rows)
        if len(folders) == 1:
            return rows
        newest = F.max(F.struct("_number", *[c for c in columns if c not in self.key])).alias("_w")
        kept = rows.groupBy(*self.key).agg(newest)
        return kept.select(*[F.col(c) if c in self.key else F.col(f"_w.{c}").alias(c) for c in columns])

    def add(self, updates: DataFrame) -> None:
        """Write ``updates``, at most one row per key unless ``keep`` reduces them, as the next part."""
        spark = updates.sparkSession
        last, _, parts = self._committed(spark)
        updates.write.mode("errorifexists").parquet(f"{self.path}/part={last + 1}-{uuid.uuid4().hex[:12]}")
        if len(parts) + 1 >= self.merge_after:
            self.merge(spark)

    def merge(self, spark: SparkSession) -> None:
        """Write the current rows as a new base; the table's contents stay the same."""
        last, _, parts = self._committed(spark)
        if parts:
            self.read(spark).write.mode("errorifexists").parquet(f"{self.path}/base={last}-{uuid.uuid4().hex[:12]}")
