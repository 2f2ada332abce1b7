"""Projection, missing values, imputation, labels and row de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Rank accuracy of approximate percentiles: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is present (the predicate is pushed into the scan)."""
    return df.where(F.col(column).isNotNull())


def present(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null, nor NaN for floating-point columns.

    Written as plain ``IS NOT NULL`` predicates so they reach the Parquet scan and let the
    optimizer turn an outer join followed by this filter into an inner join.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in columns:
        conds.append(F.col(c).isNotNull())
        if isinstance(types.get(c), (DoubleType, FloatType)):
            conds.append(~F.isnan(F.col(c)))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_missing_rows(df: DataFrame, columns: Sequence[str], project: bool = True) -> DataFrame:
    """Drop rows with a null or NaN among ``columns``; optionally project to them."""
    kept = df.where(present(df, columns))
    return kept.select(*columns) if project else kept


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in floating-point columns) by fixed values per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c, v in values.items():
        missing = F.col(c).isNull()
        if isinstance(types.get(c), (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(c))
        fills[c] = F.when(missing, F.lit(v).cast(types[c])).otherwise(F.col(c))
    return df.withColumns(fills)


def fit_fill_values(
    df: DataFrame, strategies: Mapping[str, str], accuracy: int = PERCENTILE_ACCURACY
) -> dict[str, object]:
    """Learn one fill value per column: ``mean``, ``median`` (approximate) or ``mode``.

    Means and medians come from one aggregate over the table; each mode from a grouped
    count reduced to its top row, ties going to the smaller value.  Only the fitted
    scalars reach the driver.
    """
    out: dict[str, object] = {}
    numeric = {c: s for c, s in strategies.items() if s in ("mean", "median")}
    if numeric:
        aggs = []
        for c, s in numeric.items():
            x = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            if s == "mean":
                aggs.append(F.avg(x).alias(c))
            else:
                aggs.append(F.percentile_approx(x, 0.5, accuracy).alias(c))
        row = df.agg(*aggs).first()
        out.update({c: row[c] for c in numeric})
    for c, s in strategies.items():
        if s == "mode":
            top = (
                df.where(F.col(c).isNotNull())
                .groupBy(c)
                .count()
                .orderBy(F.col("count").desc(), F.col(c).asc())
                .first()
            )
            out[c] = None if top is None else top[c]
        elif s not in ("mean", "median"):
            raise ValueError(f"unknown fill strategy {s!r} for column {c}")
    return out


def extract_label(df: DataFrame, label: str, key: str, name: str = "Label") -> DataFrame:
    """Project the key and the label as a double column."""
    return df.select(key, F.col(label).cast("double").alias(name))


def attach_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key`` with a single key column in the result.

    No broadcast is forced: label tables grow with the data, and adaptive execution picks
    a broadcast only when the measured side is small.
    """
    return df.join(labels, on=key, how="left")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns compared, nulls equal to nulls)."""
    return df.dropDuplicates()


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur with two or more distinct versions of their row.

    Two partial-then-final aggregates: copies of a row collapse on the executors before
    the first shuffle (keyed by the whole row), and each task sends one partial row per key
    to the second.  A key holding a large share of the rows therefore never gathers its
    rows in one task.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    count_name: str | None = None,
) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, whatever order rows arrived in.

    ``max(struct(order..., values...))`` keeps the whole winning row in one partial and
    final aggregate (map-side combined), so a hot key never gathers its rows in one task.
    Ties on ``order`` go to the larger ``values``.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(values)])
    aggs = [F.max(packed).alias("_w")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_w.{c}").alias(c) for c in list(values) + list(order)]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def label_splits(frames: Mapping[str, DataFrame], columns: Sequence[str], split_col: str = "split") -> DataFrame:
    """Stack several tables into one with a ``split`` column; absent columns become null."""
    parts = []
    for name, frame in frames.items():
        present_cols = set(frame.columns)
        parts.append(
            frame.select(
                F.lit(name).alias(split_col),
                *[F.col(c) if c in present_cols else F.lit(None).alias(c) for c in columns],
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
