"""Column profiles and summaries, each one pass over the table.

Every profile computes all its columns in a single aggregate (partial aggregation on the
executors, one tiny shuffle) and turns the one-row result into a long table with
``inline``, so nothing but the summary leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.records import DECIMAL_NUMBER
from tabwright.operators.prepare import PERCENTILE_ACCURACY


def _long(row_df: DataFrame, rows: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*rows)))


def _alias(i: int, stat: str, prefix: str = "") -> str:
    return f"_{prefix}c{i}_{stat}"


Parts = tuple[list[Column], list[Column]]


def _namer(i: int, prefix: str):
    def name(stat: str) -> str:
        return _alias(i, stat, prefix)

    return name


def numeric_summary_parts(columns: Sequence[str], prefix: str = "") -> Parts:
    """Aggregates and output rows of describe_numeric, for sharing one pass."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        a = _namer(i, prefix)
        aggs += [F.count(x).alias(a("n")), F.avg(x).alias(a("mean")), F.stddev_samp(x).alias(a("sd")),
                 F.min(x).alias(a("min")), F.max(x).alias(a("max"))]
        rows.append(_summary_row(c, a))
    return aggs, rows


def text_summary_parts(columns: Sequence[str], prefix: str = "") -> Parts:
    """Aggregates and output rows of describe_string, for sharing one pass."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        s = F.col(c).cast("string")
        t = F.trim(s)
        num = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
        a = _namer(i, prefix)
        aggs += [F.count(s).alias(a("n")), F.avg(num).alias(a("mean")), F.stddev_samp(num).alias(a("sd")),
                 F.min(s).alias(a("min")), F.max(s).alias(a("max"))]
        rows.append(_summary_row(c, a))
    return aggs, rows


def _summary_row(column: str, a) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.col(a("n")).alias("count"),
        F.col(a("mean")).alias("mean"),
        F.col(a("sd")).alias("stddev"),
        F.col(a("min")).alias("min"),
        F.col(a("max")).alias("max"),
    )


def schema_parts(df: DataFrame, prefix: str = "") -> Parts:
    """Aggregates and output rows of schema_profile, for sharing one pass."""
    fields = df.schema.fields
    aggs = [F.count_if(F.col(f.name).isNull()).alias(_alias(i, "nulls", prefix)) for i, f in enumerate(fields)]
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col(_alias(i, "nulls", prefix)).alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return aggs, rows


def code_count_parts(expr: Column, codes: Sequence[int], name: str, prefix: str = "") -> Parts:
    """Rows per code of a recoded column whose codes are a fixed, known set."""
    aggs = [F.count_if(expr == F.lit(code)).alias(_alias(i, "k", prefix)) for i, code in enumerate(codes)]
    rows = [
        F.struct(F.lit(code).cast("int").alias(name), F.col(_alias(i, "k", prefix)).alias("count"))
        for i, code in enumerate(codes)
    ]
    return aggs, rows


def shared_profiles(df: DataFrame, parts: Mapping[str, Parts]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Several global profiles from one pass: all aggregates are computed together into one
    cached row, and each profile is read out of it.  Returns the profiles and the cached
    row (unpersist it when the profiles have been used)."""
    aggs = [a for part_aggs, _ in parts.values() for a in part_aggs]
    row = df.agg(*aggs).cache()
    return {name: row.select(F.inline(F.array(*rows))) for name, (_, rows) in parts.items()}, row


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns (nulls ignored)."""
    aggs, rows = numeric_summary_parts(columns)
    return _long(df.agg(*aggs), rows)


def describe_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count and binary-order min/max of text columns, plus the mean and sample stddev of
    the values that read as a decimal number once spaces are trimmed."""
    aggs, rows = text_summary_parts(columns)
    return _long(df.agg(*aggs), rows)


def describe_with_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """describe_numeric plus approximate quantiles (``p25``, ``p50``, ``p75`` by default)."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(_alias(i, "n")),
            F.avg(x).alias(_alias(i, "mean")),
            F.stddev_samp(x).alias(_alias(i, "sd")),
            F.min(x).alias(_alias(i, "min")),
            F.max(x).alias(_alias(i, "max")),
            F.percentile_approx(x, list(quantiles), accuracy).alias(_alias(i, "q")),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(_alias(i, "n")).alias("count"),
            F.col(_alias(i, "mean")).alias("mean"),
            F.col(_alias(i, "sd")).alias("stddev"),
            F.col(_alias(i, "min")).alias("min"),
            *[F.get(F.col(_alias(i, "q")), j).alias(n) for j, n in enumerate(names)],
            F.col(_alias(i, "max")).alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _long(df.agg(*aggs), rows)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """One row per column and quantile; each value is a value of the column whose rank is
    within ``n / accuracy`` of ``q * n`` (Greenwald-Khanna sketches, merged per partition)."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(quantiles), accuracy).alias(_alias(i, "q"))
        for i, c in enumerate(columns)
    ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(q)).alias("q"),
            F.get(F.col(_alias(i, "q")), j).alias("value"),
        )
        for i, c in enumerate(columns)
        for j, q in enumerate(quantiles)
    ]
    return _long(df.agg(*aggs), rows)


def approx_distinct(df: DataFrame, columns: Mapping[str, Column], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per named expression (HyperLogLog++ sketches).

    The values are stacked as ``(column_name, value)`` and one sketch is kept per name, so
    each task holds one sketch per column and ships one partial row per column.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("string").alias("value")) for n, e in columns.items()])
        ).alias("p")
    ).select("p.column_name", "p.value")
    return stacked.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct"))


def column_mean(df: DataFrame, column: str, name: str = "mean") -> DataFrame:
    """The mean of a column ignoring nulls, and how many values it averages."""
    x = F.col(column).cast("double")
    return df.agg(F.avg(x).alias(name), F.count(x).alias("non_null"))


def value_counts(df: DataFrame, column: str | Column, name: str | None = None) -> DataFrame:
    """Rows per non-null value of a column or expression."""
    c = F.col(column) if isinstance(column, str) else column
    label = name or (column if isinstance(column, str) else "value")
    return df.select(c.alias(label)).where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("count")
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows with a non-zero label (positive) and with a zero label (negative)."""
    return df.agg(
        F.count_if(F.col(label) != 0).alias("positive"),
        F.count_if(F.col(label) == 0).alias("negative"),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Each column's position, name, SQL type, declared nullability and null count."""
    aggs, rows = schema_parts(df)
    return _long(df.agg(*aggs), rows)


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a per-partition top-n, then one small merge)."""
    return df.orderBy(*order_by).limit(n)


def rate_by_group(df: DataFrame, keys: Sequence[str], label: str, positive: object = 1) -> DataFrame:
    """Rows, positives and their ratio per group."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(label) == F.lit(positive)).alias("survivors"),
        )
        .withColumn("rate", F.col("survivors") / F.col("rows"))
    )
