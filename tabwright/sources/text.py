"""Raw text lines in, comma-separated text lines out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.session import fresh_path

# Hadoop decompresses files with these endings, so their size says nothing about their text.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` as ``(file_name, line_no, value)`` rows.

    ``file_name`` is the base name and ``line_no`` counts from 1 in each file.  Lines end at a
    line feed, and a carriage return before it belongs to the line end; a lone carriage return is
    text.  A final line feed ends the last line rather than starting an empty one.

    Files are split across tasks whatever their size.  Each split's lines are consecutive in
    its task, so a line's number is the count of lines in the file's earlier splits plus its
    position inside its split.  The counts, one row per split, are written to the shared folder
    first: Spark then knows their size and broadcasts them as long as they are small.

    The line reader drops a byte-order mark at the start of a file.  What the file's size exceeds
    its lines by tells whether there was one, and the mark is put back on the first line (not
    for compressed files).
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    file = Window.partitionBy("_path")
    before = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Bytes in the file beyond its lines and one line feed for each: 3 for a mark, -1 for a last
    # line without a line feed.
    beyond = F.col("_size") - F.sum("_bytes").over(file) - F.sum("_n").over(file)
    plain = ~F.col("_path").rlike(COMPRESSED)
    splits = (
        lines.groupBy("_path", "_block", "_size")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.octet_length("value")).alias("_bytes"),
            F.min("_pos").alias("_first"),
        )
        .select(
            "_path",
            "_block",
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
            (plain & beyond.isin(2, 3)).alias("_marked"),
            F.when(plain & beyond.isin(-1, 2), F.sum("_n").over(file)).alias("_open"),
        )
    )
    counts = fresh_path(spark, "line_counts")
    splits.write.parquet(counts)
    splits = spark.read.schema(splits.schema).parquet(counts)
    line_no = F.col("_pos") + F.col("_shift")
    # The last line keeps its carriage return when no line feed follows.
    ended = F.col("value").endswith("\r") & ~line_no.eqNullSafe(F.col("_open"))
    text = F.when(ended, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    marked = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), text)).otherwise(text)
    return lines.join(splits, ["_path", "_block"]).select(
        "file_name", line_no.cast("int").alias("line_no"), marked.alias("value")
    )


def _csv_field(c: Column) -> Column:
    """Render one value as a CSV field: quoted when it holds a comma, quote or line break."""
    text = c.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit("null"))


def render_csv_line(columns: Sequence[str | Column], sep: str = ",") -> Column:
    """One text line per row: the columns' values joined by ``sep``, nulls spelled null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[_csv_field(c) for c in cols]).alias("line")


def write_lines(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write every row of ``df`` as one comma-separated text line (nulls as ``null``)."""
    cols = list(columns) if columns is not None else df.columns
    df.select(render_csv_line(cols)).write.mode("errorifexists").text(path)
