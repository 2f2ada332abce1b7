"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(labelled: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all of a rarer one; picked by a hash of the key.

    One pass counts the labels and reads no text; the filter keeps each label's share, so the
    expected size is bounded whatever the table holds.  There is one share per label, so the shares
    go to every task and the rows stay where they are.
    """
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    shares = sizes.select(F.col(label).alias("_label"), F.least(F.lit(1.0), per_label / F.col("_n")).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(F.broadcast(shares), labelled[label] == F.col("_label")).where(place < F.col("_share")).drop("_label", "_share")
