"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.staging import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every linked node.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs every node's larger neighbours,
    then its smaller ones, on the smallest node it knows, until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.  A node with very many links is
    aggregated before the shuffle and split in the join.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = larger.union(least.where("least < u").select("u", "least")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        smaller = large.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = written(smaller.union(least.select("u", "least")).distinct(), "links")
