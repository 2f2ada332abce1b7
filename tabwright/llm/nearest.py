"""Approximate nearest neighbours over a neighbour graph.

The graph is built by NN-descent: a neighbour of a neighbour is likely a neighbour, so in each
round every vector introduces its neighbours (and those that count it as theirs) to each other,
and each keeps the closest it has met.  The first neighbours come from random hyperplanes:
vectors are ordered by which sides they lie on and compared within blocks of that order.
Queries then walk the graph greedily, always on from the closest vectors found so far.

Equal vectors are one node of the graph, so thousands of copies neither crowd out the other
neighbours nor meet each other in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import written
from tabwright.sources.tables import read_table

#: Vectors compared with each other in one block of a hyperplane order.
BLOCK = 512
EDGES = "node long, near long, distance float"


@dataclass(frozen=True)
class GraphSettings:
    """Neighbours kept per vector, hyperplane orders to start from, and rounds of introductions."""

    neighbours: int = 24
    orders: int = 4
    rounds: int = 3


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is there, finite in every part and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ok = F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return table.where(F.coalesce(ok, F.lit(False))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))


def _closest(edges: DataFrame, by: str, most: int) -> DataFrame:
    """The ``most`` closest rows of each ``by``; ties go to the smaller number.  Spark limits each
    group before the shuffle, too, so a vector that everybody knows costs no more than others."""
    other = "near" if by == "node" else "node"
    place = F.row_number().over(Window.partitionBy(by).orderBy("distance", other))
    return edges.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a small matrix; infinite from a row to itself."""
    norms = (x * x).sum(axis=1)
    out = np.maximum(norms[:, None] + norms - 2 * (x @ x.T), 0)
    np.fill_diagonal(out, np.inf)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _edges(node: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    made = [pa.array(node, pa.int64()), pa.array(near, pa.int64()), pa.array(distance.astype(np.float32))]
    return pa.RecordBatch.from_arrays(made, ["node", "near", "distance"])


def _first_neighbours(nodes: DataFrame, centre: np.ndarray, neighbours: int, seed: int) -> DataFrame:
    """Close pairs within blocks of one order of the vectors by sides of random hyperplanes."""
    planes = np.random.default_rng(seed).normal(size=(len(centre), 24)).astype(np.float32)
    bits = 1 << np.arange(23, -1, -1)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code = ((_matrix(b.column(1)) - centre) @ planes > 0) @ bits
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(code, pa.int64())], ["node", "vector", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, x = b.column(0).to_numpy(), _matrix(b.column(1))
            for part in np.array_split(np.arange(len(ids)), max(1, round(len(ids) / BLOCK))):
                if len(part) > 1:
                    d = _squares(x[part])
                    k = min(neighbours, len(part) - 1)
                    best = np.argpartition(d, k - 1, axis=1)[:, :k]
                    yield _edges(np.repeat(ids[part], k), ids[part][best].ravel(), np.take_along_axis(d, best, 1).ravel())

    coded = nodes.mapInArrow(side, "node long, vector array<float>, code long")
    return coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node").mapInArrow(compare, EDGES)


def _introduced(graph: DataFrame, nodes: DataFrame, neighbours: int) -> DataFrame:
    """Pairs of vectors that share a neighbour and are closer than the furthest either one keeps."""
    back = _closest(graph, "near", neighbours).select(F.col("near").alias("host"), F.col("node").alias("node"))
    guests = graph.select(F.col("node").alias("host"), F.col("near").alias("node")).union(back).distinct()
    reach = graph.groupBy("node").agg(F.max("distance").alias("reach"), F.count(F.lit(1)).alias("n"))
    reach = reach.select("node", F.when(F.col("n") >= neighbours, F.col("reach")).otherwise(float("inf")).alias("reach"))
    known = nodes.join(reach, "node").select("node", "vector", F.col("reach").cast("float").alias("reach"))
    met = guests.join(known, "node").select("host", "node", "reach", "vector")

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for b in batches:
            b = pa.concat_batches([held, b]) if held is not None else b
            hosts = b.column(0).to_numpy()
            cut = int(np.searchsorted(hosts, hosts[-1])) if len(hosts) else 0  # the last host may go on
            held = b.slice(cut)
            yield from meet(b.slice(0, cut))
        if held is not None:
            yield from meet(held)

    def meet(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not b.num_rows:
            return
        hosts, ids, reach = (b.column(i).to_numpy() for i in range(3))
        x = _matrix(b.column(3))
        found = []
        bounds = np.append(np.flatnonzero(np.append(True, hosts[1:] != hosts[:-1])), len(hosts))
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            d = _squares(x[i:j])
            near = np.nonzero(d < reach[i:j, None])
            found.append((ids[i:j][near[0]], ids[i:j][near[1]], d[near]))
        yield _edges(*(np.concatenate(c) for c in zip(*found, strict=True)))

    return met.repartition("host").sortWithinPartitions("host").mapInArrow(introduce, EDGES)


def neighbour_graph(nodes: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Each node's closest nodes found, with squared distances; ``nodes`` has node and vector."""
    k = settings.neighbours
    some = nodes.orderBy(F.xxhash64("node")).limit(1_000).select("vector").toArrow()["vector"]
    if not len(some):
        return nodes.sparkSession.createDataFrame([], EDGES)
    centre = np.median(np.array(some.to_pylist(), np.float32), axis=0)  # only balances the blocks
    edges = reduce(DataFrame.union, (_first_neighbours(nodes, centre, k, seed) for seed in range(settings.orders)))
    graph = written(_closest(_once(edges), "node", k), "neighbours")
    for _ in range(settings.rounds):
        graph = written(_closest(_once(graph.union(_introduced(graph, nodes, k))), "node", k), "neighbours")
    return graph


def _once(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "near").agg(F.min("distance").alias("distance"))


def _measured(pairs: DataFrame) -> DataFrame:
    """``query_id``, ``node`` and the Euclidean distance of ``sought`` and ``vector`` in double precision."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            gap = _matrix(b.column(2)).astype(float) - _matrix(b.column(3))
            distance = pa.array(np.sqrt((gap * gap).sum(axis=1)), pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns[:2], distance], ["query_id", "node", "distance"])

    return pairs.select("query_id", "node", "sought", "vector").mapInArrow(
        measure, "query_id long, node long, distance double"
    )


def search(
    table: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    settings: GraphSettings = GraphSettings(),
    steps: int = 5,
    beam: int = 400,
) -> DataFrame:
    """The ``k`` nearest other rows found for each row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance of the
    original vectors, in double precision); ties go to the smaller id.  Every usable row is in
    the graph.  Rows with a null key, or a vector that is null, zero or not finite throughout,
    take no part.  All vectors must have one length.  In each step the walk goes on from the
    ``beam`` closest nodes it has found.
    """
    rows = usable_vectors(table, key, vector)
    # Of equal vectors, the k + 1 smallest ids are all that any result can hold.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = written(rows.withColumn("place", place).where(F.col("place") <= k + 1), "vectors")
    firsts = copies.where(F.col("place") == 1).select(F.col("id").alias("node"), "vector")
    nodes = written(firsts, "nodes")
    graph = neighbour_graph(nodes, settings)
    members = copies.join(firsts, "vector").select("node", "id")

    queries = usable_vectors(table.where(is_query), key, vector).join(nodes, "vector")
    queries = written(queries.select(F.col("id").alias("query_id"), "node", F.col("vector").alias("sought")), "queries")
    # A query is a row of the table, so the walk starts at its own node.
    found = queries.select("query_id", "node", F.lit(0.0).cast("double").alias("distance"), F.lit(True).alias("open"))
    by_distance = Window.partitionBy("query_id").orderBy("distance", "node")
    for _ in range(steps):
        ahead = found.where("open").join(graph.select("node", "near"), "node").select("query_id", F.col("near").alias("node"))
        new = ahead.distinct().join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        measured = _measured(new.join(nodes, "node").join(queries.select("query_id", "sought"), "query_id"))
        both = found.withColumn("open", F.lit(False)).union(measured.withColumn("open", F.lit(True))).withColumn("_place", F.row_number().over(by_distance))
        found = written(both.where(F.col("_place") <= beam).drop("_place"), "found")
    results = found.join(members, "node").where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
