"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are compared by whole-number inner products.  To score only few pairs, every vector is
rotated and kept as one-bit codes, each with the alignment between the code and what it stands
for: the first code takes the signs of the rotated vector, each further one those of what is then
left, rotated anew.
Counting equal bits estimates an inner product, and what no code covers bounds the error by the
Cauchy-Schwarz inequality.  So every pair has an interval that certainly holds its score; pairs
whose interval can't reach the result are dropped and all others are scored exactly.

Anchors meet all rows in blocks of a fixed size, dealt by a hash of the row's number, so no label,
however frequent, makes a block larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import written

#: One-bit codes per vector.  One alone leaves intervals of over half a vector's length.
CODES = 5
#: Bits to which an anchor's components are rounded for counting.
PLANES = 7
#: Rows and anchors that meet in one block.
ROWS, ANCHORS = 8192, 512
_CODED = "id long, label string, vector array<long>, bits binary, alignments array<double>, rest double"


def _width(length: int) -> int:
    """The power of two that holds ``length`` components, 64 at least."""
    return max(64, 1 << max(0, length - 1).bit_length())


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotated(vectors: np.ndarray, turn: int) -> np.ndarray:
    """One of several fixed rotations: signs flipped at random and a Hadamard transform."""
    width = vectors.shape[1]
    out = vectors * np.random.RandomState(turn).choice([-1.0, 1.0], width)
    step = 1
    while step < width:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        step *= 2
    return out / np.sqrt(width)


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Batches of id, label and vector with the vectors' codes, their alignments, and the length
    that the codes leave."""
    for b in batches:
        rest, bits, alignments = _vectors(b.column(2), width), [], []
        for turn in range(CODES):
            rest = _rotated(rest, turn)
            positive = rest >= 0
            aligned = np.abs(rest).mean(axis=1)
            rest -= np.where(positive, aligned[:, None], -aligned[:, None])
            bits.append(_packed(positive))
            alignments.append(aligned)
        codes = np.stack(bits, axis=1)
        made = [
            pa.array([c.tobytes() for c in codes], pa.binary()),
            pa.FixedSizeListArray.from_arrays(pa.array(np.stack(alignments, axis=1).ravel()), CODES).cast(pa.list_(pa.float64())),
            pa.array(np.linalg.norm(rest, axis=1)),
        ]
        yield pa.RecordBatch.from_arrays([*b.columns, *made], [*b.schema.names, "bits", "alignments", "rest"])


class _Anchors:
    """Anchors with their components in each rotation, rounded and cut into planes of one bit."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _vectors(table["vector"], width)
        self.length = np.linalg.norm(self.vectors, axis=1)
        planes, units, sums, lost = [], [], [], []
        half, turned = 1 << (PLANES - 1), self.vectors
        for turn in range(CODES):
            turned = _rotated(turned, turn)
            unit = np.maximum(np.abs(turned).max(axis=1, initial=0) / (half - 1), 1e-9)[:, None]
            rounded = np.round(turned / unit).astype(np.int64)
            planes.append(np.stack([_packed((rounded + half) >> p & 1 > 0) for p in range(PLANES)], axis=1))
            units.append(unit[:, 0])
            sums.append((rounded + half).sum(axis=1))
            lost.append(np.linalg.norm(turned - rounded * unit, axis=1))
        self.planes, self.units, self.sums, self.lost = (np.stack(x, axis=1) for x in (planes, units, sums, lost))


class _Rows:
    """Rows of a block, ready to be compared with one anchor after another."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> None:
        self.ids, self.vectors, self.rest = ids, vectors, rest
        #: Per code, word and row; and per code and row.
        self.bits, self.alignments = np.ascontiguousarray(bits), np.ascontiguousarray(alignments)
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int32)

    @classmethod
    def read(cls, table: pa.Table, width: int) -> _Rows:
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), CODES, -1)
        alignments = table["alignments"].combine_chunks().flatten().to_numpy().reshape(-1, CODES)
        vectors = _vectors(table["vector"], width)
        return cls(table["id"].to_numpy(), vectors, bits.transpose(1, 2, 0), alignments.T, table["rest"].to_numpy())

    def only(self, which: np.ndarray) -> _Rows:
        return _Rows(self.ids[which], self.vectors[which], self.bits[:, :, which], self.alignments[:, which], self.rest[which])

    def intervals(self, anchors: _Anchors, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with anchor ``i``; none with itself."""
        width, half = self.vectors.shape[1], 1 << (PLANES - 1)
        middle, reach = np.zeros(len(self.ids)), self.rest * anchors.length[i]
        for turn in range(CODES):
            equal = np.zeros(len(self.ids), np.int32)
            for plane, words in enumerate(anchors.planes[i, turn]):
                for held, word in zip(self.bits[turn], words, strict=True):
                    equal += np.left_shift(np.bitwise_count(held & word), plane, dtype=np.int32)
            # The sum of the rounded components, each with the sign that the code gives it.
            signed = 2 * (equal - half * self.ones[turn]) + (half * width - int(anchors.sums[i, turn]))
            middle += self.alignments[turn] * (signed * anchors.units[i, turn])
            reach += self.alignments[turn] * (np.sqrt(width) * anchors.lost[i, turn])
        reach += 1e-6 * (np.abs(middle) + reach) + 1e-6  # for rounding in floating point
        low, high = np.ceil(middle - reach), np.floor(middle + reach)
        low[self.ids == anchors.ids[i]] = high[self.ids == anchors.ids[i]] = -np.inf
        return low, high


def _at_least(values: np.ndarray, n: int) -> float:
    """The n-th greatest value; anything goes if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` greatest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, meet: Callable, schema: str) -> DataFrame:
    """``meet(anchors, rows)`` of every block of anchors with every block of rows."""
    row_blocks, anchor_blocks = max(1, -(-n_rows // ROWS)), max(1, -(-n_anchors // ANCHORS))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = anchors.select("*", own(anchor_blocks).alias("_a"), every(row_blocks).alias("_r"))
    held = rows.select("*", every(anchor_blocks).alias("_a"), own(row_blocks).alias("_r"))
    return asked.groupBy("_a", "_r").cogroup(held.groupBy("_a", "_r")).applyInArrow(meet, schema)


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns, strict=True)})


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label that score
    between ``least_percent`` and ``most_percent`` of that positive.

    A component x counts as ``floor(scale * x)`` and a score is the inner product of two vectors,
    all in whole numbers.  Higher scores come first, ties by smaller key.  Positives are the first
    ``positives`` other rows of the anchor's label.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null key or label, or a vector that is null or not finite throughout, take no part.
    Shorter vectors count as ending in zeros.  Of rows with the same key only one takes part, the
    first by label and vector.  An anchor without positives, or without negatives in the range,
    gives no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    usable = table.where(F.coalesce(F.col(key).isNotNull() & F.col(label).isNotNull() & finite, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("vector"), is_anchor.alias("asks"))
    once = F.row_number().over(Window.partitionBy("id").orderBy("label", "vector"))
    rows = written(rows.withColumn("_place", once).where(F.col("_place") == 1).drop("_place"), "vectors")
    n_rows, n_anchors, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = _width(longest or 0)
    coded = rows.select("id", "label", "vector").mapInArrow(lambda batches: encode_batches(batches, width), _CODED)
    coded = written(coded, "vector-codes")
    anchors = rows.where("asks").select("id", "label", "vector")

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        wanted, block, labels, found = _Anchors(asked, width), _Rows.read(held, width), held["label"].to_numpy(), []
        for name in np.unique(wanted.labels):
            same = block.only(labels == name)
            for i in np.flatnonzero(wanted.labels == name):
                low, high = same.intervals(wanted, i)
                left = np.flatnonzero((high >= _at_least(low, positives)) & (high > -np.inf))
                scores = same.vectors[left] @ wanted.vectors[i]
                best = _first(scores, same.ids[left], positives)
                found.append((np.full(len(best), wanted.ids[i]), same.ids[left[best]], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    near = _in_blocks(anchors, coded, n_anchors, n_rows, find_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id"))
    near = written(near.withColumn("_place", place).where(F.col("_place") <= positives).drop("_place"), "positives")
    # At most ``positives`` entries for each anchor.
    sought = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("_p"))
    sought = anchors.join(sought, "id").select("*", F.col("_p.positive_id").alias("positive_ids"), F.col("_p.positive_score").alias("positive_scores")).drop("_p")

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        wanted, block, labels, found = _Anchors(asked, width), _Rows.read(held, width), held["label"].to_numpy(), []
        near_ids, near_scores = asked["positive_ids"].to_pylist(), asked["positive_scores"].to_pylist()
        for name in np.unique(wanted.labels):
            others = block.only(labels != name)
            for i in np.flatnonzero(wanted.labels == name):
                low, high = others.intervals(wanted, i)
                for positive, score in zip(near_ids[i], near_scores[i], strict=True):
                    least, most = -(-least_percent * score // 100), most_percent * score // 100
                    inside = low[(low >= least) & (high <= most)]
                    left = np.flatnonzero((high >= max(least, _at_least(inside, negatives))) & (low <= most))
                    scores = others.vectors[left] @ wanted.vectors[i]
                    fits = (scores >= least) & (scores <= most)
                    left, scores = left[fits], scores[fits]
                    best = _first(scores, others.ids[left], negatives)
                    n = len(best)
                    found.append((np.full(n, wanted.ids[i]), np.full(n, positive), others.ids[left[best]], np.full(n, score), scores[best]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _in_blocks(sought, coded, n_anchors, n_rows, find_negatives, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
