"""Packing documents into fixed-length training sequences with a controlled source mixture.

Each source is a queue of documents, read as one stream of tokens.  In every turn of a deficit
round-robin a queue earns credit in proportion to its target share, a window's length for all
queues together, and sends so many tokens, cutting documents where the credit ends.  Only the
fraction of a token that it couldn't send carries over.  So every window but the last is full and
holds the target shares, to within a few tokens.

What a queue has sent after any turn follows from its credit alone, so the schedule needs no
sequential pass, and deficits carry over windows and partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.staging import running_total, written
from tabwright.llm.tokenizing import DEFAULT_TOKENIZER, encoder_for
from tabwright.sources.tables import read_table

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, key: str, source: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """A written table: ``row`` (unique), key, source, ``doc_tokens`` and ``ids`` as bytes."""
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            encoder = encoder_for(tokenizer)
            sizes, held = [], []
            for ids in encoder.ids(b.column(3)):
                sizes.append(len(ids) + 1)
                held.append(np.append(ids, end_id).astype(encoder.id_type).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:3], pa.array(sizes, pa.int64()), pa.array(held, pa.binary())],
                ["row", "key", "queue", "doc_tokens", "ids"],
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("queue"),
        F.col(text).alias("text"),
    )
    schema = f"row long, key {kind}, queue string, doc_tokens long, ids binary"
    return written(rows.mapInArrow(encode, schema), "encoded")


def turns(first: int, n: int, credit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The turns that send tokens ``first`` to ``first + n`` of a queue, and where each one's part begins and ends."""
    if credit >= 1:
        turn = np.arange(int(first / credit), int((first + n) / credit) + 3)
        begin, end = np.floor((turn - 1) * credit), np.floor(turn * credit)
    else:  # most turns send nothing
        end = np.arange(first + 1, first + n + 1)
        begin, turn = end - 1, np.ceil(end / credit)
    begin, end = np.maximum(begin, first), np.minimum(end, first + n)
    sent = end > begin
    return turn[sent].astype(np.int64), begin[sent].astype(np.int64), end[sent].astype(np.int64)


def stream_positions(
    sizes: DataFrame, window: int, mixture: Mapping[str | None, float] | None = None
) -> DataFrame:
    """Where each document's parts lie in the packed stream: ``row`` and ``parts`` (start, length, position).

    ``sizes`` has row, key, queue and doc_tokens.  ``mixture`` gives a queue's target share;
    by default, and for queues it leaves out, that is the queue's share of all tokens.  Once a
    queue has sent everything, the others go on in their own proportions.
    """
    spark = sizes.sparkSession
    placed = running_total(sizes, ["queue", "key", "row"], "doc_tokens")
    queues = placed.groupBy("queue").agg(F.min("before").alias("_first"), F.sum("doc_tokens").alias("_tokens"))
    total = F.sum("_tokens").over(_everything())
    share = F.col("_tokens") / total
    if mixture:
        targets = spark.createDataFrame(list(mixture.items()), "target_queue string, target double")
        queues = queues.join(F.broadcast(targets), F.col("queue").eqNullSafe(F.col("target_queue")), "left")
        share = F.coalesce(F.col("target"), share)
    queues = queues.select(F.col("queue").alias("_queue"), "_first", (share * window).alias("_credit"))
    queued = placed.join(queues, F.col("queue").eqNullSafe(F.col("_queue"))).select(
        "row", "queue", (F.col("before") - F.col("_first")).alias("first"), "doc_tokens", "_credit"
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first = b.column(2).to_numpy()
            parts = [turns(*r) for r in zip(*(c.to_pylist() for c in b.columns[2:]), strict=True)]
            if not parts:
                continue
            of = np.repeat(np.arange(len(parts)), [len(t) for t, _, _ in parts])
            turn, begin, end = (np.concatenate(c) for c in zip(*parts, strict=True))
            made = [pa.array(x) for x in (turn, begin, begin - first[of], end - begin)]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(of)) for c in b.columns[:2]), *made], ["row", "queue", "turn", "place", "start", "length"]
            )

    parts = queued.mapInArrow(deal, "row long, queue string, turn long, place long, start long, length long")
    # The ranges are found by a first look at the rows, so the parts are made once and kept.
    parts = running_total(written(parts, "parts"), ["turn", "queue", "place"], "length", "position")
    return parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "position"))).alias("parts"))


def _everything():
    """All rows of a table that has a row per source."""
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def joined_parts(parts: list[dict]) -> list[tuple[int, int, int]]:
    """Start, end and position of a document's parts; parts that follow each other in the stream are one."""
    out: list[tuple[int, int, int]] = []
    for p in parts:
        start, at = p["start"], p["position"]
        if out and at - start == out[-1][2] - out[-1][0]:
            start, _, at = out.pop()
        out.append((start, p["start"] + p["length"], at))
    return out


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int = 1,
    window: int = 2048,
    mixture: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` ids; one row per piece of a document.

    A piece has the document's key, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (unsigned, of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (in the sequence, without
    gaps from 0).  Only the last sequence can be short.  A null text is a document of the end id
    alone; a null source is a queue of its own; repeated and null keys keep all their rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    table = encoded(docs, key, source, text, tokenizer, end_id)
    positions = stream_positions(table.drop("ids"), window, mixture)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple] = []
            keys = b.column(0).to_pylist()
            for k, n, held, parts in zip(keys, *(c.to_pylist() for c in b.columns[1:]), strict=True):
                ids = np.frombuffer(held, dtype="<u2" if len(held) == 2 * n else "<u4").astype("<u4")
                for start, end, at in joined_parts(parts):
                    while start < end:
                        sequence, offset = divmod(at, window)
                        length = min(end - start, window - offset)
                        out.append((k, start, length, zlib.crc32(ids[start : start + length]), n, sequence, offset))
                        start, at = start + length, at + length
            columns = zip(*out, strict=True) if out else [[]] * len(target)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, target.types, strict=True)], schema=target)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    key_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    target = pa.schema([(n, pa.int64() if i else key_type) for i, n in enumerate(names)])
    joined = table.join(positions, "row").select("key", "doc_tokens", "ids", "parts")
    return joined.mapInArrow(cut, f"`{key}` {kind}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2048 tokens."""
    return pack(read_table(spark, folder, "documents"))
