"""Removing passages that occur more than once anywhere in the corpus.

A longest-previous-factor array tells, for each position of a text, how long a match begins there
that also begins earlier.  It follows from suffix order: equal beginnings lie side by side, and
the previous smaller positions among them are the earlier matches.  Only factors of at least
``length`` bytes matter here, so positions are ordered by a fingerprint of their next ``length``
bytes, which puts equal ones side by side just the same and takes one sort.

No machine holds the whole corpus, so the order is built in parts that can't miss a match:

1. Every window of ``length`` bytes has a lowest hash among the shorter grams in it.  Equal windows
   have equal ones.  Consecutive windows mostly share it, so a text has few runs.
2. Runs whose gram occurs nowhere else hold no repeated window.  They are most of the corpus.
3. The text of the other runs meets by gram, and each task orders what it gets.
4. A gram of very many runs is dealt out to several tasks.  Each settles the repeats within its
   share and passes on one fingerprint for every distinct window, which meet by fingerprint.

Passages can also be measured in words.  The hashes of a text's words then take the place of its
bytes in all of this, and white space makes no difference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.staging import written
from tabwright.llm.text_arrays import Words, byte_runs, split_words, window_hashes
from tabwright.sources.tables import read_table

LENGTH = 400
#: Bytes of the grams whose hashes choose where windows meet.
GRAM = 160
#: The same for passages measured in words.
GRAM_WORDS = 20
#: Runs of one gram that go to one task.
SHARE = 2_000
#: Bytes of runs ordered at once.
POOL_BYTES = 2 << 20

SPANS = "row long, begin int, stop int"
LEFT_OVER = "fingerprint long, key long, row long, start int, n int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one lowest gram hash: text number, first and last start in the text,
    the hash, and whether the text has that gram twice."""
    hashes = window_hashes(data, gram)
    lowest = _lowest(hashes, length - gram + 1)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(lowest)]
    whole = np.arange(len(lowest)) + length <= bounds[1:][text]
    new = np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new & whole)
    after = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
    values, owner = lowest[first], text[first]
    # Positions whose gram is the lowest of some run: nearly all others fall through a small table.
    table = np.zeros(1 << 20, bool)
    table[values & np.uint64((1 << 20) - 1)] = True
    at = np.flatnonzero(table[hashes & np.uint64((1 << 20) - 1)])
    in_text = np.searchsorted(bounds, at, side="right") - 1
    order = np.lexsort((in_text, hashes[at]))
    h, t = hashes[at][order], in_text[order]
    again = np.unique(h[1:][(h[1:] == h[:-1]) & (t[1:] == t[:-1])])
    return owner, first - bounds[owner], after - bounds[owner], values, np.isin(values, again)


def _words(held: bytes) -> Words:
    return split_words(np.frombuffer(held, np.uint8), np.array([0, len(held)]))


def _row_id(key: str, text: str) -> F.Column:
    """Tells rows apart; rows that are equal in key and text share it, and their fate."""
    return F.xxhash64(F.col(key), F.col(text))


def repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = True,
    runs_per_task: int = SHARE, by_words: bool = False,
) -> DataFrame:
    """``row`` and the byte spans ``begin`` to ``stop`` covered by repeated passages; spans may overlap.

    A passage is any string of ``length`` bytes that begins at two places, in one text or in two.
    With ``by_words`` it is any ``length`` successive words, and spans count words.
    With ``keep_first`` its occurrence in the smallest key, and there the first, isn't reported.
    A gram with more than ``runs_per_task`` runs is dealt out; that changes no result.
    """
    gram = min(GRAM_WORDS if by_words else GRAM, length // 2)
    unit = np.dtype(np.uint64 if by_words else np.uint8)
    rows = docs.select(_row_id(key, text).alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_numpy()
            for at, data, bounds in byte_runs(b.column(1)):
                if by_words:
                    words = split_words(data, bounds)
                    data, bounds = words.hashes, words.bounds
                if len(data) < length:
                    continue
                owner, first, last, value, twice = _runs(data, bounds, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[at + owner]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                        pa.array(value.view(np.int64)), pa.array(twice),
                    ],
                    ["row", "first", "last", "gram", "twice"],
                )

    runs = written(rows.select("row", "text").mapInArrow(find, "row long, first int, last int, gram long, twice boolean"), "runs")
    often = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    run = F.struct("first", "last", "gram", "n")
    # Bounded by a text's own length.
    wanted = runs.drop("twice").join(often.drop("twice"), "gram").groupBy("row").agg(F.collect_list(run).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "share", "n", "key", "row", "first", "bytes"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for b in batches:
            out, size = [], 0
            for row, key_, text_, found in zip(*(c.to_pylist() for c in b.columns), strict=True):
                held = text_.encode()
                held = _words(held).hashes.tobytes() if by_words else held
                for r in found:
                    share = row % -(-r["n"] // runs_per_task)
                    part = held[r["first"] * unit.itemsize : (r["last"] + length) * unit.itemsize]
                    out.append((r["gram"], share, r["n"], key_, row, r["first"], part))
                    size += len(part)
                if size > POOL_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)

    met = rows.join(wanted, "row").select("row", "key", "text", "runs").mapInArrow(
        cut, "gram long, share int, n long, key long, row long, first int, bytes binary"
    )
    met = met.repartition("gram", "share").sortWithinPartitions("gram", "share")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size, last = 0, None
        for b in batches:
            for r in b.to_pylist():
                group = (r["gram"], r["share"])
                if size > POOL_BYTES and group != last:
                    yield _settled(held, length, keep_first, runs_per_task, unit)
                    held, size = [], 0
                held.append(r)
                size += len(r["bytes"])
                last = group
        if held:
            yield _settled(held, length, keep_first, runs_per_task, unit)

    settled = written(met.mapInArrow(settle, f"{SPANS}, {LEFT_OVER.replace('row long, ', '')}"), "settled")
    here = settled.where("begin is not null").select("row", "begin", "stop")
    open_ = settled.where("begin is null")
    place = F.struct(F.col("key").isNotNull().alias("keyed"), "key", "row", "start")
    seen = open_.groupBy("fingerprint").agg(F.sum("n").alias("total"), F.min(place).alias("earliest")).where("total > 1")
    elsewhere = open_.join(seen, "fingerprint")
    if keep_first:
        elsewhere = elsewhere.where(place != F.col("earliest"))
    return here.union(elsewhere.select("row", F.col("start").alias("begin"), (F.col("start") + length).alias("stop")))


def _settled(runs: list[dict], length: int, keep_first: bool, runs_per_task: int, unit: np.dtype) -> pa.RecordBatch:
    """Spans of windows with an equal among ``runs``; of shared-out grams also what is left open."""
    runs.sort(key=lambda r: (r["key"] is not None, r["key"] or 0, r["row"], r["first"]))
    data = np.frombuffer(b"".join(r["bytes"] for r in runs), unit)
    sizes = np.array([len(r["bytes"]) // unit.itemsize for r in runs])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    prints = window_hashes(data, length)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, ends, strict=True)])
    of = np.repeat(np.arange(len(runs)), sizes - length + 1)
    # Positions stay in corpus order among equals, so the first of each is the earliest match.
    order = np.argsort(prints[starts], kind="stable")
    value = prints[starts][order]
    first = np.append(True, value[1:] != value[:-1])
    alone = first & np.append(first[1:], True)
    repeated, opens = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    repeated[order] = ~first if keep_first else ~alone
    opens[order] = first
    count = np.ones(len(starts), np.int32)
    count[order[first & ~alone]] = 2
    shared = np.array([r["n"] > runs_per_task for r in runs])
    opens &= shared[of]

    rows = np.array([r["row"] for r in runs])
    offset = np.array([r["first"] for r in runs]) - begins
    new = np.append(True, (starts[1:] != starts[:-1] + 1) | ~repeated[:-1])[: len(starts)] & repeated
    stop = np.append(new[1:] | ~repeated[1:] | (of[1:] != of[:-1]), True)[: len(starts)] & repeated
    new |= repeated & np.append(True, of[1:] != of[:-1])[: len(starts)]
    a, b = np.flatnonzero(new), np.flatnonzero(stop)
    o = np.flatnonzero(opens)
    keys = [runs[i]["key"] for i in of[o]]
    n, m = len(a), len(o)
    columns = [
        pa.array(np.concatenate([rows[of[a]], rows[of[o]]])),
        pa.concat_arrays([pa.array((starts[a] + offset[of[a]]).astype(np.int32)), pa.nulls(m, pa.int32())]),
        pa.concat_arrays([pa.array((starts[b] + offset[of[b]] + length).astype(np.int32)), pa.nulls(m, pa.int32())]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(prints[starts[o]].view(np.int64))]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(keys, pa.int64())]),
        pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array((starts[o] + offset[of[o]]).astype(np.int32))]),
        pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(count[o])]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["row", "begin", "stop", "fingerprint", "key", "start", "n"])


def _with_spans(docs: DataFrame, key: str, text: str, length: int, keep_first: bool, by_words: bool = False) -> DataFrame:
    """``docs`` with ``_spans``, the repeated spans of each row's text, or null."""
    spans = repeated_spans(docs, key, text, length, keep_first, by_words=by_words)
    per_row = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("begin", "stop")).alias("_spans"))
    return docs.join(written(per_row, "spans"), _row_id(key, text) == F.col("_row"), "left").drop("_row")


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, stop in sorted((s["begin"], s["stop"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((begin, stop))
    return out


def _in_bytes(held: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of bytes, each with the white space up to the next word."""
    starts = _words(held).starts.tolist()
    starts = [0, *starts[1:], len(held)]
    return [(starts[a], starts[b]) for a, b in spans]


def _rest(held: bytes, spans: list[tuple[int, int]]) -> bytes:
    cuts = [0, *(x for s in spans for x in s), len(held)]
    return b"".join(held[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, by_words: bool = False
) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``; the first copy stays.

    A passage has ``length`` bytes or more, or with ``by_words`` so many words.
    A character that a cut would split goes with it.  Null, empty and short texts stay as they are;
    rows equal in key and text are treated alike; every row stays, if need be with an empty text.
    """
    spanned = _with_spans(docs, key, text, length, keep_first=True, by_words=by_words)
    at, names = spanned.columns.index(text), docs.columns

    def cleaned(held: bytes, spans: list[tuple[int, int]]) -> str:
        return _rest(held, _in_bytes(held, spans) if by_words else spans).decode("utf-8", "ignore")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [
                cleaned(t.encode(), _merged(s)) if s else t
                for t, s in zip(b.column(at).to_pylist(), b.column(b.num_columns - 1).to_pylist(), strict=True)
            ]
            columns = [*b.columns[:at], pa.array(texts, pa.string()), *b.columns[at + 1 : -1]]
            yield pa.RecordBatch.from_arrays(columns, names)

    return spanned.mapInArrow(clean, docs.schema)


def repeat_report(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """What would remain of each text without any copy of repeated passages, the first included.

    Per row: key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``.
    A null text counts as empty.
    """
    kind = docs.schema[key].dataType.simpleString()
    spanned = _with_spans(docs.select(key, text), key, text, length, keep_first=False)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for t, s in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                held, spans = (t or "").encode(), _merged(s)
                rest = _rest(held, spans)
                out.append((len(held), len(held) - len(rest), len(spans), hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], t) for t in (*[pa.int64()] * 3, pa.string())]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return spanned.mapInArrow(report, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated somewhere in the corpus."""
    return repeat_report(read_table(spark, folder, "documents"))
