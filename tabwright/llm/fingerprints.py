"""Short fingerprints of texts whose likeness falls with the edits between the texts.

A randomised embedding turns edit distance into Hamming distance: a walk goes over the characters
and, at each step, a random function of the step and the character decides whether to move on or
to stay.  All texts share that function, so two walks take the same way over equal characters and
soon meet again behind an edit.  A fingerprint samples the characters met at random steps, one hex
digit each.  The steps are drawn so that texts of similar length share most of them.

Groups of neighbouring digits are bands: texts that agree in a band are candidates, and the whole
fingerprints then decide.  Texts with equal fingerprints are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.text_arrays import spread

#: Digits of a fingerprint, and digits of one band.
DIGITS = 256
BAND = 8
#: Characters per walk: a longer text is walked in parts, each from the same start.
WALK = 2048
#: Characters walked at once.
RUN = 8 << 20
_U = np.uint64
_END = 255


def _random(*keys: np.ndarray | int) -> np.ndarray:
    """Fixed random-looking 64-bit values, one per combination of keys."""
    out = _U(0x5DEECE66D)
    with np.errstate(over="ignore"):
        for k in keys:
            out = spread((out ^ np.asarray(k, dtype=_U)) * _U(0x9E3779B97F4A7C15) + _U(1))
    return out


def _moves() -> np.ndarray:
    """For every step of a walk and character code, whether the walk moves on."""
    moves = (_random(np.arange(2 * WALK)[:, None], np.arange(256)[None, :]) & _U(1)).astype(np.int64)
    moves[:, _END] = 0
    return moves


def _sampled_steps() -> np.ndarray:
    """For each digit, the steps at which its sample changes as texts get longer.

    Of the first n steps a digit takes the last one listed before n.  Each is the place of the
    smallest of n random numbers, so it is uniform, and two lengths agree on it with a chance of
    the shorter one over the longer one.
    """
    steps = np.zeros((DIGITS, 64))
    for i in range(1, steps.shape[1]):
        chance = (_random(np.arange(DIGITS), i) >> _U(11)).astype(float) / (1 << 53)
        steps[:, i] = np.minimum(np.floor((steps[:, i - 1] + 1) / np.maximum(chance, 1e-9)), 1e15)
    return steps.astype(np.int64)


def _codes(text: str) -> np.ndarray:
    """One byte per character; the value that marks the end is kept free."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum((points ^ (points >> 8)).astype(np.uint8), _END - 1)


def _walk(parts: list[np.ndarray], moves: np.ndarray, wanted: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Walks over all parts side by side and puts the characters met at the wanted steps in place.

    ``wanted`` has, per part, the steps and the array that takes the characters.
    """
    order = np.argsort([-len(p) for p in parts], kind="stable")
    lengths = np.array([len(parts[i]) for i in order])
    starts = np.append(0, np.cumsum(lengths + 1))[:-1]
    flat = np.full(int(lengths.sum()) + len(parts), _END, np.uint8)
    for start, i in zip(starts, order, strict=True):
        flat[start : start + len(parts[i])] = parts[i]
    steps = int(2 * lengths[0])
    active = np.searchsorted(-2 * lengths, -np.arange(steps), side="left")  # parts that still walk
    before = np.append(0, np.cumsum(active))
    met = np.empty(int(before[-1]), np.uint8)
    now = starts.astype(np.int64)
    for move, start, end in zip(moves, before[:-1].tolist(), before[1:].tolist()):
        now = now[: end - start]
        now += move.take(flat.take(now, out=met[start:end], mode="clip"))
    for place, i in enumerate(order):
        steps_of, out = wanted[i]
        out[:] = met[before[steps_of] + place]


def fingerprint_texts(texts: list[str | None], moves: np.ndarray, sampled: np.ndarray) -> list[str]:
    """The fingerprints of ``texts``; a null counts as empty, whose fingerprint is all zeros."""
    digits = np.arange(DIGITS)
    ends = np.array([2 * len(t or "") for t in texts])
    # The last step listed before the walk's end; -1 for an empty text.
    steps = np.stack([np.append(listed, -1)[np.searchsorted(listed, ends) - 1] for listed in sampled], axis=1)
    met = np.zeros((len(texts), DIGITS), np.uint8)
    parts, wanted, found, held = [], [], [], 0

    def finish() -> None:
        nonlocal parts, wanted, found, held
        if parts:
            _walk(parts, moves, wanted)
            for (_, out), (row, which) in zip(wanted, found, strict=True):
                met[row, which] = out
        parts, wanted, found, held = [], [], [], 0

    for row, text in enumerate(texts):
        if not text:
            continue
        part_of = steps[row] // (2 * WALK)
        for part in range((len(text) - 1) // WALK + 1):
            which = np.flatnonzero(part_of == part)
            if not len(which):
                continue  # a part without a sample needn't be walked
            parts.append(_codes(text[part * WALK : (part + 1) * WALK]))
            wanted.append((steps[row, which] - part * 2 * WALK, np.zeros(len(which), np.uint8)))
            found.append((row, which))
            held += len(parts[-1])
            if held >= RUN:
                finish()
    finish()
    values = (_random(met, steps.astype(_U), digits[None, :]) & _U(15)).astype(np.uint8)
    values[steps[:, 0] < 0] = 0
    hexes = np.frombuffer(b"0123456789abcdef", np.uint8)[values]
    return [row.tobytes().decode() for row in hexes]


def add_fingerprints(table: DataFrame, columns: Mapping[str, str], drop: bool = True) -> DataFrame:
    """Add a fingerprint column for each text column: ``columns`` maps texts to new names.

    Whole texts are read.  Equal texts have equal fingerprints, and a null counts as an empty
    text.  With ``drop``, the text columns themselves are left out.
    """
    clash = set(columns.values()) & set(table.columns)
    if clash:
        raise ValueError(f"the table already has columns named {sorted(clash)}")
    kept = [c for c in table.columns if not (drop and c in columns)]
    schema = T.StructType([table.schema[c] for c in kept] + [T.StructField(n, T.StringType()) for n in columns.values()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, sampled = _moves(), _sampled_steps()
        for whole in batches:
            for start in range(0, whole.num_rows, 2500):
                b = whole.slice(start, 2500)
                made = [pa.array(fingerprint_texts(b.column(c).to_pylist(), moves, sampled), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), *made], [*kept, *columns.values()])

    return table.mapInArrow(add, schema)


def _digits(prints: pd.Series) -> np.ndarray:
    return np.frombuffer("".join(prints).encode(), np.uint8).reshape(len(prints), DIGITS)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of digits in which two fingerprints agree, less what chance gives: from 0 to 1."""
    if not len(a):
        return pd.Series([], dtype=float)
    same = (_digits(a) == _digits(b)).mean(axis=1)
    return pd.Series(np.maximum(0.0, (same - 1 / 16) / (1 - 1 / 16)))


def bands(fingerprint: str) -> F.Column:
    """The bands of a fingerprint column, each with its number in front."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(DIGITS // BAND - 1)),
        lambda i: F.concat(i.cast("string"), F.lit(":"), F.substring(F.col(fingerprint), i * BAND + 1, F.lit(BAND))),
    )


def share_a_band(a: str, b: str) -> F.Column:
    """Whether two fingerprint columns agree in a band, so that a search would compare them whole."""
    return F.arrays_overlap(bands(a), bands(b))


def similar_texts(
    queries: DataFrame, table: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint", at_least: float = 0.8
) -> DataFrame:
    """For each query the texts of ``table`` whose fingerprints are at least so much like its own.

    Returns ``query_id``, ``match_id`` and ``likeness``.  A query doesn't match the row with its
    own key; rows with a null key or fingerprint take no part.  Texts that agree in no band
    aren't found: at a likeness of 0.8 that is about one in 1,000.  Equal fingerprints meet once, whatever
    the number of their copies, and every copy is in the result.
    """

    def usable(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull() & F.col(fingerprint).isNotNull()).select(F.col(key).alias(name), F.col(fingerprint).alias(f"{name}_print"))

    asked, held = usable(queries, "query_id"), usable(table, "match_id")
    sides = [
        df.select(c).distinct().select(c, F.explode(bands(c)).alias("band")) for df, c in ((asked, "query_id_print"), (held, "match_id_print"))
    ]
    pairs = sides[0].join(sides[1], "band").select("query_id_print", "match_id_print").distinct()
    near = pairs.withColumn("likeness", likeness("query_id_print", "match_id_print")).where(F.col("likeness") >= at_least)
    found = near.join(asked, "query_id_print").join(held, "match_id_print").where(F.col("query_id") != F.col("match_id"))
    return found.select("query_id", "match_id", "likeness")
