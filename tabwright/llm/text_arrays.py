"""Words and character n-grams of many texts at once, as NumPy arrays of hashes.

The texts of a batch lie in one byte array, so hashing costs a few array passes and no Python
loop over words.  Hashes depend only on the bytes and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows of text handled at once; a longer text makes a run of its own.  Hashing takes some
#: 60 bytes per byte of text, and counting some kilobytes per row.
RUN_BYTES = 512 << 10
RUN_ROWS = 512
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def byte_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` of runs of texts; text i of a run is bytes[bounds[i]:bounds[i+1]].

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + run_bytes, side="right")) - 1
        end = min(len(texts), row + RUN_ROWS, max(row + 1, end))
        yield row, held[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def spread(x: np.ndarray) -> np.ndarray:
    """Mixes 64-bit values so that every bit depends on every bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


@dataclass
class Words:
    """The words of a run: where each starts and ends, its hash, and per text its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are runs of bytes other than ASCII white space (tab to carriage return, and space)."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.append(False, inside[:-1]) if len(inside) else inside
    before[bounds[:-1][bounds[:-1] < len(data)]] = False  # texts don't run together
    starts = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False) if len(inside) else inside
    inner = bounds[1:-1]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes, or word hashes, of each span, from running sums of a polynomial in an odd base."""
    values = _BYTES[data] if data.dtype == np.uint8 else data
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.append(_U(1), np.full(len(data), _BASE, dtype=_U)), dtype=_U)
        back = np.cumprod(np.append(_U(1), np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=_U)), dtype=_U)
        sums = np.append(_U(0), np.cumsum(values * powers[:-1], dtype=_U))
        return spread((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(_U))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes, or word hashes, from every position that has so many after it."""
    starts = np.arange(max(0, len(data) - length + 1))
    return span_hashes(data, starts, starts + length)


#: A fixed random-looking value for every byte.
_BYTES = spread((np.arange(256, dtype=np.uint64) + _U(1)) * _U(_BASE >> 1))


def counts(buckets: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """How often each row has each bucket, as a float32 matrix."""
    flat = np.bincount(rows * size + buckets, minlength=n_rows * size)
    return flat.reshape(n_rows, size).astype(np.float32)
