"""A minimal perfect hash over integer keys, built and queried with numpy.

Level by level, every key that has a bit of the level's table to itself sets that bit; the
others go on to the next level.  A key's slot is the number of bits set before its own, so n
keys take the slots 0 to n-1, a lookup takes constant time, and the keys aren't stored.
"""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that reaches it.
SPARE = 2.0
_U = np.uint64


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(_U) + _U((0x9E3779B97F4A7C15 * (seed + 1)) & (1 << 64) - 1)
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


class PerfectHash:
    """Maps each of the distinct keys it was built from to its own slot from 0 on."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self._counts = [np.append(0, np.cumsum(level, dtype=np.int64)) for level in levels]
        self._firsts = np.append(0, np.cumsum([c[-1] for c in self._counts], dtype=np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        left = np.unique(keys)
        while len(left):
            size = max(1, int(SPARE * len(left)))
            at = (mixed(left, len(levels)) % _U(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any key's slot, for a key it wasn't built from."""
        keys = np.asarray(keys, dtype=np.int64)
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            at = (mixed(keys[open_], number) % _U(len(level))).astype(np.int64)
            hit = level[at]
            out[open_[hit]] = self._firsts[number] + self._counts[number][at[hit]]
            open_ = open_[~hit]
        return out
