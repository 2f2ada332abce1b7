"""Many logistic regressions over one table, fitted together by Newton's method.

The rows are packed once into column blocks and persisted.  Each pass over them gives every model
its gradient and curvature at once; only these sums reach the driver, which takes each model's
next step.  Five to eight passes fit any number of models, so tuning costs about as much as one
fit and keeps one copy of its input.

Models may learn from different rows (all parts but one, or only earlier parts), from different
slots of the feature array and under different penalties.  A missing value counts as its slot's mean over
the model's own training rows.

Every model's columns are sums of columns they all share: the slots, and one more for each slot that
has missing values, which tells where.  So the products of columns, which the curvature needs, are
taken once for all models.  A last pass judges each model on the part that it didn't learn from.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

MAX_PASSES = 50


@dataclass(frozen=True)
class Fit:
    """What one model learns from: its rows by part, its slots (all if None) and its penalty
    ``reg_param * (elastic_net * |w|_1 + (1 - elastic_net) / 2 * |w|_2^2)`` on weights of
    standardised slots, added to the mean log-loss."""

    without: int | None = None
    before: int | None = None
    slots: tuple[int, ...] | None = None
    reg_param: float = 0.0
    elastic_net: float = 0.0

    def takes(self, part):
        """Whether rows of ``part`` (a number or an array) belong to the training rows."""
        taken = np.ones(np.shape(part), bool)
        if self.without is not None:
            taken = taken & (part != self.without)
        if self.before is not None:
            taken = taken & (part < self.before)
        return taken


@dataclass
class Fitted:
    """Intercept, one weight and one fill value per slot, and the number of training rows.

    For a model fitted without a part: that part's rows, how many of their labels it predicts, and
    the sum of their log-losses.
    """

    intercept: float
    weights: list[float]
    fill: list[float]
    rows: int
    unseen: int = 0
    right: int = 0
    loss: float = 0.0


@dataclass
class _State:
    """A model under way, in slots shifted and scaled alike for all models."""

    fit: Fit
    slots: tuple[int, ...]
    rows: int
    fill: tuple[float, ...]
    scale: np.ndarray  # the slots' deviations over the model's rows
    at: np.ndarray
    step: np.ndarray | None = None
    value: float = math.inf
    done: bool = False

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take the next step, or half of the last one if it made things worse."""
        l1, l2 = self.fit.reg_param * self.fit.elastic_net, self.fit.reg_param * (1 - self.fit.elastic_net)
        k = np.append(0.0, self.scale)
        value = loss + l1 * np.abs(k * self.at).sum() + l2 / 2 * ((k * self.at) ** 2).sum()
        if value > self.value + 1e-12 and self.step is not None:
            self.step = self.step / 2
            self.at = self.at - self.step
            self.done = np.abs(self.step).max() < 1e-9
            return
        gained, self.value = self.value - value, value
        free = np.append(True, self.scale > 0)
        target = self.at.copy()
        gradient, curvature = gradient + l2 * k**2 * self.at, curvature + np.diag(l2 * k**2)
        if l1 == 0:
            target[free] -= np.linalg.pinv(curvature[np.ix_(free, free)], rcond=1e-12, hermitian=True) @ gradient[free]
        else:
            target = _with_corners(self.at, gradient, curvature, l1 * k, free)
        self.step = target - self.at
        self.at = target
        self.done = np.abs(self.step).max() < 1e-6 or gained < 1e-10


def _with_corners(start: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, corner: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The least of a quadratic plus ``corner * |x|``, one coordinate after another."""
    x = start.copy()
    for _ in range(10_000):
        moved = 0.0
        for j in np.flatnonzero(free & (np.diag(curvature) > 0)):
            slope = gradient[j] + curvature[j] @ (x - start)
            pull = curvature[j, j] * x[j] - slope
            new = math.copysign(max(abs(pull) - corner[j], 0.0), pull) / curvature[j, j]
            moved, x[j] = max(moved, abs(new - x[j])), new
        if moved < 1e-12:
            break
    return x


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        x = b.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
        columns = [x.tobytes(), *(b.column(i).to_numpy(zero_copy_only=False).astype(float).tobytes() for i in (1, 2))]
        if b.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["x", "y", "part"])


def _shared_columns(models: list[_State], x: np.ndarray, shift: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The columns that all models share, and for each model the ones it uses and how its own follow from them."""
    missing = np.isnan(x)
    gaps = np.flatnonzero(missing.any(axis=0))
    columns = np.column_stack([np.ones(len(x)), np.where(missing, 0.0, (x - shift) / scale), missing[:, gaps]])
    place = {j: 1 + x.shape[1] + i for i, j in enumerate(gaps.tolist())}
    used, maps = [], []
    for m in models:
        own = [j for j in m.slots if j in place]
        used.append(np.array([0, *(1 + j for j in m.slots), *(place[j] for j in own)]))
        fills = np.zeros((len(own), 1 + len(m.slots)))
        for i, j in enumerate(own):
            fills[i, 1 + m.slots.index(j)] = (m.fill[j] - shift[j]) / scale[j]
        maps.append(np.vstack([np.eye(1 + len(m.slots)), fills]))
    return columns, used, maps


def _chances(models: list[_State], columns: np.ndarray, used: list[np.ndarray], maps: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Margin, probability of a positive label, and log-loss of each row by each model."""
    at = np.zeros((columns.shape[1], len(models)))
    for i, m in enumerate(models):
        at[used[i], i] = maps[i] @ m.at
    margin = columns @ at
    small = np.exp(-np.abs(margin))
    return margin, np.where(margin >= 0, 1.0, small) / (1 + small), np.log1p(small) + np.maximum(margin, 0) - y[:, None] * margin


def _sums(models: list[_State], x: np.ndarray, y: np.ndarray, part: np.ndarray, shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Loss, gradient and upper half of the curvature of every model over one block, end to end."""
    columns, used, maps = _shared_columns(models, x, shift, scale)
    _, chance, losses = _chances(models, columns, used, maps, y)
    taken = np.stack([m.fit.takes(part) for m in models], axis=1)
    needed = np.zeros((columns.shape[1],) * 2, bool)
    for own in used:
        needed[np.ix_(own, own)] = True
    a, b = np.nonzero(np.triu(needed))
    loss, gradient = (taken * losses).sum(axis=0), columns.T @ (taken * (chance - y[:, None]))
    products = (columns[:, a] * columns[:, b]).T @ (taken * chance * (1 - chance))
    out = []
    for i, (own, to) in enumerate(zip(used, maps)):
        curvature = np.zeros(needed.shape)
        curvature[a, b] = curvature[b, a] = products[:, i]
        curvature = to.T @ curvature[np.ix_(own, own)] @ to
        out += [[loss[i]], to.T @ gradient[own, i], curvature[np.triu_indices(len(curvature))]]
    return np.concatenate(out)


def _judged(models: list[_State], x: np.ndarray, y: np.ndarray, part: np.ndarray, shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Of the part that each model was fitted without: labels predicted, and the sum of log-losses."""
    margin, _, losses = _chances(models, *_shared_columns(models, x, shift, scale), y)
    unseen = np.stack([part == m.fit.without for m in models], axis=1)
    right = unseen & ((margin > 0) == (y[:, None] == 1))
    return np.concatenate([right.sum(axis=0), np.where(unseen, losses, 0.0).sum(axis=0)])


def _pass(blocks: DataFrame, measure: Callable[..., np.ndarray], models: list[_State], shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """``measure`` summed over all rows; each task sends one number per place, whatever its number of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                x, y, part = (np.frombuffer(v) for v in row)
                sums = measure(models, x.reshape(len(y), -1), y, part, shift, scale)
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = blocks.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def _sums_per_part(blocks: DataFrame, measure: Callable[[float, np.ndarray, np.ndarray], np.ndarray]) -> dict[float, np.ndarray]:
    """``measure`` of the rows of each part, summed over all blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[float, np.ndarray] = {}
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                x, y, part = (np.frombuffer(v) for v in row)
                for p in np.unique(part).tolist():
                    own = part == p
                    totals[p] = totals.get(p, 0.0) + measure(p, x.reshape(len(y), -1)[own], y[own])
        for p, total in totals.items():
            columns = [pa.array(np.full(len(total), p)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "place", "value"])

    sums = blocks.mapInArrow(add, "part double, place int, value double").groupBy("part", "place").agg(F.sum("value").alias("value")).toPandas()
    return {p: own["value"].to_numpy() for p, own in sums.sort_values("place").groupby("part")}


def _part_sums(blocks: DataFrame) -> list[dict]:
    """Per part: rows, positives, and each slot's number of values, mean and spread."""
    first = _sums_per_part(blocks, lambda p, x, y: np.concatenate([[len(y), y.sum()], (~np.isnan(x)).sum(axis=0), np.nansum(x, axis=0)]))
    known = {p: v[2:].reshape(2, -1)[0] for p, v in first.items()}
    mean = {p: v[2:].reshape(2, -1)[1] / np.maximum(known[p], 1) for p, v in first.items()}
    spread = _sums_per_part(blocks, lambda p, x, y: np.nansum((x - mean[p]) ** 2, axis=0))
    out = []
    for p, v in first.items():
        row = {"part": p, "n": int(v[0]), "positives": float(v[1])}
        for i, (n, m, s) in enumerate(zip(known[p], mean[p], spread[p])):
            row |= {f"n{i}": int(n), f"m{i}": float(m), f"v{i}": float(s / max(n, 1))}
        out.append(row)
    return out


def _moments(parts: list, width: int) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Rows, positives, and the slots' means and sample deviations once missing values are filled by the mean."""
    rows = sum(r["n"] for r in parts)
    mean, spread = np.zeros(width), np.zeros(width)
    for i in range(width):
        full = [r for r in parts if r[f"n{i}"]]
        known = sum(r[f"n{i}"] for r in full)
        if known:
            mean[i] = math.fsum(r[f"n{i}"] * r[f"m{i}"] for r in full) / known
            spread[i] = math.fsum(r[f"n{i}"] * (r[f"v{i}"] + (r[f"m{i}"] - mean[i]) ** 2) for r in full)
    deviation = np.sqrt(spread / max(1, rows - 1))
    deviation[deviation <= 1e-12 * np.abs(mean)] = 0.0
    return rows, math.fsum(r["positives"] for r in parts), mean, deviation


def _size(parts: list, part: int | None) -> tuple[int, int]:
    """Rows and positives of one part."""
    return next(((r["n"], int(r["positives"])) for r in parts if r["part"] == part), (0, 0))


def fit_together(df: DataFrame, features: str, label: str, fits: Sequence[Fit], part: str | None = None) -> list[Fitted | None]:
    """Fit every model of ``fits`` on ``df``: an array column, a 0/1 label and a whole-numbered part.

    A model without training rows is None.  If all its rows have one label, its weights are 0 and
    its intercept is infinite.  A slot that doesn't vary gets the weight 0.
    """
    where = F.col(part) if part else F.lit(0)
    first = df.select(F.size(features)).first()
    width = first[0] if first else 0
    rows = df.select(features, F.col(label).cast("double").alias("y"), where.cast("double").alias("part"))
    blocks = rows.mapInArrow(_blocks, "x binary, y binary, part binary").persist(StorageLevel.MEMORY_AND_DISK)
    parts = _part_sums(blocks) if width else []
    if not parts:
        blocks.unpersist()
        return [None] * len(fits)
    _, _, shift, scale = _moments(parts, width)
    scale = np.where(scale > 0, scale, 1.0)
    out: list[Fitted | None] = [None] * len(fits)
    models: dict[int, _State] = {}
    for i, fit in enumerate(fits):
        rows, positives, mean, deviation = _moments([r for r in parts if fit.takes(r["part"])], width)
        if rows and 0 < positives < rows:
            slots = tuple(range(width)) if fit.slots is None else fit.slots
            start = np.append(math.log(positives / (rows - positives)), np.zeros(len(slots)))
            models[i] = _State(fit, slots, rows, tuple(mean), (deviation / scale)[list(slots)], start)
        elif rows:
            unseen, up = _size(parts, fit.without)
            right = up if positives else unseen - up
            out[i] = Fitted(
                math.copysign(math.inf, positives - 0.5), [0.0] * width, mean.tolist(), rows, unseen, right, 0.0 if right == unseen else math.inf
            )

    for _ in range(MAX_PASSES):
        active = [m for m in models.values() if not m.done]
        if not active:
            break
        sums, at = _pass(blocks, _sums, active, shift, scale), 0
        for m in active:
            d = len(m.at)
            own = sums[at : (at := at + 1 + d + d * (d + 1) // 2)] / m.rows
            curvature = np.zeros((d, d))
            curvature[np.triu_indices(d)] = own[1 + d :]
            m.advance(own[0], own[1 : 1 + d], curvature + np.triu(curvature, 1).T)
    for i, m in models.items():
        weights = np.zeros(width)
        weights[list(m.slots)] = m.at[1:] / scale[list(m.slots)]
        out[i] = Fitted(float(m.at[0] - weights @ shift), weights.tolist(), list(m.fill), m.rows)
    judges = [i for i, m in models.items() if m.fit.without is not None]
    if judges:
        right, loss = _pass(blocks, _judged, [models[i] for i in judges], shift, scale).reshape(2, -1)
        for k, i in enumerate(judges):
            out[i].unseen, out[i].right, out[i].loss = _size(parts, fits[i].without)[0], int(right[k]), float(loss[k])
    blocks.unpersist()
    return out
