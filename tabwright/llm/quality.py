"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  A word's context vector is the sum of the
index vectors of its neighbours, so words used alike have like vectors; words share a bounded
number of buckets.  A document is the mean of its words' context vectors, beside the same for
the words' forms (letter case, digits, punctuation, and whether a word repeats the one before).
A two-layer network turns that into a score, and a temperature fitted on set-aside documents
makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.labelled_sample import sample_per_label
from tabwright.llm.language_id import held_out_fold
from tabwright.llm.staging import written
from tabwright.llm.text_arrays import byte_runs, counts, lowered, span_hashes, split_words
from tabwright.sources.tables import read_table

#: Buckets that words and forms share, and the length of their vectors.
BUCKETS, LENGTH = 4096, 64
#: Neighbours on either side that make up a word's context.
REACH = 2
#: Documents per label that the vectors and the network are fitted on.
SAMPLE_PER_LABEL = 5_000


def index_vectors(seed: int = 7) -> np.ndarray:
    """Per bucket a vector with eight entries of 1 or -1 and zeros else."""
    rng = np.random.default_rng(seed)
    out = np.zeros((BUCKETS, LENGTH), np.float32)
    places = rng.random((BUCKETS, LENGTH)).argsort(axis=1)[:, :8]
    np.put_along_axis(out, places, rng.choice([-1.0, 1.0], (BUCKETS, 8)).astype(np.float32), axis=1)
    return out


def _streams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: each word's text number, its bucket, and its form's bucket."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[65:91], kinds[97:123], kinds[128:], kinds[48:58] = 65, 97, 97, 48
    for _, data, bounds in byte_runs(texts):
        words = split_words(lowered(data), bounds)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
        forms = kinds[data]
        # Runs of one kind count once: drop the bytes that repeat the one before in their word.
        new = np.append(True, forms[1:] != forms[:-1])[: len(forms)]
        new[words.starts] = True
        at = np.append(0, np.cumsum(new))
        form = span_hashes(forms[new], at[words.starts], at[words.ends])
        again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))[: len(rows)]
        form = form + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        yield rows, (words.hashes % np.uint64(BUCKETS)).astype(np.int64), (form % np.uint64(BUCKETS)).astype(np.int64)


def context_sums(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """Per bucket the summed index vectors of its words' neighbours in ``texts``."""
    out = np.zeros((BUCKETS, LENGTH))
    for rows, words, _ in _streams(texts):
        for step in range(1, REACH + 1):
            near = rows[step:] == rows[:-step]
            pairs = words[:-step][near] * BUCKETS + words[step:][near]
            pair, n = np.unique(pairs, return_counts=True)
            left, right = np.divmod(pair, BUCKETS)
            for a, b in ((left, right), (right, left)):
                np.add.at(out, a, index[b] * n[:, None])
    return out


def pooled(texts: pa.Array, contexts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Per text the mean word vector, the mean form vector, and the logarithm of its word count."""
    out = []
    for first, _, bounds in byte_runs(texts):
        part = texts.slice(first, len(bounds) - 1)
        for rows, words, forms in _streams(part):
            n = len(bounds) - 1
            w = counts(words, rows, n, BUCKETS)
            total = w.sum(axis=1, keepdims=True)
            f = counts(forms, rows, n, BUCKETS)
            share = np.maximum(total, 1)
            out.append(np.hstack([w @ contexts / share, f @ index / share, np.log1p(total) / 10]))
    return np.vstack(out) if out else np.zeros((0, 2 * LENGTH + 1), np.float32)


@dataclass
class QualityModel:
    """Context vectors and a network of one hidden layer; ``temperature`` divides its output."""

    contexts: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _output(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._output(x) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, contexts: np.ndarray, x: np.ndarray, good: np.ndarray, weight: np.ndarray, hidden: int = 32) -> QualityModel:
        """Adam on the log loss; each fifth document is set aside for the temperature."""
        rng = np.random.default_rng(11)
        aside = np.arange(len(x)) % 5 == 4
        centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        parts = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        model = cls(contexts, centre, scale, parts)
        xs, ys, ws = (x[~aside] - centre) / scale, good[~aside], weight[~aside]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        step = 0
        for _ in range(60):
            order = rng.permutation(len(xs))
            for at in np.array_split(order, max(1, len(xs) // 128)):
                step += 1
                w1, b1, w2, b2 = parts
                h = np.tanh(xs[at] @ w1 + b1)
                p = 1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30)))
                d = (p - ys[at]) * ws[at] / ws[at].sum()
                back = np.outer(d, w2) * (1 - h**2)
                slopes = [xs[at].T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ d + 1e-4 * w2, d.sum(keepdims=True)]
                for p_, g, (m, v) in zip(parts, slopes, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p_ -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if aside.any():
            raw, y, w = model._output(x[aside]), good[aside], weight[aside]
            losses = {t: (w * np.logaddexp(0, np.where(y, -raw, raw) / t)).sum() for t in np.geomspace(0.25, 8, 41)}
            model.temperature = float(min(losses, key=losses.get))
        return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL
) -> QualityModel | None:
    """Fit on a sample of about ``per_label`` documents of each label (0 or 1), weighted back to the
    labels' real shares.  Null labels are no examples; without any there is no model.

    The sample is drawn from ``labels`` (key and label), and only its texts are taken from ``docs``.
    """
    known = labels.select(key, label).where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in known.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = F.broadcast(sample_per_label(known, key, label, per_label))  # about 2 * per_label keys
    sample = written(docs.select(key, text).join(chosen, key).select(F.col(label).cast("int"), text), "quality-sample")
    index = index_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, LENGTH))
        for b in batches:
            total += context_sums(b.column(1), index)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["sums"])

    contexts = np.zeros((BUCKETS, LENGTH))
    for row in sample.mapInArrow(sums, "sums binary").toLocalIterator():
        contexts += np.frombuffer(row.sums, np.float32).reshape(BUCKETS, LENGTH)
    contexts -= contexts.sum(axis=0) * (np.abs(contexts).sum(axis=1, keepdims=True) / max(1e-9, np.abs(contexts).sum()))
    contexts = (contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pooled(b.column(1), contexts, index).astype(np.float32)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    found = sample.mapInArrow(pool, "label int, x binary").toArrow()
    if not len(found):
        return None
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(len(found), -1).astype(float)
    y = found["label"].to_numpy()
    order = np.random.default_rng(3).permutation(len(y))
    weight = np.array([sizes.get(v, 1) / max(1, (y == v).sum()) for v in y])
    return QualityModel.fit(contexts, x[order], y[order] == 1, weight[order])


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` from 0 to 1 (higher: better).

    Null and empty texts get the score of a document without words; without a model all get 0.5.
    """
    others = [c for c in docs.columns if c != text]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, index = shared.value, index_vectors()
        for b in batches:
            if fitted:
                found = fitted.scores(pooled(b.column(b.num_columns - 1), fitted.contexts, index))
            else:
                found = np.full(b.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found.astype(float))], [*others, "score"])

    return docs.select(*others, text).mapInArrow(score, f"{schema}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of a fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = held_out_fold("doc_id", 5, 0)
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
