"""Language identification in two steps: the family first, then the language within it.

Texts become hashed character n-gram profiles.  Linear support vector machines, one against the
rest, pick the language family.  Within the family one machine per pair of languages decides
between those two alone, and the language with the most wins is chosen, so close relatives are
told apart by what differs between them.

Some machine always wins, so the winner says nothing about texts in languages never learned.  Those
lie close to the machines' borders.  Where examples were set aside from the fit, their margins
tell how far from the borders the texts of each language lie, and what falls short is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.labelled_sample import sample_per_label
from tabwright.llm.text_arrays import byte_runs, counts, lowered
from tabwright.sources.tables import read_table

#: Language families by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("ar", "he", "mt"),
    "sinitic": ("zh",),
}
#: Documents per language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
BUCKETS = 4096
_U = np.uint32


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length profiles of the texts' 1- to 4-byte n-grams within words, run by run.

    ASCII digits, punctuation and white space count as gaps; a word's edges are part of its
    n-grams.  A text without letters has a profile of zeros.
    """
    for _, data, bounds in byte_runs(texts):
        n = len(bounds) - 1
        data = lowered(data)
        data = np.where(((data >= 97) & (data <= 122)) | (data >= 128), data, np.uint8(32))
        rows = np.repeat(np.arange(n), np.diff(bounds))
        out = np.zeros((n, BUCKETS), np.float32)
        letter = data != 32
        grams = data.astype(_U)
        with np.errstate(over="ignore"):
            for size in (2, 3, 4):
                if len(data) < size:
                    break
                k = len(data) - size + 1
                grams = grams[:k] * _U(257) + data[size - 1 :]
                # Inside one text, and with no gap but at the edges.
                whole = rows[:k] == rows[size - 1 :]
                for i in range(1, size - 1):
                    whole &= letter[i : i + k]
                whole &= letter[:k] | letter[size - 1 :]
                hashed = ((grams[whole] * _U(2654435761)) >> _U(16)) % _U(BUCKETS)
                out += counts(hashed.astype(np.int64), rows[:k][whole], n, BUCKETS)
        out = np.sqrt(out)
        yield out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, both sides weighted alike,
    by accelerated gradient descent.  The last column of ``x`` is all ones: its weight is the intercept."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, rate = w.copy(), 0.2
    for step in range(steps):
        gap = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead + rate * (2 * (x.T @ (share * sign * gap)) - penalty * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Machines for each family against the rest, and for each pair of languages in a family."""

    languages: list[str]
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]
    #: Per language, the margin that a text needs; a language without one takes every text it wins.
    least: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        """Fit on profiles that have a column of ones behind them."""
        languages = sorted(set(labels))
        family = np.array([family_of(x) for x in labels])
        names = sorted(set(family))
        families = {f: fit_machine(x, family == f) for f in names} if len(names) > 1 else {}
        pairs = {}
        for a, b in combinations(languages, 2):
            if family_of(a) == family_of(b):
                either = (labels == a) | (labels == b)
                pairs[a, b] = fit_machine(x[either], labels[either] == a)
        return cls(languages, families, pairs)

    def set_least_margins(self, x: np.ndarray, labels: np.ndarray) -> None:
        """Ask two fifths of the margin that all but a hundredth of these examples, unseen in the fit, have."""
        language, _, margin = self.judge(x)
        for name in self.languages:
            mine = margin[(labels == name) & (language == name)]
            if len(mine) and np.isfinite(mine).all():
                low = float(np.quantile(mine, 0.01))
                self.least[name] = low - 0.6 * abs(low)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language and score of each profile; undetermined with score 0 where the margin is too small."""
        language, score, margin = self.judge(x)
        unknown = margin < np.array([self.least.get(name, -np.inf) for name in language])
        language[unknown], score[unknown] = UNDETERMINED, 0
        return language, score

    def judge(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each profile, a score from 0 to 1 and the margin.

        The score is the family's probability times the least probability by which the language won
        its pairs.  The margin is the mean of the family machine's and the closest pair's; it is
        infinite where there is only one language to choose from.
        """
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        names = sorted({family_of(x) for x in self.languages})
        if self.families:
            margins = np.column_stack([x @ self.families[f] for f in names])
            odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
            odds /= odds.sum(axis=1, keepdims=True)
        else:
            margins, odds = np.full((len(x), 1), np.inf), np.ones((len(x), 1))
        chosen = odds.argmax(axis=1)
        language, score = np.empty(len(x), dtype=object), odds.max(axis=1).astype(float)
        margin = margins.max(axis=1).astype(float)
        for i, f in enumerate(names):
            mine = np.flatnonzero(chosen == i)
            members = [m for m in self.languages if family_of(m) == f]
            wins = np.zeros((len(mine), len(members)))
            least = np.full((len(mine), len(members)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                lead = x[mine] @ self.pairs[members[a], members[b]]
                for m, q in ((a, lead), (b, -lead)):
                    wins[:, m] += q >= 0
                    least[:, m] = np.minimum(least[:, m], q)
            sure = 1 / (1 + np.exp(-4 * least))
            best = (wins + sure).argmax(axis=1)  # ties go to the clearer winner
            language[mine] = np.array(members, dtype=object)[best]
            score[mine] *= sure[np.arange(len(mine)), best]
            closest = least[np.arange(len(mine)), best]
            if len(members) > 1:
                margin[mine] = (margin[mine] + closest) / 2 if self.families else closest
        return language, score, margin


def fit_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
    reject_unknown: bool = False,
) -> LanguageModel | None:
    """Fit on a sample of ``docs`` with about ``per_language`` documents of each language.

    Rows with a null language or without letters are no examples; without any there is no model.
    With ``reject_unknown`` a fifth of the sample is set aside to learn which margins texts of each
    language have, and texts that fit none are undetermined.  That takes two languages or more.
    """
    known = docs.select(key, text, lang).where(F.col(lang).isNotNull())
    sample = sample_per_label(known, key, lang, per_language).where(has_letters(F.col(text))).select(lang, text)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [x.astype(np.float16).tobytes() for run in profiles(b.column(1)) for x in run]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, pa.binary())], ["lang", "profile"])

    found = sample.mapInArrow(profile, "lang string, profile binary").toArrow()
    if not len(found):
        return None
    labels = np.array(found["lang"].to_pylist())
    aside = np.zeros(len(labels), bool)
    if reject_unknown:
        # Every fifth example of each language, so that none is left without examples to learn from.
        order = np.argsort(labels, kind="stable")
        place = np.empty(len(labels), int)
        place[order] = np.arange(len(labels)) - np.searchsorted(labels[order], labels[order])
        aside = place % 5 == 4
    examples, unseen = _stacked(found["profile"], ~aside, ones=1), _stacked(found["profile"], aside)
    del found  # the driver holds each profile once while the machines are fitted
    model = LanguageModel.fit(examples, labels[~aside])
    del examples
    if reject_unknown:
        model.set_least_margins(unseen, labels[aside])
    return model


def _stacked(found: pa.ChunkedArray, chosen: np.ndarray, ones: int = 0) -> np.ndarray:
    """The chosen profiles as rows of one matrix, with so many columns of ones behind them."""
    out = np.ones((np.count_nonzero(chosen), BUCKETS + ones), np.float32)
    for row, i in zip(out, np.flatnonzero(chosen).tolist(), strict=True):
        row[:BUCKETS] = np.frombuffer(found[i].as_buffer(), np.float16)
    return out


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", keep_text: bool = False
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, and without its text unless ``keep_text``.

    A text that is null, has no letters or fits no language of a model that rejects unknown ones gets
    ``und`` with score 0, and so does every text if there is no model.  Every row is kept.
    """
    others = [c for c in docs.columns if c != text]
    passed = [*others, text] if keep_text else others
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in passed)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few machines, whatever the data

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for b in batches:
            letters = b.column(b.num_columns - 1).to_numpy(zero_copy_only=False)
            language = np.full(b.num_rows, UNDETERMINED, dtype=object)
            score = np.zeros(b.num_rows)
            if fitted:
                found = [fitted.predict(run) for run in profiles(b.column(b.num_columns - 2))]
                if found:
                    language[letters] = np.concatenate([f[0] for f in found])[letters]
                    score[letters] = np.concatenate([f[1] for f in found])[letters]
            made = [pa.array(language, pa.string()), pa.array(np.clip(score, 0, 1))]
            yield pa.RecordBatch.from_arrays([*b.columns[: len(passed)], *made], [*passed, "lang_pred", "score"])

    rows = docs.select(*others, text, has_letters(F.col(text)).alias("_letters"))
    return rows.mapInArrow(identify, f"{schema}, lang_pred string, score double")


def held_out_fold(key: str, folds: int, fold: int) -> Column:
    """True for one of ``folds`` parts of the rows, by the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by machines that never saw a third of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = held_out_fold("doc_id", 3, 1)
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
