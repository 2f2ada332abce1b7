"""Source divergence, text fingerprints and hard negatives on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabwright.llm import fingerprints, hard_negatives, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergence(rows, enough, top):
    """Every term counted document by document."""
    found, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = TERM.findall(text.translate(LOWER))
        found[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= enough]

        def shares(counter):
            total = sum(counter[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // total for t in kept}

        of = {s: shares(counts[lang, s]) for s in names}
        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            above = [(usual[t] - of[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and of[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", above, top)):
                out |= {(lang, s, part, x, -v, i + 1) for i, (v, _, x) in enumerate(sorted(items)[:most])}
    return out


def test_source_divergence_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Tea", "tea,", "(tea", "über", "ÜBER", "don't", "a-b-a", "\x1emark", "nb sp", "42", "cup", "日本", "rare!"]
    rows = [
        (" ".join(rng.choice(words) for _ in range(rng.randrange(30))), rng.choice(["x", "y", None]), rng.choice(["p", "q", "r", None]))
        for _ in range(120)
    ]
    rows += [(None, "x", "only empty"), ("", "z", "alone"), ("  \t\n ", "w", "1"), ("!!", "w", "2"), rows[0], rows[0], ("tea " * 5000, "x", "p")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5).withColumn("chunk", F.lit("clash"))
    monkeypatch.setattr(source_divergence, "BLOCK", 4)
    for enough in (1, 12, 30):
        got = source_divergence.source_divergence(docs, min_documents=enough, top_terms=3)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        listed = [tuple(r) for r in got.collect()]
        assert len(listed) == len(set(listed)) and set(listed) == plain_divergence(rows, enough, 3)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_fingerprints_fall_with_edits(spark):
    rng = random.Random(5)
    texts = [prose(rng, 400) for _ in range(30)]
    rows = []
    for i, t in enumerate(texts):
        for edits in (0, 4, 40):
            changed = list(t)
            for _ in range(edits):
                at = rng.randrange(len(changed))
                changed[at : at + 1] = rng.choice(["", "xy", "z"])
            rows.append((i, edits, t, "".join(changed), texts[i - 1]))
    table = spark.createDataFrame(rows, "i int, edits int, text string, changed string, other string")
    prints = fingerprints.add_fingerprints(table, {"text": "a", "changed": "b", "other": "c"})
    assert prints.columns == ["i", "edits", "a", "b", "c"]
    near = prints.select("edits", fingerprints.likeness("a", "b").alias("near"), fingerprints.likeness("a", "c").alias("far")).collect()
    mean = {e: sum(r.near for r in near if r.edits == e) / len(texts) for e in (0, 4, 40)}
    assert mean[0] == 1 and mean[4] > 0.85 and mean[4] > mean[40] + 0.1 > max(r.far for r in near) + 0.1


def test_fingerprints_of_odd_texts(spark):
    long = prose(random.Random(6), 20_000)
    rows = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, long), (6, long), (7, "日本語"), (8, "\x00\U0001f600"), (9, "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    prints = {r.doc_id: r.p for r in fingerprints.add_fingerprints(table, {"text": "p"}).collect()}
    assert prints[1] == prints[2] == "0" * fingerprints.DIGITS and prints[3] == prints[4] and prints[5] == prints[6]
    assert len(set(prints.values())) == 6 and all(len(p) == fingerprints.DIGITS for p in prints.values())
    with pytest.raises(ValueError, match="already has"):
        fingerprints.add_fingerprints(table, {"text": "doc_id"})


def test_search_finds_edited_texts_and_all_copies(spark):
    rng = random.Random(7)
    texts = {i: prose(rng, 300) for i in range(40)}
    rows = [(i, t) for i, t in texts.items()] + [(100 + i, texts[0]) for i in range(50)] + [(None, texts[0]), (300, None)]
    rows += [(200 + i, texts[i].replace("e", "E", 2)) for i in range(1, 10)]
    prints = fingerprints.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "fingerprint"})
    found = fingerprints.similar_texts(prints.where("doc_id < 40"), prints)
    assert found.columns == ["query_id", "match_id", "likeness"]
    pairs = {(r.query_id, r.match_id) for r in found.collect()}
    every = prints.where("doc_id < 40").select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("a")).join(
        prints.select(F.col("doc_id").alias("match_id"), F.col("fingerprint").alias("b")).where("match_id IS NOT NULL"), F.col("query_id") != F.col("match_id")
    )
    near = every.where(fingerprints.likeness("a", "b") >= 0.8).select("query_id", "match_id").collect()
    assert pairs == {tuple(r) for r in near} >= {(0, 100 + i) for i in range(50)} and len(pairs) > 55


def plain_negatives(rows, every):
    """All scores of every anchor, sorted."""
    usable = [(i, [math.floor(256 * x) for x in v], n) for i, v, n in rows if n is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, name in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, m) for i, w, m in usable if i != a)
        for s, p, _ in [x for x in scored if x[2] == name][:5]:
            hard = [x for x in scored if x[2] != name and 50 * s >= 100 * x[0] >= 95 * s][:3]
            out |= {(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(hard)}
    return out


@pytest.mark.parametrize("length", [3, 70])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, length):
    rng = random.Random(length)
    vectors = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(150)]
    vectors += [vectors[0]] * 20 + [[0.0] * length] * 3  # ties, and vectors without direction
    rows = [(i, v, rng.choice([0, 0, 0, 1, 2])) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, vectors[1], None), (902, [None] * length, 0), (903, [float("nan")] * length, 0), (904, [float("inf")] * length, 0)]
    rows += [(950, vectors[2], 77)]  # the only one of its label
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("clash"))
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    listed = [tuple(r) for r in got.collect()]
    want = plain_negatives(rows, 5)
    assert want and len(listed) == len(set(listed)) and set(listed) == want
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_intervals_hold_every_score_and_drop_most_pairs():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(3000, 64)) / 8).astype(np.int64)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(3000)), pa.array(["a"] * 3000), pa.array(vectors.tolist())], ["id", "label", "vector"]
    )
    table = pa.Table.from_batches(list(hard_negatives.encode_batches([rows], 64)))
    block, wanted = hard_negatives._Rows.read(table, 64), hard_negatives._Anchors(table.slice(0, 40), 64)
    for i in range(40):
        low, high = block.intervals(wanted, i)
        scores, others = vectors @ vectors[i], np.arange(3000) != i
        assert (low <= scores)[others].all() and (scores <= high)[others].all() and high[i] == -np.inf
        assert (high >= np.sort(low)[-5]).mean() < 0.2
