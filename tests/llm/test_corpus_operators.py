"""Each corpus operator on small rows made up for the test, against a plain version of itself."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabwright.llm import decontamination, language_id, main_text, near_duplicates, nearest, packing, quality
from tabwright.llm import repeated_passages, token_counts, token_shards
from tabwright.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tabwright.session import fresh_path

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "rt") for c in ("a", "o", "um", "")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


PASSAGE = prose(99, 120)
#: Invented texts: copies, near copies, shared passages, and odd ones.
TEXTS = {
    1: prose(1, 200), 2: prose(1, 200), 3: edited(prose(1, 200), 50), 4: edited(prose(1, 200), 120),
    5: prose(2, 80) + " " + PASSAGE + " " + prose(3, 60), 6: PASSAGE + " " + prose(4, 150), 7: prose(5, 20_000),
    8: None, 9: "", 10: " \n\t ", 11: "two words", 12: "two words", 13: "for " * 900, 14: "!!! 123 ...",
    15: "Größe ÇA İstanbul don't <|endoftext|> \x1e end's été", 16: "日本語のテキスト", 17: "x" * 5000, -3: PASSAGE,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clashing") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.expandvars(DEFAULT_TOKENIZER))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_with_symbols_and_capitals_keep_their_ids():
    import pyarrow as pa

    encoder = TextEncoder(DEFAULT_TOKENIZER)
    texts = ["Don't STOP'S !!'s it's' x'' we'll. 'll. ab_ _ab a1. A.b", "<|endoftext|> a<|endoftext|>. <| |>", "\u0130stanbul. \u03a3\u0391\u03a3. Stra\u00dfe!? e\u0301. \ufb01n"]
    plain = Tokenizer.from_file(os.path.expandvars(DEFAULT_TOKENIZER))
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == want


def test_an_encoder_keeps_few_bytes_for_each_word():
    import tracemalloc

    import pyarrow as pa

    encoder = TextEncoder(DEFAULT_TOKENIZER)
    letters = np.random.default_rng(1).integers(97, 123, (40_000, 8), np.uint8)
    texts = pa.array([" ".join(bytes(word).decode() for word in letters)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.lengths(texts)
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 80 * len(letters)


def test_token_counts(docs, ids):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()}
    assert got == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in TEXTS.items()}


def test_shards_round_trip_and_keyed_access(spark, docs, ids):
    folder = fresh_path(spark, "test-shards")
    token_shards.write_shards(docs, folder, shard_ids=500)
    start, want = 0, {}
    for i in sorted(TEXTS):
        want[i] = (start, len(ids[i]) + 1, crc([*ids[i], 1]))
        start += len(ids[i]) + 1
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_shards.read_documents(spark, folder).collect()}
    assert got == want
    shards = token_shards.TokenShards(spark, folder)
    assert all(shards.get(i).tolist() == [*ids[i], 1] for i in TEXTS)
    assert all(shards.get(i) is None for i in (-99, 0, 18, 10**12))


def test_a_broken_index_is_noticed(spark, docs):
    folder = fresh_path(spark, "test-shards")
    token_shards.write_shards(docs, folder)
    shard = token_shards._Shard(folder, token_shards.read_manifest(spark, folder).first().shard)
    n = len(shard.keys)
    assert shard.through_index(0, n).tolist() == list(range(n)) and shard._id_bytes == 2
    shard._document = np.roll(shard._document, 1)
    with pytest.raises(ValueError, match="index"):
        shard.through_index(0, n)


def test_shards_keep_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (5, "c"), (5, "d e")], "doc_id long, text string")
    folder = fresh_path(spark, "test-shards")
    token_shards.write_shards(rows, folder)
    assert Counter(r.doc_id for r in token_shards.read_documents(spark, folder).collect()) == {None: 2, 5: 2}


@pytest.mark.parametrize("mixture", [None, {"s0": 0.7, "s1": 0.1}])
def test_packing_places_every_id_once(docs, ids, mixture):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, mixture=mixture).collect():
        whole = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(whole) and r.ids_crc32 == crc(whole[r.start : r.start + r.length])
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*sequences.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert pieces.keys() == TEXTS.keys()
    filled = sorted(sum(n for _, n in s) for s in sequences.values())
    assert filled[-1] <= 2048 and all(n == 2048 for n in filled[1:])


def test_windows_hold_the_sources_shares(spark):
    rows = [(i, prose(i, 60), "big" if i % 4 else "small") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack(docs).join(docs.select("doc_id", "source"), "doc_id")
    share = packed.groupBy("sequence_id").agg(F.sum(F.when(F.col("source") == "small", F.col("length")).otherwise(0)).alias("n"))
    middle = [r.n / 2048 for r in share.orderBy("sequence_id").collect()][:-1]
    assert len(middle) > 10 and all(0.15 < x < 0.35 for x in middle)


def test_windows_share_out_long_documents(spark):
    rows = [(i, prose(i, 3000 if i % 10 else 9000), f"s{i % 10}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    packed = packing.pack(docs).join(docs.select("doc_id", "source"), "doc_id")
    total = {r.source: r.n for r in packed.groupBy("source").agg(F.sum("length").alias("n")).collect()}
    last = packed.agg(F.max("sequence_id")).first()[0]
    held = packed.where(F.col("sequence_id") < last).groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).collect()
    assert len(held) == 10 * last > 100
    assert all(abs(r.n - 2048 * total[r.source] / sum(total.values())) <= 11 for r in held)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(sets: dict[int, frozenset]) -> dict[int, int]:
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if root[j] < root[i] and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i], changed = root[j], True
    return root


def test_near_duplicate_groups(docs):
    sets = {i: shingles(t) for i, t in TEXTS.items()}
    root = components(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_a_large_group_of_edited_copies(spark):
    rng = random.Random(5)
    base = prose(7, 150).split(" ")
    texts = {}
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(150)] = f"edit{rng.randrange(10**6)}"
        texts[i] = " ".join(words[: rng.choice([150, 150, 140, 115])])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == components({i: shingles(t) for i, t in texts.items()})


def test_copies_that_meet_only_in_crowded_lists(spark):
    # 150 changed texts in two versions each crowd the lists of one text's 12 light copies.
    rng = random.Random(8)
    base = [f"{w}{i}" for i, w in enumerate(prose(8, 300).split(" "))]
    texts = {}
    for i in range(150):
        at = rng.randrange(260)
        words = base[:at] + [f"other{i}x{k}" for k in range(20)] + base[at + 20 : 300 - i % 12]
        texts[2 * i], texts[2 * i + 1] = " ".join([*words, "old"]), " ".join([*words, "new"])
    for i in range(12):
        words = base[: 300 - i] + ["end"]
        words[rng.randrange(20, 130)] = f"edit{i}"
        words[rng.randrange(150, 270)] = f"change{i}"
        texts[1000 + i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: 1000 if i >= 1000 else i - i % 2 for i in texts}


@pytest.mark.parametrize("size", [200, 1200])
def test_alike_texts_that_are_no_copies_make_few_pairs(spark, monkeypatch, size):
    # Each of 130 texts has another fiftieth of the same base text's words changed, so a tenth of its shingles.
    base = [f"{w}{i}" for i, w in enumerate(prose(8, size).split(" "))]
    rng, texts = random.Random(3), []
    for i in range(130):
        words = list(base)
        for k in range(size // 50):
            words[rng.randrange(size)] = f"other{i}x{k}"
        texts.append(" ".join(words))
    rows, write = {}, near_duplicates.written

    def counted(df, name):
        table = write(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == components({i: shingles(t) for i, t in enumerate(texts)})
    assert rows["likely"] <= 2 * len(texts)  # the last of them: pairs of those that nothing joined


def covered(texts: dict[int, str | None], length: int) -> dict[int, bytearray]:
    """Marks each byte inside a string of ``length`` bytes that begins at two places."""
    held = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + length] for b in held.values() for k in range(len(b) - length + 1))
    marks = {i: bytearray(len(b)) for i, b in held.items()}
    for i, b in held.items():
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                marks[i][k : k + length] = b"\1" * length
    return marks


def test_repeated_passages(docs):
    marks = covered(TEXTS, 400)
    for r in repeated_passages.repeat_report(docs).collect():
        held, mark = (TEXTS[r.doc_id] or "").encode(), marks[r.doc_id]
        rest = bytes(b for b, m in zip(held, mark, strict=True) if not m)
        runs = len([x for x in bytes(mark).split(b"\0") if x])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(held), sum(mark), runs)
        assert r.kept_sha256 == hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("keep_first", [True, False])
def test_dealing_out_a_frequent_gram_changes_nothing(docs, keep_first):
    def marked(runs_per_task: int) -> set:
        spans = repeated_passages.repeated_spans(docs, keep_first=keep_first, runs_per_task=runs_per_task)
        return {(r.row, i) for r in spans.collect() for i in range(r.begin, r.stop)}

    assert marked(1) == marked(10_000) != set()


def test_the_first_copy_of_a_passage_stays(docs):
    cleaned = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert cleaned[-3] == PASSAGE and PASSAGE not in cleaned[5] and PASSAGE not in cleaned[6]
    assert cleaned[1] == TEXTS[1] and cleaned[2] == "" and cleaned[8] is None and cleaned[7] == TEXTS[7]


def test_the_corpus_keeps_one_copy_of_short_worded_passages(spark):
    shared, shorter = prose(50, 51), prose(51, 50)
    assert len(shared) < 400
    texts = {
        1: f"{prose(52, 90)} {shared} end", 2: f"Other\n{shared.replace(' ', '  ')} words  stay", 3: shared, 4: f"a {shorter} b",
        5: f"c {shorter} d", 6: None, 7: "",
    }
    rows = [(i, t, len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: texts[1], 2: "Other\nwords  stay", 4: texts[4], 5: texts[5], 6: None}


def test_benchmark_passages(spark, docs):
    low = lambda t: re.findall(decontamination.WORD, (t or "").translate({c: c + 32 for c in range(65, 91)}))
    items = {1: " ".join(PASSAGE.split()[30:55]).upper(), 2: "Two, words!", 3: None, 4: "", 5: prose(1, 12), None: "lost id"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items.items():
        w = low(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    for r in decontamination.find_contamination(docs, benchmark).collect():
        words, hit, found = low(TEXTS[r.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        assert (r.n_words, set(r["items"])) == (len(words), found - {None})
        assert {i for s in r.spans for i in range(s.start, s.stop)} == hit
    cleaned = decontamination.remove_contamination(docs, benchmark)
    assert cleaned.count() == len(TEXTS) and cleaned.columns == docs.columns
    assert not decontamination.find_contamination(cleaned.where("doc_id in (1, 5, 6, 11)"), benchmark).where("size(spans) > 0").count()
    assert {r.doc_id: r.text for r in cleaned.collect()}[7] == TEXTS[7]


PAGE = (
    "<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>Home {0}</a></nav>"
    "<div class='cookie-notice'>We use cookies {0}</div><article><h1>Title&nbsp;{0}</h1><p><b>First<br>line {0}"
    "<p>Fish &amp; ch<i>ips</i> {0}<ul><li>one<li>two</ul></article><section id=comments><p>Nice {0}</p></section>"
    "<footer>&copy; site {0}</footer></body></html>"
)
PLAIN = "<body><div class=top>My site</div><div class=post><p>Words of page {0}</p><div>More {0}</div></div><div class=end>Contact us</div>"


def test_main_text_of_pages(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", PLAIN.format(i)) for i in range(30)]
    rows += [(200, None, None), (201, "http://c.example/", ""), (202, "no url", "<p>cut off <a href='x"), (203, "http://d.example/", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    for i in range(30):
        assert got[i] == f"Title {i} First line {i} Fish & chips {i} one two"
        assert got[100 + i] == f"Words of page {i} More {i}"
    assert (got[200], got[201], got[202], got[203]) == ("", "", "cut off", "deep")


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><nav>Menu</nav><article><p>All of it</article></body>",
    "<body><article class='post category-social'><p>All of it</article><div class=sidebar>Other</div></body>",
    "<body><div class='layout with-sidebar'><main class=search><p>All of it</main><div class=sidebar>Other</div></div></body>",
    "<body><article><p>All of it<article class=comment><p>Nice</article></article></body>",
    "<body class=has-comments><p>All of it</p><div class=comments>Nice</div></body>",
])
def test_names_of_the_whole_page_hide_nothing(page):
    assert main_text.main_text(page) == "All of it"


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(400, 8)))}
    vectors |= {i: vectors[0] for i in range(400, 460)}  # copies
    odd = {900: None, 910: [0.0] * 8, 920: [float("nan")] * 8, 930: [None] * 8, 940: [float("inf")] + [1.0] * 7}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest.search(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    x = np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for q in range(0, 460, 10):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        want = np.lexsort((np.arange(len(d)), d))[:10]
        assert np.allclose([s for _, s in got[q]], d[[v for v, _ in got[q]]]) and len(got[q]) == 10
        hits += len({v for v, _ in got[q]} & set(want.tolist()))
    assert hits >= 0.95 * 460 and not set(odd) & set(got)


def test_languages_are_told_apart(spark):
    # Invented languages: two of one family that share words, and one of another.
    shared, own = ["och", "att", "som", "det"], {"da": ["ikke", "hvad", "meget"], "sv": ["inte", "vad", "mycket"], "fi": ["ja", "ettei", "hyvin"]}
    rng = random.Random(2)
    rows = []
    for i in range(300):
        lang = ("da", "sv", "fi")[i % 3]
        pool = own[lang] + (shared if lang != "fi" else [])
        rows.append((i, " ".join(rng.choice(pool) for _ in range(25)), lang))
    rows += [(900, None, "da"), (901, "123 !!", "sv"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id % 4 <> 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs.drop("lang"), model).collect()}
    assert all(got[i][0] == rows[i][2] for i in range(0, 300, 4))
    assert all(got[i] == ("und", 0.0) for i in (900, 901, 902)) and all(0 <= s <= 1 for _, s in got.values())
    assert language_id.fit_languages(docs.limit(0)) is None


def test_fitting_languages_holds_each_example_once(spark):
    own = {"sv": "inte vad mycket och jag", "fi": "ja ettei hyvin talossa"}
    rows = [(i, f"{own[lang]} {prose(i, 5)}", lang) for i in range(2000) for lang in [("sv", "fi")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    model = language_id.fit_languages(docs, reject_unknown=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.languages == ["fi", "sv"] and peak < 1.75 * len(rows) * language_id.BUCKETS * 4


def test_the_corpus_keeps_only_languages_it_knows(spark):
    # Invented languages: two of one family, one of another, and letters that belong to none.
    own = {"da": "ikke hvad meget og jeg", "sv": "inte vad mycket och jag", "fi": "ja ettei hyvin talossa"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(own[lang].split()) for _ in range(25)), lang) for i in range(300) for lang in [("da", "sv", "fi")[i % 3]]]
    rows += [(900 + i, " ".join("".join(rng.choices("bcdfghklmpqrwxz", k=6)) for _ in range(40)), None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(300))


def test_quality_on_unseen_documents(spark):
    rows = []
    for i in range(400):
        text = prose(i, 40)
        rows.append((i, text if i % 3 else " ".join(w.upper() + "!!" for w in text.split()), int(i % 3 > 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.drop("quality"), docs.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs.drop("quality"), model).collect()}
    assert all((got[i] >= 0.3) == (i % 3 > 0) for i in range(0, 400, 5)) and len(got) == 402
    assert all(0 <= s <= 1 for s in got.values())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = fresh_path(spark, "test-shards")
    token_shards.write_shards(none, folder)
    for df in (
        token_counts.count_tokens(none), token_shards.read_documents(spark, folder), packing.pack(none),
        near_duplicates.group_near_duplicates(none), repeated_passages.repeat_report(none),
        decontamination.find_contamination(none, benchmark), main_text.extract_main_text(pages),
        nearest.search(vectors, F.col("vec_id") % 10 == 0), quality.score_quality(none, None),
    ):
        assert df.count() == 0
    assert decontamination.find_contamination(docs, benchmark).count() == len(TEXTS)


def test_cut_passages_leave_everything_else_as_it_was(spark):
    item = [f"w{i}" for i in range(12)]
    leak = ", ".join(item)
    texts = {
        1: f" (Start) {leak}; mid-way\n{leak.upper()}!  The end. ",
        2: leak,
        3: f"\t{leak}",
        4: "  Clean,  text. ",
        5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    cleaned = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark).collect()}
    assert cleaned == {1: " (Start) mid-way\nThe end. ", 2: "", 3: "\t", 4: texts[4], 5: None}
