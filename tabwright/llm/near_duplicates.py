"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Every text becomes its set of distinct 5-word shingles, hashed by one function, and the
   ``SKETCH`` smallest hashes are its sketch.  Texts with equal sets are one class from here on.
2. Inverted lists of the retained hashes bring classes together.  A class enters the lists of
   its rarest hashes only: two sketches that agree as much as near-duplicates must share one of
   those, while a passage that many documents quote brings nobody together.
3. The sketch of the union of two sets, made from their sketches, estimates the overlap and
   drops pairs that are clearly too different.
4. The full sets of the remaining pairs decide.

Lists of more than ``LIST`` classes mostly come from large groups of edited copies, where a few links
join everybody.  So each member first meets the list's most typical members (those with the fewest
hashes of their own) and its neighbours in order of size.  Members that no chain of links joined by
then are compared all with all: the list is split into blocks, and every two blocks whose sizes
can match meet in a task of their own, which only passes on what would join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.staging import written
from tabwright.llm.text_arrays import byte_runs, lowered, split_words, spread
from tabwright.sources.tables import read_table

WORDS = 5
#: Hashes kept of each set.
SKETCH = 64
#: Share of a sketch that near-duplicates have in common at the very least: at a similarity of
#: 0.85 a smaller share is over five standard deviations away.
SHARED = 0.625
#: Classes that all meet each other in one list.
LIST = 64
#: Typical members, and neighbours by size, that each member of a longer list meets.
TYPICAL, BESIDE = 16, 4
#: Classes in a block of a longer list.
BLOCK = 512
#: Hashes kept of the sets that are compared in blocks, and how many fewer than expected two
#: near-duplicates may have in common there: five standard deviations.
WIDE, WIDE_MARGIN = 1024, 57
#: Hashes looked at together when blocks are compared.
COLUMNS = 2048
#: Sizes of near-duplicates differ by less than this factor.
NEAR_SIZE = 1.25


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.  Words are parted by ASCII white space, with A-Z
    lower-cased.  A text of fewer than five words is one shingle, one without words has none."""
    for _, data, bounds in byte_runs(texts):
        words = split_words(lowered(data), bounds)
        h = words.hashes
        joined = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
        with np.errstate(over="ignore"):
            for i in range(WORDS):
                joined = spread(joined * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(joined)])
            for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                if end - first >= WORDS:
                    yield np.unique(joined[first : end - WORDS + 1])
                elif end > first:
                    one = np.uint64(end - first)
                    for x in h[first:end]:
                        one = spread(one * np.uint64(0x9E3779B97F4A7C15) + x)
                    yield np.array([one])
                else:
                    yield np.zeros(0, np.uint64)


def sketched(docs: DataFrame, key: str, text: str, size: int = SKETCH) -> DataFrame:
    """``doc``, ``n_shingles``, ``digest`` (equal for equal sets) and ``sketch``, the ``size`` smallest hashes."""
    import hashlib

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, digests, kept = [], [], []
            for s in shingle_sets(b.column(1)):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                kept.append(s[:size].view(np.int64))
            offsets = np.append(0, np.cumsum([len(k) for k in kept])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))
            columns = [b.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "digest", "sketch"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), text)
    return rows.mapInArrow(sketch, "doc long, n_shingles long, digest binary, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """A written table of each class's rarest hashes: doc, n_shingles, ``value``, its number of ``holders``
    and ``own``, the class's hashes that nobody else has.  ``classes`` has doc, n_shingles, sketch."""
    retained = classes.select("doc", "n_shingles", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    holders = retained.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = retained.join(holders, "value")
    # Hashes that nobody else has come first in order of rarity, and bring nobody together.
    mine = Window.partitionBy("doc")
    ranked = shared.withColumn("own", F.col("k") - F.count(F.lit(1)).over(mine)).withColumn(
        "place", F.col("own") + F.row_number().over(mine.orderBy("holders", "value"))
    )
    return written(
        ranked.where(F.col("place") <= F.col("k") - F.floor(F.col("k") * SHARED) + 1).drop("k", "place"), "lists"
    )


def candidate_pairs(entered: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of classes that meet in an inverted list; in long lists not everybody does."""
    short, long = entered.where(F.col("holders") <= LIST), entered.where(F.col("holders") > LIST)

    def side(lists: DataFrame, name: str) -> DataFrame:
        return lists.select("value", F.col("doc").alias(name), F.col("n_shingles").alias(f"n_{name}"))

    all_pairs = side(short, "a").join(side(short, "b"), "value").where("a < b")
    typical = Window.partitionBy("value").orderBy("own", "doc")
    hubs = long.withColumn("place", F.row_number().over(typical)).where(F.col("place") <= TYPICAL)
    hubs = side(hubs, "b").groupBy("value").agg(F.collect_list(F.struct("b", "n_b")).alias("hubs"))
    # The lists of one group have much the same hubs, so each class gathers its own once.
    met_hubs = side(long, "a").join(hubs, "value").groupBy("a", "n_a").agg(F.collect_set("hubs").alias("hubs"))
    hub = F.explode(F.array_distinct(F.flatten("hubs"))).alias("hub")
    with_hubs = met_hubs.select("a", "n_a", hub).select("a", "n_a", "hub.b", "hub.n_b")

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for b in batches:
            b = pa.concat_batches([last, b]) if last is not None else b
            value, doc, n = (c.to_numpy() for c in b.columns)
            for step in range(1, BESIDE + 1):
                same = np.flatnonzero(value[step:] == value[:-step])
                made = [doc[same], n[same], doc[same + step], n[same + step]]
                yield pa.RecordBatch.from_arrays([pa.array(m) for m in made], ["a", "n_a", "b", "n_b"])
            last = b.slice(max(0, b.num_rows - BESIDE))

    by_size = ["value", "n_shingles", "doc"]
    neighbours = long.select("value", "doc", "n_shingles").repartitionByRange(*by_size).sortWithinPartitions(*by_size)
    neighbours = neighbours.mapInArrow(beside, "a long, n_a long, b long, n_b long")
    columns = ["a", "n_a", "b", "n_b"]
    met = all_pairs.select(columns).union(with_hubs.select(columns)).union(neighbours)
    near_size = NEAR_SIZE * F.least("n_a", "n_b") >= F.greatest("n_a", "n_b")
    return met.where(near_size & (F.col("a") != F.col("b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def unjoined_pairs(
    entered: DataFrame, component: DataFrame, docs: DataFrame, key: str, text: str, percent: int
) -> DataFrame:
    """Pairs ``a < b`` that share a long list, but no component yet, and would join two components.

    Lists with the same most typical member are compared as one, since a group's lists hold much the
    same classes.  Wide sketches are whole sets for most texts, so tasks settle those pairs themselves
    and report one for every two components; of longer texts they report every pair that may be near.
    """
    long = entered.where(F.col("holders") > LIST).select("value", "own", "doc", "n_shingles")
    long = long.join(component.toDF("doc", "part"), "doc", "left").withColumn("part", F.coalesce("part", "doc"))
    split = long.groupBy("value").agg(
        F.min(F.struct("own", "doc")).alias("hub"), (F.min("part") < F.max("part")).alias("open")
    )
    members = long.join(split.where("open").select("value", "hub.doc").toDF("value", "hub"), "value")
    members = written(members.select("hub", "doc", "n_shingles", "part").distinct(), "unjoined")
    # The largest part is one group already: its members only meet the others.
    parts = members.groupBy("hub", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("hub").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    banded = members.join(largest, "hub").select(
        "hub", "doc", "n_shingles", "part", (F.col("part") != F.col("largest")).alias("other"),
        F.floor(F.log("n_shingles") / F.log(F.lit(NEAR_SIZE))).alias("band"),
    )
    kind = ["hub", "other", "band"]
    sizes = banded.groupBy(*kind).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = sizes.select(*kind, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    named = F.struct("other", "band", "block")
    left, right = blocks.select("hub", named.alias("x")), blocks.select("hub", named.alias("y"))
    meet = left.join(right, "hub").where("x <= y and y.other and abs(x.band - y.band) <= 1")
    sent = meet.select("hub", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("mine"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    texts = texts.join(members.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    wide = written(sketched(texts, "doc", "text", WIDE).select("doc", "sketch"), "wide-sketches")
    dealt = banded.join(sizes, kind).withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    dealt = dealt.select("hub", named.alias("mine"), "doc", "n_shingles", "part")
    met = dealt.join(sent, ["hub", "mine"]).join(wide, "doc").select(
        "hub", "x", "y", (F.col("mine") == F.col("x")).alias("first"), "doc", "n_shingles", "part", "sketch"
    )

    def compare(block: pa.Table) -> pa.Table:
        first, doc, n, part = (block[c].to_numpy() for c in ("first", "doc", "n_shingles", "part"))
        # A block that meets itself has one side only.
        x = np.flatnonzero(first)
        y = x if first.all() else np.flatnonzero(~first)
        common = _common(list(_lists(pa.concat_arrays(block["sketch"].chunks))), x, y)
        longer = np.maximum(n[x][:, None], n[y])
        # What near-duplicates of these sizes have in common, and how much of it the sketches hold.
        needed = percent * (n[x][:, None] + n[y]) / (100 + percent) * np.minimum(1, WIDE / longer)
        whole = longer <= WIDE
        near = (common >= needed - np.where(whole, 1e-6, WIDE_MARGIN)) & (part[x][:, None] != part[y])
        i, j = np.nonzero(near & whole)
        _, one = np.unique(np.sort(np.column_stack([part[x[i]], part[y[j]]]), axis=1), axis=0, return_index=True)
        more_i, more_j = np.nonzero(near & ~whole)
        a, b = doc[x[np.append(i[one], more_i)]], doc[y[np.append(j[one], more_j)]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return met.groupBy("hub", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def _common(sets: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many values each of the sets numbered ``x`` shares with each of those numbered ``y``."""
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = (holders > 1)[column]
    column, row = (np.cumsum(holders > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[here], column[here] - start] = 1
        out += held[x] @ held[y].T
    return out


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose union sketch has enough hashes of both."""
    sketches = classes.select("doc", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = np.zeros(b.num_rows, bool)
            for i, (x, y) in enumerate(zip(_lists(b.column(2)), _lists(b.column(3)), strict=True)):
                merged = np.sort(np.concatenate([x, y]).view(np.uint64))
                twice = merged[1:] == merged[:-1]
                # Of the union's smallest hashes, those in both sketches.
                size = min(SKETCH, len(merged) - int(twice.sum()))
                distinct = np.append(0, np.cumsum(~twice))
                keep[i] = twice[distinct[1:] - 1 + twice < size].sum() >= SHARED * size if size else False
            yield b.select(["a", "b"]).filter(pa.array(keep))

    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long")


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True))


def _confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    named = written(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "candidates")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).join(named, "doc", "left_semi")
    texts = written(texts.dropDuplicates(["doc"]), "candidate-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(shingle_sets(b.column(2)), shingle_sets(b.column(3)), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: key, ``n_shingles``, ``component_id`` (the smallest key that chains
    of near-duplicates lead to, its own included) and ``kept`` (key equals component_id).

    Two documents are linked if their sets' intersection is at least ``percent`` percent of their
    union; at less than 85 the sketches' margins would have to be wider.  Null, empty and wordless
    texts are linked with nothing.  Keys are integers and should be unique.
    """
    sets = written(sketched(docs, key, text), "sketches")
    firsts = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc").alias("first"))
    members = written(
        sets.drop("sketch").join(firsts, "digest", "left").select("doc", "n_shingles", F.coalesce("first", "doc").alias("class")),
        "members",
    )
    classes = written(
        sets.where("n_shingles > 0").join(firsts.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"]).drop("digest"),
        "classes",
    )
    lists = inverted_lists(classes)
    likely = written(_estimated(candidate_pairs(lists), classes), "likely")
    links = written(_confirmed(likely, docs, key, text, percent), "confirmed")
    component = written(connected_components(links), "components")
    unjoined = written(unjoined_pairs(lists, component, docs, key, text, percent), "likely")
    unjoined = unjoined.join(likely, ["a", "b"], "left_anti")  # those were compared
    if not unjoined.isEmpty():
        more = written(_confirmed(unjoined, docs, key, text, percent), "confirmed")
        component = connected_components(component.toDF("a", "b").union(more))
    found = members.join(component.toDF("class", "component"), "class", "left")
    smallest = F.coalesce("component", "class")
    return found.select(
        F.col("doc").alias(key), "n_shingles", smallest.alias("component_id"),
        (F.col("doc") == smallest).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
