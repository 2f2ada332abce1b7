"""Finding and removing benchmark passages in training documents.

Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
lower-cased.  Every run of ten words of a benchmark item is a window; an item of fewer words is
one window as a whole.  A document word is hit if it lies inside any occurrence of a window.
The windows are compared as text, so a hit is never a hash collision.

Everything here is DataFrame functions.  The benchmark's windows are broadcast while they are
small, which is checked; a larger benchmark is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.staging import written
from tabwright.sources.tables import read_table

WINDOW = 10
#: Windows of a long document are built block by block, this many words at a time.
BLOCK_WORDS = 2048
#: Text bytes of all windows up to which they are sent to every executor.
BROADCAST_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same in texts as they are written, where A-Z belong to words.
WRITTEN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
AFTER_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """The text's words in order; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _window(words: Column, start: Column | int, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _windows(words: Column, length: int, most: int | None = None) -> Column:
    """``(start, length, window)`` of every run of ``length`` words, ``start`` counted from 0."""
    last = F.size(words) - length + 1
    if most is not None:
        last = F.least(last, F.lit(most))
    made = F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda i: F.struct((i - 1).alias("start"), F.lit(length).alias("length"), _window(words, i, length).alias("window")),
    )
    return F.when(last >= 1, made).otherwise(F.slice(made, 1, 0))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each distinct window with its length and the items that hold it."""
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words"))
    n = F.size("words")
    whole = F.array(
        F.struct(F.lit(0).alias("start"), n.alias("length"), F.array_join("words", " ").alias("window"))
    )
    found = F.when(n >= window, _windows(F.col("words"), window)).otherwise(whole)
    return (
        items.where(n > 0)
        .select("item", F.explode(found).alias("w"))
        .groupBy(F.col("w.length").alias("length"), F.col("w.window").alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``items`` and ``spans``.

    ``items`` are the benchmark items with windows in the document, in order.  ``spans`` are the
    maximal runs of hit words as ``(start, stop)``, counted from 0, ``stop`` excluded.  Null and
    empty texts have no words and no spans, and neither have benchmark items without words.
    Repeated and null keys keep their rows.
    """
    windows = written(benchmark_windows(benchmark, window=window), "benchmark-windows")
    size, lengths = windows.agg(
        F.coalesce(F.sum(F.octet_length("window") + 8 * F.size("items")), F.lit(0)), F.collect_set("length")
    ).first()
    lengths = sorted({*lengths, window})
    if size <= BROADCAST_BYTES:
        windows = F.broadcast(windows)

    worded = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), words_of(F.col(text)).alias("words")
    )
    n = F.size("words")
    # One block in a row: an empty document has one, too, which carries its word count on.
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(BLOCK_WORDS)),
        lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, BLOCK_WORDS + window - 1).alias("words")),
    )
    blocked = worded.select("row", "key", n.alias("n_words"), F.explode(blocks).alias("b"))
    nothing = F.array(F.struct(F.lit(-1).alias("start"), F.lit(0).alias("length"), F.lit("").alias("window")))
    made = F.concat(nothing, *[_windows(F.col("b.words"), size_, BLOCK_WORDS) for size_ in lengths])
    candidates = blocked.select("row", "key", "n_words", F.col("b.at").alias("at"), F.explode(made).alias("w")).select(
        "row", "key", "n_words", (F.col("at") + F.col("w.start")).alias("start"),
        F.col("w.length").alias("length"), F.col("w.window").alias("window"),
    )
    hits = candidates.join(windows, ["length", "window"], "left").where(
        F.col("items").isNotNull() | (F.col("length") == 0)
    )
    span = F.when(F.col("length") > 0, F.struct("start", (F.col("start") + F.col("length")).alias("stop")))
    per_doc = hits.groupBy("row", "key", "n_words").agg(
        F.array_sort(F.collect_list(span)).alias("found"), F.collect_set("items").alias("items")
    )
    return per_doc.select(
        F.col("key").alias(key),
        "n_words",
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        _merged(F.col("found")).alias("spans"),
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    kind = "array<struct<start:int,stop:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["stop"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    return F.when(F.size(spans) == 0, F.array().cast(kind)).otherwise(
        F.aggregate(spans.cast(kind), F.array().cast(kind), add)
    )


def hit_words(spans: Column) -> Column:
    """The number of words in ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + (s["stop"] - s["start"]))


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", whole_documents: bool = False
) -> DataFrame:
    """``docs`` without the benchmark passages: the hit words and what separates them from the
    next word go, or with ``whole_documents`` every document that has any.

    Clean documents stay exactly as they are.  Rows that share a key share their spans.
    """
    found = find_contamination(docs, benchmark, key, text).where(F.size("spans") > 0)
    spans = _merged(F.array_sort(F.flatten(F.collect_list("spans"))))
    hit = written(found.groupBy(F.col(key).alias("_key")).agg(spans.alias("_spans")), "contaminated")
    same = docs[key].eqNullSafe(hit["_key"])
    if whole_documents:
        return docs.join(hit, same, "left_anti")
    # Each word with what follows it, cut once per document: a one-element generator keeps the
    # lambda below from repeating it.
    pieces = F.when(F.col("_spans").isNotNull(), F.regexp_extract_all(text, F.lit(WRITTEN_WORD + AFTER_WORD), F.lit(0)))
    cut = docs.join(hit, same, "left").withColumn("_pieces", F.explode(F.array(pieces)))
    starts = F.concat(F.array(F.lit(0)), F.col("_spans.stop"))
    stops = F.concat(F.col("_spans.start"), F.array(F.size("_pieces")))
    kept = F.zip_with(starts, stops, lambda a, b: F.array_join(F.slice("_pieces", a + 1, F.greatest(b - a, F.lit(0))), ""))
    cleaned = F.concat(F.regexp_extract(text, "^" + AFTER_WORD, 0), F.array_join(kept, ""))
    return cut.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cleaned)).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
