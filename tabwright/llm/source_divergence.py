"""How the wording of each source differs from the rest of its language.

Texts are cut at white space into chunks, which repeat far more often than texts do.  Each task
counts the chunks of its documents.  The counts are dealt out by chunk, so that every distinct
chunk is split into terms once, and its terms take over its counts and documents.  These are then
dealt out by term and summed.

A term counts if enough documents contain it.  For that, the numbers of ``enough`` documents are
as good as those of all, so no chunk or term carries more of them, however frequent it is.
Between the steps, counts travel in packed columns, thousands of them in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.staging import written
from tabwright.llm.text_arrays import span_hashes
from tabwright.sources.tables import read_table

#: Bytes of text whose chunks are counted together.
RUN_BYTES = 16 << 20
#: Terms whose frequencies in all sources are compared in one block.
BLOCK = 1024
UNIT = 1_000_000_000
#: Terms are runs of ASCII letters and characters beyond ASCII; all other bytes become spaces.
_TERMS_ONLY = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))
_PACKED = "bucket int, packed binary"


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last row of runs of about ``RUN_BYTES``; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + RUN_BYTES, side="right")))
        yield row, end
        row = end


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of ``values`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(values[order], starts) if len(starts) else values[:0]


class _Counts:
    """Occurrences by name and group, and documents by name and language.

    A name is a chunk or a term; a group is a language and source.  Entries hold the places of
    their names, groups and languages in the lists of these.
    """

    def __init__(self, names: pa.Array, langs: pa.Array, sources: pa.Array, times: list[np.ndarray], documents: list[np.ndarray]) -> None:
        self.names, self.langs, self.sources = names, langs, sources
        self.times = times  # name, group, occurrences
        self.documents = documents  # name, first group with the language, document number

    def combined(self, enough: int) -> _Counts:
        """One entry per name and group, and at most ``enough`` documents per name and language."""
        n = max(1, len(self.langs))
        keys, sums = _summed(self.times[0].astype(np.int64) * n + self.times[1], self.times[2])
        order = np.lexsort((self.documents[2], place := self.documents[0].astype(np.int64) * n + self.documents[1]))
        place, number = place[order], self.documents[2][order]
        new = np.append(True, (place[1:] != place[:-1]) | (number[1:] != number[:-1]))[: len(place)]
        place, number = place[new], number[new]
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
        kept = np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place)))) < enough
        place, number = place[kept], number[kept]
        return _Counts(self.names, self.langs, self.sources, [keys // n, keys % n, sums], [place // n, place % n, number])

    def dealt(self, buckets: int) -> pa.RecordBatch:
        """Packed entries, one row for each bucket of names."""
        data = self.names.cast(pa.large_string())
        offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        bucket = (span_hashes(raw, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, bounds = self.names.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        entries = []
        for columns in (self.times, self.documents):
            moved = place[columns[0]]
            by_name = np.argsort(moved, kind="stable")
            entries.append(([moved[by_name], *(c[by_name] for c in columns[1:])], np.searchsorted(moved[by_name], bounds)))
        made = []
        for i in np.flatnonzero(np.diff(bounds)):
            parts = [names[bounds[i] : bounds[i + 1]], self.langs, self.sources]
            for columns, ends in entries:
                own = slice(ends[i], ends[i + 1])
                parts += [pa.array((columns[0][own] - bounds[i]).astype(np.int32)), pa.array(columns[1][own].astype(np.int32)), pa.array(columns[2][own])]
            made.append((i, _pack(parts)))
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in made], pa.int32()), pa.array([b for _, b in made], pa.binary())], ["bucket", "packed"]
        )

    @classmethod
    def gathered(cls, packed: pa.ChunkedArray) -> _Counts:
        """The entries of many packed rows, with equal names, languages and sources in one place."""
        parts = [_unpack(b.as_buffer()) for b in packed]
        names = pa.chunked_array([p[0] for p in parts]).combine_chunks().dictionary_encode()
        groups = pa.table({"lang": pa.chunked_array([p[1] for p in parts]), "source": pa.chunked_array([p[2] for p in parts])})
        langs, sources = (groups[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
        pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        distinct, first, group_of = np.unique(pairs, return_index=True, return_inverse=True)
        name_of = names.indices.to_numpy()
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        name_at = group_at = 0
        for p in parts:
            for k in (0, 3):
                columns[k].append(name_of[p[3 + k].to_numpy() + name_at])
                columns[k + 1].append(group_of[p[4 + k].to_numpy() + group_at])
                columns[k + 2].append(p[5 + k].to_numpy())
            name_at += len(p[0])
            group_at += len(p[1])
        whole = [np.concatenate(c) for c in columns]
        first_of_lang = np.searchsorted(distinct // len(sources.dictionary), distinct // len(sources.dictionary))
        whole[4] = first_of_lang[whole[4]]
        taken = groups.take(pa.array(first)).combine_chunks()
        return cls(names.dictionary, taken["lang"].combine_chunks(), taken["source"].combine_chunks(), whole[:3], whole[3:])


def _pack(columns: list[pa.Array]) -> bytes:
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    batch = pa.RecordBatch.from_arrays(lists, [str(i) for i in range(len(lists))])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(packed: pa.Buffer) -> list[pa.Array]:
    return [c.flatten() for c in pa.ipc.open_stream(packed).read_next_batch().columns]


def _count_run(texts: pa.Array, langs: pa.Array, sources: pa.Array, first_number: int) -> _Counts:
    """Counts of the white-space chunks of a run of documents, with A-Z in lower case."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    chunks = split.flatten().dictionary_encode()
    codes, size = chunks.indices.to_numpy().astype(np.int64), max(1, len(chunks.dictionary))
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    pairs, times = _summed(rows * size + codes, np.ones(len(codes), np.int64))
    doc, code = pairs // size, pairs % size
    groups = [c.cast(pa.string()).dictionary_encode() for c in (langs, sources)]
    of_doc = groups[0].indices.to_numpy().astype(np.int64) * len(groups[1].dictionary) + groups[1].indices.to_numpy()
    distinct, group_of = np.unique(of_doc, return_inverse=True)
    lang, source = distinct // len(groups[1].dictionary), distinct % len(groups[1].dictionary)
    names = [g.dictionary.take(pa.array(i)) for g, i in zip(groups, (lang, source), strict=True)]
    first_of_lang = np.searchsorted(lang, lang)
    entries = [code, group_of[doc], times], [code, first_of_lang[group_of[doc]], first_number + doc]
    return _Counts(chunks.dictionary.cast(pa.string()), *names, *entries)


def _as_terms(chunks: _Counts) -> _Counts:
    """The same counts by term: each chunk is split once, and each of its terms takes its entries."""
    names = chunks.names
    # Bytes that aren't part of a term become spaces where they are, so the offsets stay right.
    offset, data = names.buffers()[1:]
    spaced = pa.Array.from_buffers(pa.string(), len(names), [None, offset, pa.py_buffer(data.to_pybytes().translate(_TERMS_ONLY) if data else b"")], offset=names.offset)
    split = pc.ascii_split_whitespace(spaced)
    terms = split.flatten().dictionary_encode()
    of_chunk, per_chunk = terms.indices.to_numpy(), pc.list_value_length(split).to_numpy()
    starts = np.cumsum(per_chunk) - per_chunk

    def joined(columns: list[np.ndarray]) -> list[np.ndarray]:
        n = per_chunk[columns[0]]
        entry = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
        term = of_chunk[starts[columns[0]][entry] + within]
        real = term != (terms.dictionary.index("").as_py())  # beside leading or trailing spaces
        return [term[real], columns[1][entry][real], columns[2][entry][real]]

    return _Counts(terms.dictionary, chunks.langs, chunks.sources, joined(chunks.times), joined(chunks.documents))


def term_counts(documents: DataFrame, enough: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and its number of occurrences ``n`` there, for the terms that
    at least ``enough`` documents of the language contain.  ``documents`` has the columns text, lang
    and source without nulls; every row is a document of its own."""
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36  # documents are numbered within their task
        for b in batches:
            for i, j in _runs(b.column(0)):
                yield _count_run(*(b.column(k).slice(i, j - i) for k in range(3)), number).combined(enough).dealt(buckets)
                number += j - i

    def split(table: pa.Table) -> pa.Table:
        chunks = _Counts.gathered(table["packed"]).combined(enough)
        return pa.Table.from_batches([_as_terms(chunks).combined(enough).dealt(buckets)])

    def total(table: pa.Table) -> pa.Table:
        terms = _Counts.gathered(table["packed"]).combined(enough)
        n = len(terms.langs)
        found, documents = _summed(terms.documents[0] * n + terms.documents[1], np.ones(len(terms.documents[0]), np.int64))
        lang = terms.langs.dictionary_encode().indices.to_numpy()
        size = int(lang.max(initial=0)) + 1
        kept = found[documents >= enough]
        wanted = np.isin(terms.times[0] * size + lang[terms.times[1]], kept // n * size + lang[kept % n])
        term, group, times = (c[wanted] for c in terms.times)
        return pa.table(
            {"lang": terms.langs.take(pa.array(group)), "source": terms.sources.take(pa.array(group)), "term": terms.names.take(pa.array(term)), "n": times}
        )

    chunks = documents.select("text", "lang", "source").mapInArrow(count, _PACKED)
    terms = chunks.groupBy("bucket").applyInArrow(split, _PACKED)
    return terms.groupBy("bucket").applyInArrow(total, "lang string, source string, term string, n long")


def _share(count: Column, total: Column) -> Column:
    """``1 + floor(UNIT * count / total)`` for ``count <= total``, in whole numbers that don't overflow."""
    out, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        out, rest = out * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return out + 1


def _pair_distances(table: pa.Table) -> pa.Table:
    """Sums of absolute differences between all sources over one block of terms.

    Rows without a term give each source and the share of a term that it never uses.
    """
    lang, source, term, share = (table[c].combine_chunks() for c in ("lang", "source", "term", "share"))
    head = pc.is_null(term)
    names = source.filter(head).sort()
    rest = pc.invert(head)
    terms = term.filter(rest).dictionary_encode()
    rare = np.zeros(len(names), np.int64)
    rare[pc.index_in(source.filter(head), names).to_numpy()] = share.filter(head).to_numpy()
    shares = np.repeat(rare[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(source.filter(rest), names).to_numpy(), terms.indices.to_numpy()] = share.filter(rest).to_numpy()
    left, right, sums = [], [], []
    for i in range(len(names) - 1):
        left.append(np.full(len(names) - i - 1, i))
        right.append(np.arange(i + 1, len(names)))
        sums.append(np.abs(shares[i + 1 :] - shares[i]).sum(axis=1, dtype=np.int64))
    joined = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (left, right, sums)]
    langs = pa.array([lang[0].as_py()] * len(joined[0]), pa.string())
    return pa.table({"lang": langs, "a": names.take(pa.array(joined[0])), "b": names.take(pa.array(joined[1])), "value": joined[2]})


def source_divergence(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """How far apart the sources of each language are, and the terms that each one overuses.

    A language keeps the terms that at least ``min_documents`` of its documents contain.  A term's
    share in a source, or in the whole language, is its part of all occurrences of kept terms
    there, in billionths, with ``smoothing`` added to every count.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every other source of the
    language and the summed difference of all shares.  Part ``term`` has up to ``top_terms``
    terms of the source whose share is above the language's, and by how much.

    Null texts, languages and sources count as empty.  A language without kept terms has pairs
    of value 0.  Every row is a document of its own, also if it repeats another; further columns
    are left out.  An empty table gives no rows.  All sums are exact.
    """
    parts = {"text": text, "lang": lang, "source": source}
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in parts.items()])
    used = written(term_counts(docs, min_documents), "term-counts")

    overall = used.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = overall.groupBy("lang").agg(F.sum("n").alias("of_lang"), F.count(F.lit(1)).alias("terms"))
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("of_source"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = written(groups.na.fill(0), "source-totals")
    smooth = F.lit(smoothing).cast("long")
    of_source, of_lang = (F.col(c) + smooth * F.col("terms") for c in ("of_source", "of_lang"))
    shares = used.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", _share(F.col("n") + smooth, of_source).alias("share"))

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)).cast("int")
    unused = F.when(F.col("terms") > 0, _share(smooth, F.when(F.col("terms") > 0, of_source))).otherwise(0)
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), unused.alias("share"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    cells = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    near = heads.union(cells).groupBy("lang", "block").applyInArrow(_pair_distances, "lang string, a string, b string, value long")
    near = near.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = near.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    usual = overall.join(languages, "lang").select("lang", "term", _share(F.col("n") + smooth, of_lang).alias("usual"))
    above = shares.join(usual, ["lang", "term"]).where(F.col("share") > F.col("usual"))
    above = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of the document sources of each language."""
    return source_divergence(read_table(spark, folder, "documents"))
