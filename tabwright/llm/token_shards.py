"""Token ids in binary shards with constant-time access by document key.

A corpus folder holds pairs of files, one pair per shard:

``<shard>.ids``
    the ids of its documents one after another, little-endian and unsigned, nothing else: 16-bit if
    the vocabulary fits, else 32-bit;
``<shard>.idx``
    a NumPy archive: ``keys`` and ``bounds`` (document i of the shard holds the ids from
    ``bounds[i]`` up to ``bounds[i + 1]``), ``keyed`` (false where a key is null), ``id_bytes``, and
    the index: the levels of a minimal perfect hash, and for each of its slots the document's
    number and a 32-bit fingerprint of its key.

``manifest`` is a Parquet table with a row per shard.  Shards follow each other in ascending
key order, so the manifest's first keys tell which shard holds a key.  Only shards named there
count: a task that is repeated after a lost executor writes new files and leaves no trace here.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.perfect_hash import PerfectHash, mixed
from tabwright.llm.tokenizing import DEFAULT_TOKENIZER, encoder_for
from tabwright.session import fresh_path
from tabwright.sources.tables import read_table

#: Ids after which a shard ends; a document is never split over shards.
SHARD_IDS = 32 << 20
#: Ids read at once when a shard is read through.
READ_IDS = 4 << 20
#: Seed of the fingerprints; the hash levels use 0, 1, 2, ...
FINGERPRINT = 1_000

MANIFEST = "shard string, first_key long, last_key long, n_docs long, n_ids long"


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, FINGERPRINT) >> np.uint64(32)).astype(np.uint32)


class _ShardWriter:
    """Collects the documents of one shard; ids go to the payload file as they come."""

    def __init__(self, folder: str, id_type: np.dtype) -> None:
        self._files, root = fs.FileSystem.from_uri(folder)
        self._id_type = np.dtype(id_type).newbyteorder("<")
        self.name = uuid.uuid4().hex
        self._path = f"{root}/{self.name}"
        self._payload = self._files.open_output_stream(f"{self._path}.ids")
        self._keys: list[int | None] = []
        self._bounds = [0]

    @property
    def n_ids(self) -> int:
        return self._bounds[-1]

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._payload.write(ids.astype(self._id_type).tobytes())
        self._keys.append(key)
        self._bounds.append(self._bounds[-1] + len(ids))

    def close(self) -> tuple[str, int | None, int | None, int, int]:
        self._payload.close()
        keyed = np.array([k is not None for k in self._keys])
        keys = np.array([k or 0 for k in self._keys], dtype=np.int64)
        distinct, first = np.unique(keys[keyed], return_index=True)
        numbers = np.flatnonzero(keyed)[first]  # of a repeated key, the first document
        index = PerfectHash.build(distinct)
        slots = index.slots(distinct)
        document, print_ = np.empty(len(slots), np.uint32), np.empty(len(slots), np.uint32)
        document[slots], print_[slots] = numbers, _fingerprints(distinct)
        held = io.BytesIO()
        np.savez(
            held, keys=keys, keyed=keyed, id_bytes=self._id_type.itemsize, bounds=np.array(self._bounds), document=document, fingerprint=print_,
            level_sizes=np.array([len(x) for x in index.levels], dtype=np.int64),
            levels=np.packbits(np.concatenate([*index.levels, np.zeros(0, bool)])),
        )
        with self._files.open_output_stream(f"{self._path}.idx") as out:
            out.write(held.getvalue())
        ends = (int(distinct[0]), int(distinct[-1])) if len(distinct) else (None, None)
        return self.name, *ends, len(keys), self.n_ids


def write_shards(
    docs: DataFrame,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int | None = 1,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Encode every text, write the shards to ``folder`` in ascending key order, return the manifest.

    ``end_id`` closes each document.  ``folder`` must be new and reachable from every executor.
    A null text holds the end id alone.  Documents with a null key come first and can only be
    read through; of a repeated key all documents are stored, and a lookup finds one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done = None, []
        closing = np.array([] if end_id is None else [end_id], dtype=np.uint32)
        for b in batches:
            encoder = encoder_for(tokenizer)
            for k, ids in zip(b.column(0).to_pylist(), encoder.ids(b.column(1)), strict=True):
                if shard and shard.n_ids >= shard_ids:
                    done.append(shard.close())
                    shard = None
                shard = shard or _ShardWriter(folder, encoder.id_type)
                shard.add(k, np.concatenate([ids, closing]))
        if shard:
            done.append(shard.close())
        names = ["shard", "first_key", "last_key", "n_docs", "n_ids"]
        kinds = [pa.string(), *[pa.int64()] * 4]
        columns = list(zip(*done, strict=True)) if done else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in key order with ``start``, the number of ids in the shards before each.

    A row per shard, tens of megabytes of ids each, so the list is small enough for one place.
    """
    rows = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()
    start, out = 0, []
    # Shards without any key come first, as their documents do.
    for r in sorted(rows, key=lambda r: (r.first_key is not None, r.first_key or 0, r.last_key or 0)):
        out.append((*r, start))
        start += r.n_ids
    return spark.createDataFrame(out, f"{MANIFEST}, start long")


class _Shard:
    """One shard opened for reading."""

    def __init__(self, folder: str, name: str) -> None:
        self._files, root = fs.FileSystem.from_uri(folder)
        self._path = f"{root}/{name}.ids"
        with self._files.open_input_stream(f"{root}/{name}.idx") as f:
            held = np.load(io.BytesIO(f.read()))
        self.keys, self.keyed, self.bounds = held["keys"], held["keyed"], held["bounds"]
        self._id_bytes = int(held["id_bytes"])
        self._document, self._fingerprint = held["document"], held["fingerprint"]
        sizes = held["level_sizes"]
        bits = np.unpackbits(held["levels"], count=int(sizes.sum())).astype(bool)
        self._index = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of the documents numbered ``first`` up to ``last`` in a row."""
        a, b = int(self.bounds[first]), int(self.bounds[last])
        with self._files.open_input_file(self._path) as f:
            ids = np.frombuffer(f.read_at(self._id_bytes * (b - a), self._id_bytes * a), dtype=f"<u{self._id_bytes}")
        return ids.astype("<u4")

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """The number of the document that the index gives for each key; -1 for a key not held."""
        slots = self._index.slots(keys)
        held = slots >= 0
        held[held] = self._fingerprint[slots[held]] == _fingerprints(keys[held])
        numbers = np.full(len(keys), -1, np.int64)
        numbers[held] = self._document[slots[held]]
        numbers[held & (self.keys[numbers] != keys)] = -1
        return numbers

    def find(self, key: int) -> np.ndarray | None:
        number = int(self.locate(np.array([key]))[0])
        return self.read(number, number + 1) if number >= 0 else None

    def through_index(self, first: int, last: int) -> np.ndarray:
        """The numbers ``first`` up to ``last``, each found by its key.

        Documents without a key, and all but the first of a repeated key, can't be looked up and
        stand for themselves.
        """
        numbers = np.arange(first, last)
        keys, keyed = self.keys[first:last], self.keyed[first:last]
        again = (numbers > 0) & (keys == self.keys[numbers - 1]) & self.keyed[numbers - 1]
        own = keyed & ~again
        numbers[own] = self.locate(keys[own])
        if (numbers < first).any() or (numbers >= last).any():
            raise ValueError("the index doesn't lead to every document of its shard")
        return numbers


class TokenShards:
    """Keyed access to a written corpus: ``TokenShards(spark, folder).get(doc_id)``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._shards = [r for r in read_manifest(spark, folder).collect() if r.first_key is not None]
        self._firsts = np.array([r.first_key for r in self._shards], dtype=np.int64)
        self._open = lru_cache(maxsize=64)(lambda name: _Shard(folder, name))

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        at = int(np.searchsorted(self._firsts, key, side="right")) - 1
        return self._open(self._shards[at].shard).find(key) if at >= 0 else None


def read_documents(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Look up every document: per document its key, ``start`` (ids before it in the corpus),
    ``n_tokens`` and ``ids_crc32`` (unsigned CRC-32 of its ids as little-endian 32-bit numbers).

    Shards are read in large blocks; where a document lies in them comes from the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                shard = _Shard(folder, row["shard"])
                first, n = 0, len(shard.keys)
                while first < n:
                    last = int(np.searchsorted(shard.bounds, shard.bounds[first] + READ_IDS, side="right")) - 1
                    last = min(n, max(first + 1, last))
                    ids = shard.read(first, last)
                    found = shard.through_index(first, last)
                    starts, ends = shard.bounds[found], shard.bounds[found + 1]
                    before = shard.bounds[first]
                    sums = [zlib.crc32(ids[i:j]) for i, j in zip(starts - before, ends - before, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard.keys[first:last], mask=~shard.keyed[first:last]),
                            pa.array(row["start"] + starts),
                            pa.array(ends - starts),
                            pa.array(sums, pa.int64()),
                        ],
                        [key, "start", "n_tokens", "ids_crc32"],
                    )
                    first = last

    shards = read_manifest(spark, folder)
    # One shard per task as far as there are partitions; a shard is some megabytes.
    return shards.repartition(max(1, shards.count()), "shard").mapInArrow(
        read, f"`{key}` long, start long, n_tokens long, ids_crc32 long"
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as token shards and report every document as read back from them."""
    target = fresh_path(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), target)
    return read_documents(spark, target)
