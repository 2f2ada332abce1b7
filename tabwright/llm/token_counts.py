"""Token counts of whole texts, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.tokenizing import DEFAULT_TOKENIZER, encoder_for
from tabwright.sources.tables import read_table


def count_tokens(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Arrow batches are cut into runs of even bytes; texts longer than a run are cut at white
    space where the tokenizer drops it.  No shuffle takes place.  A null text counts as empty
    (0 bytes, 0 tokens); null and repeated keys keep their rows; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            encoder = encoder_for(tokenizer)
            texts = b.column(1)
            n = encoder.lengths(texts)
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), size, pa.array(n), pa.array(n > limit)], [key, "n_bytes", "n_tokens", "over_limit"]
            )

    schema = f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(key, text).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the corpus."""
    return count_tokens(read_table(spark, folder, "documents"))
