"""From a raw document table to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, with the same
columns; the last one returns the packed sequences.  ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import remove_contamination
from tabwright.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tabwright.llm.near_duplicates import group_near_duplicates
from tabwright.llm.packing import pack
from tabwright.llm.repeated_passages import remove_repeats
from tabwright.llm.staging import written
from tabwright.sources.tables import read_table

#: Words in a row that two places must share to count as a repeated passage.
REPEATED_WORDS = 51


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language of the corpus.

    The model learns from the documents' own language tags; without any tag, all documents stay.
    """
    model = fit_languages(docs, reject_unknown=True)
    if model is None:
        return docs
    found = identify_languages(docs, model, keep_text=True)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of passages of over 50 words; documents that held nothing else go."""
    cleaned = remove_repeats(docs, length=REPEATED_WORDS, by_words=True)
    return _with_length(cleaned).where(F.col("text").isNull() | (F.col("text") != ""))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every passage that a benchmark item shares."""
    return _with_length(remove_contamination(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, each with the sources' shares."""
    return pack(docs)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
