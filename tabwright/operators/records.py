"""Raw delimited lines to records: tokenising, completeness, typed parsing, quarantine.

All steps are narrow (no shuffle): each line is tokenised once into an array column and
later steps read that array, so a whole ingest is one pipelined stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.records import (
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    has_missing,
    is_blank,
    mark_missing,
    pad_fields,
    split_fields,
    starts_with_digit,
)


def data_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Lines that begin with an ASCII digit (drops headers, blanks, signs, stray text)."""
    return df.where(starts_with_digit(value))

#: The parsed field that tells lines with too many or too few fields.
MISCOUNTED = "_miscounted"


def tokenize(df: DataFrame, width: int, value: str = "value", sep: str = ",") -> DataFrame:
    """Add ``n_fields`` (the raw token count) and ``fields``: the tokens split at every
    separator (quotes ignored), padded with nulls to ``width``, empty tokens as null."""
    raw = parse_once(df, split_fields(value, sep), "_tokens").withColumn("n_fields", F.size("_tokens"))
    return parse_once(raw, mark_missing(pad_fields("_tokens", width)), "fields").drop("_tokens")


def complete_records(df: DataFrame, width: int, fields: str = "fields", n_fields: str = "n_fields",
                     allow_longer: bool = False) -> DataFrame:
    """Records with no missing token; longer records are dropped unless ``allow_longer``."""
    cond = ~has_missing(fields)
    if not allow_longer:
        cond = cond & (F.col(n_fields) <= width)
    return df.where(cond)


def csv_fields(value: str | Column, names: Sequence[str], sep: str = ",") -> Column:
    """Parse a line as CSV with double-quote quoting into a struct of string ``names``.

    Missing trailing fields and empty fields are null; fields beyond ``names`` are ignored.
    The extra field ``MISCOUNTED`` holds the line if it has more or fewer fields than ``names``.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in [*names, MISCOUNTED])
    v = F.col(value) if isinstance(value, str) else value
    return F.from_csv(
        v,
        ddl,
        {
            "sep": sep,
            "quote": '"',
            "escape": '"',
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": MISCOUNTED,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    The value is produced by a generator (a one-element ``explode``), which the optimizer
    never inlines: filters and expressions on its fields read the column instead of
    repeating the parse for every field they touch.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def rejection_reason(
    value: str | Column,
    parsed: str | Column,
    whole_fields: Sequence[str],
    number_fields: Sequence[str],
) -> Column:
    """Why a line is not a well-formed data record, or null when it is.

    Reasons, first that applies: ``empty`` (only spaces), ``no_digit`` (does not begin with
    an ASCII digit), ``field_count`` (CSV gives other than the expected fields), ``bad_number``
    (a ``whole_fields`` value is not a whole number, or a non-empty ``number_fields`` value
    is not a number).
    """
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    bad = F.lit(False)
    for name in whole_fields:
        bad = bad | ~F.coalesce(F.trim(p[name]).rlike(WHOLE_NUMBER), F.lit(False))
    for name in number_fields:
        bad = bad | (p[name].isNotNull() & ~F.coalesce(F.trim(p[name]).rlike(DECIMAL_NUMBER), F.lit(False)))
    return (
        F.when(is_blank(v), F.lit("empty"))
        .when(~starts_with_digit(v), F.lit("no_digit"))
        .when(p[MISCOUNTED].isNotNull(), F.lit("field_count"))
        .when(bad, F.lit("bad_number"))
    )
