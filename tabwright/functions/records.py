"""Column expressions for raw delimited records.

A record is tokenised once into an ``array<string>`` and every later step works on that
array with built-in higher-order functions, so parsing stays inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number and a decimal number as text (optional sign, optional exponent).
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_digit(value: str | Column) -> Column:
    """True when the text begins with an ASCII digit 0-9 (false for empty text)."""
    return F.substring(_col(value), 1, 1).between("0", "9")


def is_blank(value: str | Column) -> Column:
    """True when the text holds nothing but spaces."""
    return F.rtrim(_col(value)) == ""


def split_fields(value: str | Column, sep: str = ",") -> Column:
    """Cut at every separator, quotes included, keeping empty fields (also trailing ones)."""
    return F.split(_col(value), re.escape(sep), -1)


def pad_fields(fields: str | Column, width: int) -> Column:
    """Append nulls until the array holds ``width`` elements; longer arrays are unchanged."""
    f = _col(fields)
    missing = F.greatest(F.lit(0), F.lit(width) - F.size(f))
    return F.concat(f, F.array_repeat(F.lit(None).cast("string"), missing))


def mark_missing(fields: str | Column) -> Column:
    """Replace empty elements by null; elements of spaces are kept."""
    return F.transform(_col(fields), lambda x: F.nullif(x, F.lit("")))


def count_missing(fields: str | Column) -> Column:
    return F.size(F.filter(_col(fields), lambda x: x.isNull()))


def has_missing(fields: str | Column) -> Column:
    return F.exists(_col(fields), lambda x: x.isNull())


def field(fields: str | Column, i: int) -> Column:
    """Element ``i`` (from 0), null when the array is shorter."""
    return F.get(_col(fields), i)


def join_fields(fields: str | Column, start: int, sep: str = ",", missing: str = "null") -> Column:
    """Join elements ``start`` (from 0) to the last with ``sep``, writing nulls as ``missing``."""
    f = _col(fields)
    return F.array_join(F.slice(f, start + 1, F.greatest(F.lit(0), F.size(f) - start)), sep, missing)


def strict_number(text: str | Column, name: str, dtype: str = "double") -> Column:
    """Trim and cast to ``dtype``; text that is not a number fails the job naming ``name``.

    Null stays null.  The check is lazy, like every Spark expression.
    """
    t = F.trim(_col(text))
    parsed = t.try_cast(dtype)
    message = F.concat(F.lit(f"column {name} is not a number: '"), t, F.lit("'"))
    return F.when(t.isNull(), F.lit(None).cast(dtype)).when(
        parsed.isNull(), F.raise_error(message).cast(dtype)
    ).otherwise(parsed)
