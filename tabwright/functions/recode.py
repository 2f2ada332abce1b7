"""Recoding columns through fixed lookups, as JVM-side ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes of the cleaned table: Sex male 1, female 0; port of embarkation S 0, C 1, Q 2.
SEX_CODES = {"male": 1, "female": 0}
EMBARKED_CODES = {"S": 0, "C": 1, "Q": 2}

# Codes of the raw-line parser: Sex female 0, male 1; port C 0, S 1, Q 2.
LINE_SEX_CODES = {"female": 0, "male": 1}
LINE_EMBARKED_CODES = {"C": 0, "S": 1, "Q": 2}


def recode(
    column: str | Column,
    mapping: Mapping[str, int | float],
    *,
    on_unknown: str = "null",
    default: int | float | None = None,
    name: str | None = None,
    dtype: str = "int",
) -> Column:
    """Replace values by exact match through ``mapping``.

    ``on_unknown`` decides what any other value becomes:

    * ``"null"``    -- null (nulls stay null);
    * ``"default"`` -- ``default``, which also replaces nulls;
    * ``"error"``   -- the job fails with a message naming the column and the value
      (nulls stay null).  The check is lazy: it fires when the column is computed.
    """
    c = F.col(column) if isinstance(column, str) else column
    label = name or (column if isinstance(column, str) else "value")
    expr = None
    for value, code in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        expr = F.when(F.lit(False), F.lit(None))
    if on_unknown == "null":
        out = expr
    elif on_unknown == "default":
        out = expr.otherwise(F.lit(default))
    elif on_unknown == "error":
        message = F.concat(F.lit(f"unknown value in column {label}: '"), c, F.lit("'"))
        out = expr.when(c.isNotNull(), F.raise_error(message))
    else:
        raise ValueError(f"on_unknown must be null, default or error, not {on_unknown!r}")
    return out.cast(dtype)
