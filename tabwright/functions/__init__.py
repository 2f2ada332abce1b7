"""Column expressions: fixed-code recoding and raw-record tokenising."""

from tabwright.functions.recode import (
    EMBARKED_CODES,
    LINE_EMBARKED_CODES,
    LINE_SEX_CODES,
    SEX_CODES,
    recode,
)
from tabwright.functions.records import (
    count_missing,
    field,
    has_missing,
    is_blank,
    join_fields,
    mark_missing,
    pad_fields,
    split_fields,
    starts_with_digit,
    strict_number,
)

__all__ = [
    "EMBARKED_CODES",
    "LINE_EMBARKED_CODES",
    "LINE_SEX_CODES",
    "SEX_CODES",
    "recode",
    "count_missing",
    "field",
    "has_missing",
    "is_blank",
    "join_fields",
    "mark_missing",
    "pad_fields",
    "split_fields",
    "starts_with_digit",
    "strict_number",
]
