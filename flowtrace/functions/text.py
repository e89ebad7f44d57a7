"""Expressions for trimming raw strings and parsing numbers and timestamps.

Whitespace means Unicode whitespace throughout; Spark's built-in ``trim`` only strips ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, replace, substring, when

ColumnOrName = Column | str

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"(?U)^\s*+(?:{pattern})\s*+\z"


def _has_visible_ascii_ends(text: Column) -> Column:
    """Return true if the text starts and ends with visible ASCII. This fast path lets most values skip the regex."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    text = as_column(text)
    return when(_has_visible_ascii_ends(text), text).otherwise(
        regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    text = as_column(text)
    return ~(text.between("!", "~") | text.rlike(r"(?U)\S")).eqNullSafe(True)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with an optional sign; null if the text is invalid."""
    text = as_column(text)
    # The cast accepts the same grammar, but has different rules for leading and trailing characters.
    unpadded = regexp_extract(text, _anchor_with_whitespace(f"({_INTEGER_PATTERN})"), 1)
    return (
        when(_has_visible_ascii_ends(text), text)
        .when(unpadded != "", unpadded)
        .try_cast("bigint")
    )


def is_bad_integer(text: ColumnOrName) -> Column:
    """Return true if the text is neither blank nor a 64-bit integer."""
    return parse_integer(text).isNull() & ~is_blank(text)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, fraction and exponent as a double; null if the text is invalid."""
    return when(
        as_column(text).rlike(_anchor_with_whitespace(_DECIMAL_PATTERN)),
        trimmed(text).cast("double"),
    )


def is_bad_decimal(text: ColumnOrName) -> Column:
    """Return true if the text is neither blank nor a decimal number."""
    return (
        as_column(text)
        .rlike(_anchor_with_whitespace(f"{_DECIMAL_PATTERN}|"))
        .eqNullSafe(False)
    )


def parse_time(text: ColumnOrName) -> Column:
    """A time written like ``2025/01/05 03:07`` or ``2025/1/5 3:07``; null for any other text."""
    with_dashes = replace(trimmed(text), lit("/"), lit("-"))
    return when(
        as_column(text).rlike(_anchor_with_whitespace(_TIMESTAMP_PATTERN)),
        with_dashes.try_cast("timestamp"),
    )
