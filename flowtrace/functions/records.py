"""Expressions for splitting, validating and casting single-line CSV records.

Spark's CSV parser repairs stray quotes and does not report why a record is malformed. Quarantining
needs both strict parsing and a rejection reason, so the grammar is implemented here as column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from flowtrace.functions.money import finite_or_null
from flowtrace.functions.text import (
    ColumnOrName,
    as_column,
    is_bad_decimal,
    is_bad_integer,
    parse_decimal,
    parse_integer,
)
from flowtrace.schemas import AMOUNT, BANK_COLUMNS, INTEGER

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_well_quoted(line: ColumnOrName) -> Column:
    """Return true if every double quote encloses a whole field or is escaped by doubling inside a quoted field."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_quoted(line: ColumnOrName) -> Column:
    """Split a correctly quoted CSV line into unquoted fields."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def fields_by_position(fields: ColumnOrName, schema: StructType) -> dict[str, Column]:
    """Map string fields to the schema's columns by position. Empty or missing fields become null."""
    return {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(schema.names)
    }


def parse_numeric_columns(schema: StructType) -> dict[str, Column]:
    """Parse the schema's numeric columns from string columns with the same names."""
    amounts = {
        name: finite_or_null(parse_decimal(name))
        for name in schema.names
        if schema[name].dataType == AMOUNT
    }
    integers = {
        name: parse_integer(name)
        for name in schema.names
        if schema[name].dataType == INTEGER
    }
    return amounts | integers


def has_invalid_number(schema: StructType) -> Column:
    """Return true if any numeric column in the schema has a non-blank value that does not parse as its type."""
    checks_by_type = {AMOUNT: is_bad_decimal, INTEGER: is_bad_integer}
    return reduce(
        or_,
        (
            checks_by_type[field.dataType](field.name)
            for field in schema
            if field.dataType in checks_by_type
        ),
        lit(False),
    )


def has_invalid_bank_id(schema: StructType) -> Column:
    """Return true if any bank id column in the schema is neither blank nor an integer."""
    return reduce(
        or_,
        (is_bad_integer(name) for name in schema.names if name in BANK_COLUMNS),
        lit(False),
    )
