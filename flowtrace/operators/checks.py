"""Column specifications, schema validation and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"
UNIQUE = "unique"

# Violation conditions for row-level checks. Uniqueness is checked separately, over the whole column.
_VIOLATION_PREDICATES = {
    NOT_NULL: lambda column: column.isNull(),
    NON_NEGATIVE: lambda column: column < 0,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    checks: tuple[str, ...] = ()
    description: str | None = None

    def __post_init__(self) -> None:
        unknown = set(self.checks) - {*_VIOLATION_PREDICATES, UNIQUE}
        if unknown:
            raise ValueError(f"unknown checks on {self.name}: {sorted(unknown)}")


def enforce_schema(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Validate the declared columns' presence and types, and attach their descriptions as comments."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{spec.name} should be {spec.data_type} but is {actual_types.get(spec.name, 'missing')}"
        for spec in specs
        if actual_types.get(spec.name) != spec.data_type
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    for spec in specs:
        if spec.description:
            df = df.withMetadata(spec.name, {"comment": spec.description})
    return df


def run_checks(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return one row per check: ``column_name``, ``check_name``, ``row_count``, ``violations``, ``passed``.

    All row-level checks share one scan; each uniqueness check costs one aggregation of its column.
    """
    results = [_check_unique(df, spec.name) for spec in specs if UNIQUE in spec.checks]
    row_check_metrics = [
        label.withField("row_count", count("*")).withField(
            "violations", count_if(is_violation)
        )
        for label, is_violation in _row_checks(specs)
    ]
    if row_check_metrics:
        results.append(
            df.agg(array(*row_check_metrics).alias("checks")).select(inline("checks"))
        )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("violations") == 0
    )


def failing_rows(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return each row once per row-level check it fails, with ``column_name`` and ``check_name``."""
    failed_checks = array_compact(
        array(
            *(when(is_violation, label) for label, is_violation in _row_checks(specs))
        )
    )
    return df.select(inline(failed_checks), "*")


def violates_any_check(specs: Sequence[ColumnSpec]) -> Column:
    """Return a predicate that is true for rows failing at least one row-level check."""
    return reduce(
        or_, (is_violation for _, is_violation in _row_checks(specs)), lit(False)
    )


def _check_label_columns(column_name: str, check: str) -> list[Column]:
    return [lit(column_name).alias("column_name"), lit(check).alias("check_name")]


def _row_checks(specs: Sequence[ColumnSpec]) -> list[tuple[Column, Column]]:
    return [
        (
            struct(*_check_label_columns(spec.name, check)),
            _VIOLATION_PREDICATES[check](col(spec.name)),
        )
        for spec in specs
        for check in spec.checks
        if check in _VIOLATION_PREDICATES
    ]


def _check_unique(df: DataFrame, column_name: str) -> DataFrame:
    value_counts = df.groupBy(column_name).agg(count("*").alias("_rows"))
    return value_counts.agg(
        *_check_label_columns(column_name, UNIQUE),
        coalesce(F.sum("_rows"), lit(0)).alias("row_count"),
        count_if(col(column_name).isNotNull() & (col("_rows") > 1)).alias("violations"),
    )
