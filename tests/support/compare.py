"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import zip_longest
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowtrace.crosscheck import load_job_sql, with_shared_ctes
from tests.support.tables import TABLE_SCHEMAS

# Hashed IDs have arbitrary values, so the reference SQL omits these columns.
HASHED_IDS = ("transaction_id", "attack_id")


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def bag(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return a Counter of row tuples, optionally limited to ``columns``. Timestamps are timezone-naive UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    column_values = (
        map(_normalise_value, result[name].to_pylist())
        for name in columns or result.column_names
    )
    return Counter(zip(*column_values, strict=True))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    corpus_tables = (
        ["documents"] if Path(data_dir, "documents.parquet").exists() else []
    )
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, *corpus_tables):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs and return its rows."""
    return list(bag(run_sql(with_shared_ctes(statement), data_dir)).elements())


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Callable, data_dir: str
) -> int:
    """Assert that a job's result matches its reference SQL, and return the row count."""
    expected = run_sql(load_job_sql(job), data_dir)
    result = result.toArrow() if isinstance(result, DataFrame) else result
    assert [
        name for name in result.column_names if name not in HASHED_IDS
    ] == expected.column_names
    actual_rows = bag(result, *expected.column_names)
    expected_rows = bag(expected)
    unexpected, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    differences = [
        pair
        for pair in zip_longest(unexpected, missing)
        if None in pair or not all(map(_is_close, *pair))
    ]
    assert not differences, f"found and expected: {differences[:5]}"
    return expected.num_rows


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    doubles = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), doubles


def _is_close(found: Any, expected: Any) -> bool:
    """Compare two values, allowing for rounding error in floating-point sums."""
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
