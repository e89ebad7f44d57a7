"""Helpers for building test input tables from rows. All accounts, names and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowtrace import schemas
from flowtrace.model.pattern_log import BEGIN_MARKER, END_MARKER

Record = dict[str, Any]

TABLE_SCHEMAS = {
    "hi_trans": schemas.LEDGER,
    "li_trans": schemas.LEDGER,
    "hi_accounts": schemas.MASTER,
    "li_accounts": schemas.MASTER,
    "hi_pattern_log": schemas.LOG_LINES,
    "li_pattern_log": schemas.LOG_LINES,
    "deliveries": schemas.DELIVERIES,
    "delivery_lines": schemas.DELIVERY_LINES,
    "trans_feed": schemas.FEED,
    "case_leads": schemas.CASE_LEADS,
    "typology_notes": schemas.TYPOLOGY_NOTES,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
}


def _arrow_table(
    columns: Iterable[tuple[str, str]], rows: Iterable[Record | Sequence]
) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Record | Sequence]
) -> DataFrame:
    """A DataFrame with a layout such as ``"key string, value bigint"``."""
    return spark.createDataFrame(
        _arrow_table((column.split() for column in schema.split(",")), rows)
    )


def write_table(path: Path, table_name: str, rows: Iterable[Record | Sequence]) -> None:
    columns = (
        (field.name, field.dataType.simpleString())
        for field in TABLE_SCHEMAS[table_name]
    )
    pq.write_table(_arrow_table(columns, rows), path)


def write_inputs(folder: Path, **tables: Iterable[Record | Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_payment(
    sender: str = "A",
    receiver: str = "B",
    amount: float | None = 10.0,
    **overrides: Any,
) -> Record:
    """Build a raw ledger row for a payment between two accounts, both at bank 1 by default."""
    return {
        "timestamp_text": "2025/01/06 10:00",
        "from_bank": "1",
        "account": sender,
        "to_bank": "1",
        "account_4": receiver,
        "amount_received": amount,
        "receiving_currency": "Crown",
        "amount_paid": amount,
        "payment_currency": "Crown",
        "payment_format": "Wire",
        "is_laundering": 0,
    } | overrides


def as_line(row: Record) -> str:
    return ",".join("" if value is None else str(value) for value in row.values())


def make_log_block(header: str, *entries: Record) -> list[str]:
    return [f"{BEGIN_MARKER} - {header}", *map(as_line, entries), END_MARKER]


def number_lines(lines: Iterable[str]) -> list[tuple[int, str]]:
    return list(enumerate(lines, start=1))
