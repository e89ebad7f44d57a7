"""Parse landed CSV files into typed rows and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowtrace.operators.materialise import stored
from flowtrace.session import resolve_output_folder
from flowtrace.sources.deliveries import (
    DEFAULT_KEYWORD,
    Delivery,
    filter_files_by_kind,
    list_landed_files,
    load_files,
    parse_records,
    read_deliveries,
    read_delivery_lines,
)
from flowtrace.sources.inputs import LEDGERS, MASTERS, RawInput
from flowtrace.sources.tables import Table


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of invalid records, keyed by file and line so that reprocessing is idempotent."""
    return Table(spark, f"{folder}/quarantine", key=("delivery_id", "line_no"))


def select_invalid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL").select(
        "delivery_id", "file_name", "line_no", "line_text", "reason"
    )


def read_valid_records(
    lines: DataFrame, files: Sequence[Delivery], kind: RawInput, quarantine: Table
) -> DataFrame:
    """Parse the files once, quarantine invalid records and return the valid ones."""
    records = stored(parse_records(lines, files, kind))
    quarantine.upsert(select_invalid_records(records))
    return records.filter("reason IS NULL").select(
        "delivery_id", "line_no", "risk_type", *kind.schema.names
    )


def _read_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: RawInput,
    keyword: str,
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir)
    lines = read_delivery_lines(spark, data_dir)
    files = load_files(spark, data_dir, kind, keyword)
    table = Table(spark, f"{folder}/delivered_{kind.table_suffix}")
    table.replace(
        read_valid_records(lines, files, kind, quarantine_table(spark, folder))
    )
    return table.read()


def read_ledger_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Read the landed ledger files into a typed table, quarantining invalid records.

    Amounts and the label are cast to numeric types; all other fields keep their original text.
    """
    return _read_files(spark, data_dir, out_dir, LEDGERS, keyword)


def read_account_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Read the landed account files into a table, handling quoted names and quarantining invalid records."""
    return _read_files(spark, data_dir, out_dir, MASTERS, keyword)


def rejected_file_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Validate every landed ledger and account file, and quarantine each invalid record with its rejection reason.

    The reason is the first of 'quoting', 'field_count', 'number' and 'bank_id' that applies.
    """
    lines = read_delivery_lines(spark, data_dir)
    files = list_landed_files(read_deliveries(spark, data_dir), keyword)
    invalid_ledger_records, invalid_master_records = (
        select_invalid_records(
            parse_records(lines, filter_files_by_kind(files, kind, keyword), kind)
        )
        for kind in (LEDGERS, MASTERS)
    )
    quarantine = quarantine_table(spark, resolve_output_folder(spark, out_dir))
    quarantine.upsert(invalid_ledger_records.unionByName(invalid_master_records))
    return quarantine.read()
