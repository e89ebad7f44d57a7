"""Incremental file deliveries: select the files to ingest and parse their records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    size,
    substring,
    when,
)

from flowtrace.functions.records import (
    fields_by_position,
    has_invalid_bank_id,
    has_invalid_number,
    is_well_quoted,
    split_quoted,
    parse_numeric_columns,
)
from flowtrace.functions.text import is_blank
from flowtrace.operators.materialise import add_pushdown_barrier
from flowtrace.schemas import DELIVERIES, DELIVERY_LINES, GROUPS
from flowtrace.sources.inputs import RawInput, read_table
from flowtrace.sources.tables import Batch

DEFAULT_KEYWORD = "Small"
LANDED = "landed"
SKIPPED = "skipped"
NOT_CHOSEN = "not_chosen"


@dataclass(frozen=True)
class Delivery:
    """One delivered file."""

    delivery_id: int
    file_name: str

    @property
    def batch(self) -> Batch:
        """The batch identifier that a table records when this file is applied."""
        return self.file_name, self.delivery_id


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries", DELIVERIES)


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_lines", DELIVERY_LINES)


def with_outcome(deliveries: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Add ``outcome``: only the first delivery of each file name containing the keyword is marked as landed."""
    delivery_rank = row_number().over(
        Window.partitionBy("file_name").orderBy(*_delivery_order())
    )
    matches_keyword = col("file_name").contains(keyword)
    return deliveries.withColumn(
        "outcome",
        when(~matches_keyword, NOT_CHOSEN)
        .when(delivery_rank == 1, LANDED)
        .otherwise(SKIPPED),
    )


def list_landed_files(
    deliveries: DataFrame, keyword: str = DEFAULT_KEYWORD
) -> list[Delivery]:
    """Return the landed deliveries in delivery order.

    Only file metadata is collected to the driver, so the result size does not depend on file sizes.
    """
    landed_df = with_outcome(deliveries, keyword).filter(col("outcome") == LANDED)
    sorted_df = landed_df.coalesce(1).sortWithinPartitions(*_delivery_order())
    return [
        Delivery(*row) for row in sorted_df.select("delivery_id", "file_name").collect()
    ]


def filter_files_by_kind(
    files: Sequence[Delivery], kind: RawInput, keyword: str = DEFAULT_KEYWORD
) -> list[Delivery]:
    """Select the ledger or account files by file name prefix."""
    prefixes = tuple(
        f"{group}-{keyword}_{kind.file_suffix.removesuffix('.csv')}" for group in GROUPS
    )
    return [file for file in files if file.file_name.startswith(prefixes)]


def load_files(
    spark: SparkSession, data_dir: str, kind: RawInput, keyword: str = DEFAULT_KEYWORD
) -> list[Delivery]:
    """List the landed ledger or account files for ``data_dir``, in delivery order."""
    return filter_files_by_kind(
        list_landed_files(read_deliveries(spark, data_dir), keyword), kind, keyword
    )


def filter_lines_by_files(lines: DataFrame, files: Sequence[Delivery]) -> DataFrame:
    """Return the rows that belong to any of the given files."""
    return lines.filter(col("delivery_id").isin([file.delivery_id for file in files]))


def file_position(files: Sequence[Delivery]) -> Column:
    """Return the 1-based index of a row's file in ``files``, or null if its ``delivery_id`` is null."""
    return array_position(
        lit([file.delivery_id for file in files]).cast("array<bigint>"),
        col("delivery_id"),
    )


def parse_records(
    lines: DataFrame, files: Sequence[Delivery], kind: RawInput
) -> DataFrame:
    """Parse the files' records by field position, skipping headers and blank lines.

    Each record has ``delivery_id``, ``file_name``, ``line_no``, ``risk_type`` and the typed columns of
    ``kind``. Invalid records keep their ``line_text`` and report the first failed validation in ``reason``.
    """
    schema = kind.schema
    lines = filter_lines_by_files(lines, files)
    delivery_ids = [file.delivery_id for file in files]
    file_names = [file.file_name for file in files]
    file_name_by_id = map_from_arrays(
        lit(delivery_ids).cast("array<bigint>"), lit(file_names).cast("array<string>")
    )
    headers = (
        lines.groupBy("delivery_id")
        .agg(F.min("line_no").alias("header_no"))
        .withColumn("file_name", file_name_by_id[col("delivery_id")])
    )
    reject_reason = (
        when(~is_well_quoted("line_text"), "quoting")
        .when(size("fields") != len(schema), "field_count")
        .when(has_invalid_number(schema), "number")
        .when(has_invalid_bank_id(schema), "bank_id")
    )
    # Broadcast the headers (at most one row per file) to avoid shuffling the lines.
    records = (
        lines.join(broadcast(headers), "delivery_id")
        .filter((col("line_no") > col("header_no")) & ~is_blank("line_text"))
        .withColumns(
            {
                "risk_type": substring("file_name", 1, 2),
                "fields": split_quoted("line_text"),
            }
        )
    )
    parsed_df = add_pushdown_barrier(records, "fields").withColumns(
        fields_by_position("fields", schema)
    )
    validated_df = add_pushdown_barrier(
        parsed_df.withColumn("reason", reject_reason).drop("header_no", "fields"),
        "reason",
    )
    return validated_df.withColumns(
        parse_numeric_columns(schema)
        | {"line_text": when(isnotnull("reason"), col("line_text"))}
    )


def _delivery_order() -> list[Column]:
    return [asc_nulls_last("delivered_at"), asc("delivery_id")]
