"""Incrementally maintained account master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from flowtrace.model.accounts import normalise_accounts
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.plans.ingestion.records import quarantine_table, read_valid_records
from flowtrace.session import resolve_output_folder
from flowtrace.sources.deliveries import (
    Delivery,
    filter_lines_by_files,
    load_files,
    read_delivery_lines,
)
from flowtrace.sources.inputs import MASTERS, read_masters
from flowtrace.sources.tables import Table

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_KEY_COLUMNS = ("risk_type", "bank_id", "account_number")
_DETAIL_COLUMNS = ("bank_name", "entity_id", "entity_name")


class MasterStore:
    """Account master for both risk groups. A delivered record replaces all rows with the same group and account."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.accounts = Table(spark, f"{folder}/account_master", key=_KEY_COLUMNS)
        self.quarantine = quarantine_table(spark, folder)

    def start_from(self, masters: DataFrame) -> None:
        """Initialise an empty store from the raw masters, including duplicates and rows without an account."""
        if not self.accounts.exists:
            lineage_columns = {
                "change_kind": lit(KEPT),
                "delivery_id": lit(None).cast("bigint"),
            }
            self.accounts.replace(
                normalise_accounts(masters)
                .select(*_KEY_COLUMNS, *_DETAIL_COLUMNS)
                .withColumns(lineage_columns)
            )

    def upsert(self, files: Sequence[Delivery], lines: DataFrame) -> None:
        """Upsert pending files in the given order, reading the master once for all of them.

        A record counts as an update if its account was in the raw masters, regardless of later changes.
        """
        pending = [file for file in files if not self.accounts.has_applied(file.batch)]
        if not pending:
            return
        latest_per_file = checkpointed(
            normalise_accounts(
                read_valid_records(lines, pending, MASTERS, self.quarantine)
            )
            .filter("holder IS NOT NULL")
            .groupBy(*_KEY_COLUMNS, "delivery_id")
            .agg(max_by(struct(*_DETAIL_COLUMNS), "line_no").alias("latest"))
            .select(*_KEY_COLUMNS, "latest.*", "delivery_id")
        )
        original_accounts = self.accounts.matching(latest_per_file).filter(
            col("change_kind") != INSERTED
        )
        updates = original_accounts.select(
            *_KEY_COLUMNS, lit(UPDATED).alias("change_kind")
        ).distinct()
        changes = stored(
            latest_per_file.join(updates, list(_KEY_COLUMNS), "left").fillna(
                {"change_kind": INSERTED}
            )
        )
        for file in pending:
            self.accounts.upsert(filter_lines_by_files(changes, [file]), file.batch)


def account_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered account records into the account master, keeping the latest record per account.

    ``change_kind`` is 'kept' (unchanged from the raw masters), 'updated' or 'inserted'.
    """
    store = MasterStore(spark, resolve_output_folder(spark, out_dir))
    store.start_from(read_masters(spark, data_dir))
    store.upsert(
        load_files(spark, data_dir, MASTERS), read_delivery_lines(spark, data_dir)
    )
    return store.accounts.read()
