"""Incrementally maintained ledger and account totals tables.

Each table is compared against all pending files in a single pass. The resulting changes are then
committed one file at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from flowtrace.functions.keys import IDENTITY_HASHES, split_account_key
from flowtrace.functions.money import (
    as_double,
    exact_difference,
    exact_sum,
    exact_total,
)
from flowtrace.functions.times import month_start
from flowtrace.model.labels import load_labels, join_labels
from flowtrace.model.payments import deduplicate, build_legs, normalise, with_parties
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.plans.ingestion.records import quarantine_table, read_valid_records
from flowtrace.schemas import PAYMENT_COLUMNS
from flowtrace.session import resolve_output_folder
from flowtrace.sources.deliveries import (
    Delivery,
    filter_lines_by_files,
    load_files,
    read_delivery_lines,
    file_position,
)
from flowtrace.sources.inputs import LEDGERS, read_ledger
from flowtrace.sources.tables import Table

_COUNTS = ("sent_count", "received_count", "new_legs")
_AMOUNTS = ("total_debited", "total_credited")


class LedgerStore:
    """Append-only ledger with one row per payment, partitioned by month and loaded file by file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.payments = Table(
            spark,
            f"{folder}/payments",
            key=("transaction_id", "raw"),
            partition_by="txn_month",
        )
        self.totals = Table(spark, f"{folder}/account_totals", key=("holder",))
        self.quarantine = quarantine_table(spark, folder)

    def start_from(self, ledger: DataFrame) -> None:
        """Initialise the payments table from the raw ledgers if it does not exist yet."""
        if not self.payments.exists:
            self.payments.replace(
                _prepare_for_storage(
                    deduplicate(ledger).withColumn(
                        "delivery_id", lit(None).cast("bigint")
                    )
                )
            )

    def merge(self, files: Sequence[Delivery], lines: DataFrame) -> None:
        """Append new payments from pending files, keeping the row from the earliest file for duplicates.

        Duplicates have the same raw timestamp and therefore the same month, so only affected partitions are read.
        """
        pending = [file for file in files if not self.payments.has_applied(file.batch)]
        if not pending:
            return
        records = read_valid_records(lines, pending, LEDGERS, self.quarantine)
        new_payments = stored(
            self.payments.missing(
                _prepare_for_storage(
                    deduplicate(records, prefer=[file_position(pending)])
                )
            )
        )
        for file in pending:
            self.payments.append(
                filter_lines_by_files(new_payments, [file]), file.batch
            )

    def update_totals(self, files: Sequence[Delivery]) -> None:
        """Update the account totals from files that are merged but not yet included in the totals.

        Parquet statistics on ``delivery_id`` let the scan skip all other stored payments.
        """
        payments = self.payments.read()
        if not self.totals.exists:
            self.totals.replace(
                _aggregate_totals_per_file(payments.filter("delivery_id IS NULL")).drop(
                    "delivery_id"
                )
            )
        merged = (file for file in files if self.payments.has_applied(file.batch))
        pending = [file for file in merged if not self.totals.has_applied(file.batch)]
        if not pending:
            return
        deltas = checkpointed(
            _aggregate_totals_per_file(filter_lines_by_files(payments, pending))
        )
        history = self.totals.matching(deltas).unionByName(
            deltas, allowMissingColumns=True
        )
        # Each account has its stored row, which sorts first, and at most one delta per file.
        running_window = Window.partitionBy("holder").orderBy(file_position(pending))
        counts = {name: F.sum(name).over(running_window) for name in _COUNTS}
        running_totals = stored(
            history.withColumns(
                counts | {name: exact_sum(name, running_window) for name in _AMOUNTS}
            )
        )
        for file in pending:
            self.totals.upsert(
                filter_lines_by_files(running_totals, [file]).drop("delivery_id"),
                file.batch,
            )


def _prepare_for_storage(raw_payments: DataFrame) -> DataFrame:
    month = month_start("txn_time").alias("txn_month")
    return normalise(raw_payments).select(
        *IDENTITY_HASHES,
        "raw",
        "risk_type",
        "txn_time",
        *PAYMENT_COLUMNS,
        "delivery_id",
        month,
    )


def _aggregate_totals_per_file(payments: DataFrame) -> DataFrame:
    outgoing = col("outgoing")
    return (
        build_legs(with_parties(payments))
        .groupBy("holder", "delivery_id")
        .agg(
            count_if(outgoing).alias("sent_count"),
            count_if(~outgoing).alias("received_count"),
            exact_total("amount", outgoing).alias("total_debited"),
            exact_total("amount", ~outgoing).alias("total_credited"),
            count("delivery_id").alias("new_legs"),
        )
    )


def _merge_files_into_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, files: Sequence[Delivery]
) -> LedgerStore:
    store = LedgerStore(spark, resolve_output_folder(spark, out_dir))
    store.start_from(read_ledger(spark, data_dir))
    store.merge(files, read_delivery_lines(spark, data_dir))
    return store


def monthly_batch_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge monthly and late-arriving ledger files into the stored ledger, inserting only new payments.

    Returns the stored payments as report rows; ``delivery_id`` is null for those from the initial load.
    Attack labels are joined at read time, so later log entries also label previously stored payments.
    """
    store = _merge_files_into_store(
        spark, data_dir, out_dir, load_files(spark, data_dir, LEDGERS)
    )
    labelled = join_labels(store.payments.read(), load_labels(spark, data_dir))
    return labelled.select(
        "risk_type", "txn_time", *PAYMENT_COLUMNS, "attack_n", "delivery_id"
    )


def account_totals_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update account totals from each new ledger file, without re-aggregating the full ledger.

    ``new_legs`` counts an account's sent and received payments that came from delivered files.
    """
    files = load_files(spark, data_dir, LEDGERS)
    store = _merge_files_into_store(spark, data_dir, out_dir, files)
    store.update_totals(files)
    return store.totals.read().select(
        *split_account_key("holder"),
        "sent_count",
        "received_count",
        *(as_double(name).alias(name) for name in _AMOUNTS),
        as_double(exact_difference("total_credited", "total_debited")).alias(
            "current_balance"
        ),
        "new_legs",
    )
