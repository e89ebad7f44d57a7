"""Match payments to pattern log entries.

An entry matches every payment with the same risk type and identity hashes. A *report row* is a
payment joined to one matching entry, or a payment with no match. An *orphan* is a flagged payment
with no matching entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from flowtrace.functions.keys import IDENTITY_HASHES
from flowtrace.model.pattern_log import HEADER_COLUMNS, load_entries
from flowtrace.model.payments import (
    load_flagged_payments,
    load_payments,
    normalise,
    build_payments,
    prefilter_by_id,
)
from flowtrace.operators.joins import skewed_left_join, lookup
from flowtrace.operators.materialise import stored

MATCH_KEY = [*IDENTITY_HASHES, "risk_type"]

# The report's two alert statuses.
HIGH_ALERT = "High Alert"
NORMAL = "Normal"


def alert_status() -> Column:
    return when(col("is_laundering") == 1, HIGH_ALERT).otherwise(NORMAL)


def build_labels(entries: DataFrame) -> DataFrame:
    """Select the join key and attack labels of each log entry.

    The result is materialised so that Spark knows its actual size when planning the ledger join:
    a small log is broadcast to avoid shuffling the ledger, and a large one is not.
    """
    return stored(entries.select(*MATCH_KEY, "attack_id", "attack_n", *HEADER_COLUMNS))


def join_labels(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join payments to the materialised labels, giving one row per match or one with null labels."""
    return skewed_left_join(payments, labels, MATCH_KEY)


def with_entry_count(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``entry_count`` (the number of matching entries) and ``is_orphan``, keeping one row per payment."""
    entry_counts = labels.groupBy(*MATCH_KEY).agg(count("*").alias("entry_count"))
    joined = lookup(payments, entry_counts, MATCH_KEY).fillna({"entry_count": 0})
    return joined.withColumn("is_orphan", col("flagged") & (col("entry_count") == 0))


def find_orphans(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return flagged payments with no matching label or entry."""
    return lookup(
        payments.filter("flagged"),
        labels.select(*MATCH_KEY).distinct(),
        MATCH_KEY,
        "left_anti",
    )


def implicated_payments(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return payments that are flagged or match an entry, with the columns added by ``with_entry_count``.

    These are rare, so the raw ledger is prefiltered to their ids before deduplication.
    """
    flagged_ids = normalise(ledger.filter("is_laundering = 1")).select("transaction_id")
    candidates = build_payments(
        prefilter_by_id(ledger, flagged_ids.unionAll(labels.select("transaction_id")))
    )
    return with_entry_count(candidates, labels).filter("flagged OR entry_count > 0")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labels(load_entries(spark, data_dir))


def load_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_labels(load_payments(spark, data_dir), load_labels(spark, data_dir))


def load_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_orphans(
        load_flagged_payments(spark, data_dir), load_entries(spark, data_dir)
    )
