"""The master report that the dashboard reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    to_timestamp,
    unix_seconds,
)

from flowtrace.functions.keys import bank
from flowtrace.functions.text import trimmed
from flowtrace.functions.times import month_start
from flowtrace.model.labels import alert_status
from flowtrace.model.pattern_log import HEADER_COLUMNS
from flowtrace.model.payments import with_parties
from flowtrace.operators.materialise import stored
from flowtrace.operators.slicing import key_sketch, compute_slice_bounds, with_slice
from flowtrace.plans.warehouse.published import ATTACKS, REPORT, TYPOLOGIES, Warehouse
from flowtrace.plans.warehouse.staging import (
    load_patterns,
    stage_attacks,
    stage_ledger,
    stage_typologies,
)
from flowtrace.schemas import DEFAULT_SIZE, PAYMENT_COLUMNS
from flowtrace.session import scratch_scope
from flowtrace.sources.inputs import read_ledger

_CLUSTERING_COLUMNS = ("txn_month", "transaction_timestamp", "account")
_MIN_ROWS_PER_SLICE = 20_000
# In epoch seconds; earlier than any valid ledger timestamp.
_NULL_TIME_SENTINEL = -(10**11)


def build_report(
    staged_ledger: DataFrame, attacks: DataFrame, typologies: DataFrame
) -> DataFrame:
    """Add typology and alert status to the materialised staged ledger, and cluster it for monthly partitions.

    The ledger is read in full once. A sketch of its timestamps is used to range-partition it into
    equal-sized slices, so each file covers a narrow time range regardless of monthly volume.
    """
    enriched_attacks = stored(
        attacks.select("attack_id", *HEADER_COLUMNS).join(
            typologies, "pattern_name", "left"
        )
    )
    # Salt the timestamp with the id, within its minute, so a slice boundary can split a high-volume minute.
    salted_time = (
        coalesce(unix_seconds("txn_time"), lit(_NULL_TIME_SENTINEL))
        + pmod("transaction_id", 600_000) / 10_000
    )
    (sketch,) = staged_ledger.agg(
        key_sketch(staged_ledger.sparkSession, salted_time)
    ).first()
    bounds = compute_slice_bounds(sketch, _MIN_ROWS_PER_SLICE)
    partitioned_df = with_slice(
        _join_attacks(staged_ledger, enriched_attacks), salted_time, bounds
    ).repartitionById(len(bounds) + 1, "slice")
    report = partitioned_df.select(
        col("txn_time").alias("transaction_timestamp"),
        *PAYMENT_COLUMNS,
        "transaction_id",
        "risk_type",
        "dataset_size",
        "attack_id",
        *HEADER_COLUMNS,
        "pattern_description",
        alert_status().alias("status"),
        month_start("txn_time").alias("txn_month"),
    )
    return report.sortWithinPartitions(*_CLUSTERING_COLUMNS)


def _join_attacks(df: DataFrame, attacks: DataFrame) -> DataFrame:
    """Left join on ``attack_id``. The key is mostly null, so nulls fall back to ``transaction_id`` to avoid shuffle skew."""
    attacks = attacks.withColumnRenamed("attack_id", "_attack_id")
    join_condition = (
        coalesce("attack_id", "transaction_id") == col("_attack_id")
    ) & isnotnull("attack_id")
    return df.join(attacks, join_condition, "left").drop("_attack_id")


def with_attack_numbers(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Add ``attack_n`` from the attacks table to published report rows."""
    return _join_attacks(
        report, warehouse.read(ATTACKS).select("attack_id", "attack_n")
    )


def read_report(
    warehouse: Warehouse, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Read published report rows from ``start`` (inclusive) to ``end`` (exclusive), in UTC.

    Spark cannot infer the month from a timestamp filter, so each bound is also applied to the partition
    column to enable partition pruning. Rows with a null timestamp are returned only when no bound is set.
    """
    report = warehouse.read(REPORT).withColumnRenamed(
        "transaction_timestamp", "txn_time"
    )
    txn_time = col("txn_time")
    txn_month = col("txn_month")
    if start is not None:
        lower_bound = to_timestamp(lit(start))
        report = report.filter(
            (txn_time >= lower_bound) & (txn_month >= month_start(lower_bound))
        )
    if end is not None:
        upper_bound = to_timestamp(lit(end)) - expr("INTERVAL 1 MICROSECOND")
        report = report.filter(
            (txn_time <= upper_bound) & (txn_month <= month_start(upper_bound))
        )
    return with_parties(report)


def read_accounts(
    warehouse: Warehouse, accounts: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read published report rows for a few (bank id, account number) pairs, which need not be normalised.

    An account's rows are spread over time, so data skipping relies on Bloom filters rather than sort order.
    """
    predicate = lit(False)
    for bank_id, account_number in accounts:
        bank_key = bank(lit(bank_id))
        account_number = trimmed(lit(account_number))
        predicate |= (col("from_bank") == bank_key) & (col("account") == account_number)
        predicate |= (col("to_bank") == bank_key) & (col("account_4") == account_number)
    return read_report(warehouse).filter(predicate)


def read_account(warehouse: Warehouse, bank_id: str, account_number: str) -> DataFrame:
    return read_accounts(warehouse, [(bank_id, account_number)])


def publish_report(
    warehouse: Warehouse, data_dir: str, strict: bool = True
) -> DataFrame:
    """Publish the report and attacks tables. Descriptions come from the typology table, which is created if missing."""
    spark, size = warehouse.spark, warehouse.size
    with scratch_scope(spark):
        patterns = stored(load_patterns(spark, data_dir, size, strict))
        staged_ledger = stored(
            stage_ledger(read_ledger(spark, data_dir, size), patterns, size, strict)
        )
        attacks = warehouse.publish(ATTACKS, stage_attacks(patterns))
        if not warehouse.table(TYPOLOGIES).exists:
            warehouse.publish(TYPOLOGIES, stage_typologies(attacks))
        return warehouse.publish(
            REPORT, build_report(staged_ledger, attacks, warehouse.read(TYPOLOGIES))
        )


def all_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Build the master report: every payment with its attack, typology and alert status.

    The table is partitioned by month and sorted by timestamp and account. An invalid bank id or a
    malformed line inside a log block fails the job.
    """
    return publish_report(Warehouse(spark, out_dir, size), data_dir).drop("txn_month")
