"""Data quality checks on the columns of the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowtrace.operators.checks import violates_any_check, failing_rows
from flowtrace.operators.joins import prefilter_by_key_hash
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.plans.warehouse.published import (
    ACCOUNTS,
    ATTACKS,
    PATTERNS,
    TRANS,
    TYPOLOGIES,
    Warehouse,
    report_checks,
)
from flowtrace.plans.warehouse.staging import (
    load_patterns,
    drop_identity_check,
    stage_accounts,
    stage_attacks,
    stage_ledger,
    stage_typologies,
)
from flowtrace.schemas import DEFAULT_SIZE, PARTY_COLUMNS, LEDGER, RAW_KEY
from flowtrace.sources.inputs import read_ledger, read_masters


def column_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
    must_pass: bool = False,
) -> DataFrame:
    """Stage the five tables, run their fifteen declared checks and count the violations.

    Failed checks have ``passed`` set to false and are logged as warnings; with ``must_pass`` they raise
    ``ChecksFailedError``. To check tables that are already published, use ``Warehouse.check``.
    """
    warehouse = Warehouse(spark, out_dir, size)
    size = warehouse.size
    patterns = stored(load_patterns(spark, data_dir, size))
    warehouse.publish(PATTERNS, drop_identity_check(patterns))
    attacks = warehouse.publish(ATTACKS, stage_attacks(patterns))
    warehouse.publish(TYPOLOGIES, stage_typologies(attacks))
    staged_ledger = warehouse.publish(
        TRANS, stage_ledger(read_ledger(spark, data_dir, size), patterns, size)
    )
    warehouse.publish(
        ACCOUNTS, stage_accounts(read_masters(spark, data_dir, size), staged_ledger)
    )

    results = checkpointed(warehouse.check())
    report_checks(results, must_pass)
    return results


def failing_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged payments and log entries that fail a declared check, so they can be fixed at the source.

    A row appears once for each check that it fails.
    """
    patterns = stored(load_patterns(spark, data_dir, DEFAULT_SIZE, strict=False))
    # Staging derives only the id, which is never null, so a payment can only fail if one of its raw rows does.
    raw_columns = [column for column in TRANS.columns if column.name in LEDGER.names]
    ledger = read_ledger(spark, data_dir)
    candidates = prefilter_by_key_hash(
        ledger, ledger.filter(violates_any_check(raw_columns)), RAW_KEY
    )
    staged_ledger = stage_ledger(candidates, patterns, strict=False)
    out_cols = (
        "column_name",
        "check_name",
        "risk_type",
        "txn_time",
        *PARTY_COLUMNS,
        "amount_received",
        "amount_paid",
    )
    invalid_entries, invalid_payments = (
        failing_rows(df, spec.columns).select(
            lit(spec.short_name).alias("table_name"), *out_cols
        )
        for spec, df in ((PATTERNS, patterns), (TRANS, staged_ledger))
    )
    return invalid_entries.unionByName(invalid_payments)
