"""The daily refresh: build and validate six tables from the raw ledgers, account masters and pattern logs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from flowtrace.model.labels import HIGH_ALERT, build_labels
from flowtrace.plans.dashboard.views import create_views_from_raw_tables
from flowtrace.plans.warehouse.published import (
    ACCOUNTS,
    ALL_TABLES,
    ATTACKS,
    PATTERNS,
    REPORT,
    TRANS,
    TYPOLOGIES,
    TableSpec,
    Warehouse,
    report_checks,
)
from flowtrace.plans.warehouse.raw_tables import register_inputs, union_raw_tables
from flowtrace.plans.warehouse.report import build_report
from flowtrace.plans.warehouse.staging import (
    drop_identity_check,
    stage_accounts,
    stage_attacks,
    stage_ledger,
    stage_patterns,
    stage_typologies,
)
from flowtrace.schemas import DEFAULT_SIZE
from flowtrace.session import scratch_scope
from flowtrace.sources.files import HadoopFileSystem
from flowtrace.sources.inputs import FLAT_LOGS, LEDGERS, LOGS, MASTERS
from flowtrace.sources.tables import Batch

logger = logging.getLogger(__name__)

CHECK_RESULTS = TableSpec("column_checks_{size}")
# Session config key for the folder of the warehouse whose views are registered in the session.
OPEN_WAREHOUSE_CONF = "spark.flowtrace.openWarehouse"
_REFRESH_SOURCE = "refresh"


def refresh(
    warehouse: Warehouse, data_dir: str, stop_after: TableSpec | None = None
) -> None:
    """Rebuild all six tables, or resume an interrupted refresh of this warehouse.

    Each table's commit records the run number of the refresh that wrote it. A restart skips the tables
    that the interrupted run completed, unless the inputs have changed. A failing step raises,
    so no downstream table is built and the remaining tables keep their previous contents.
    """
    fingerprints = _fingerprint_inputs(warehouse, data_dir)
    run = _get_or_create_run(warehouse, fingerprints)
    with scratch_scope(warehouse.spark):
        raw_tables = register_inputs(
            warehouse, data_dir, flatten=not warehouse.table(PATTERNS).has_applied(run)
        )
    if warehouse.spark.conf.get(OPEN_WAREHOUSE_CONF, None) == warehouse.folder:
        create_views_from_raw_tables(raw_tables, warehouse.size)
    for spec in ALL_TABLES:
        name = spec.name(warehouse.size)
        table = warehouse.table(spec)
        if table.has_applied(run):
            logger.info("keeping %s from the stopped refresh", name)
            table.declare(name)
        else:
            with scratch_scope(warehouse.spark):
                warehouse.publish(
                    spec,
                    _build_table(warehouse, spec, raw_tables),
                    run,
                    {"inputs": fingerprints},
                )
        if spec == stop_after:
            logger.info("stopping after %s", name)
            return


def _build_table(
    warehouse: Warehouse, spec: TableSpec, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a table from the registered raw tables and its published upstream tables."""
    size, read = warehouse.size, warehouse.read
    if spec == PATTERNS:
        return drop_identity_check(
            stage_patterns(union_raw_tables(raw_tables, FLAT_LOGS, size), size)
        )
    if spec == ATTACKS:
        return stage_attacks(read(PATTERNS))
    if spec == TYPOLOGIES:
        return stage_typologies(read(ATTACKS))
    if spec == TRANS:
        # Restage the patterns, because the published table omits the hash used to verify matches.
        patterns = stage_patterns(union_raw_tables(raw_tables, FLAT_LOGS, size), size)
        return stage_ledger(
            union_raw_tables(raw_tables, LEDGERS, size), build_labels(patterns), size
        )
    if spec == ACCOUNTS:
        return stage_accounts(union_raw_tables(raw_tables, MASTERS, size), read(TRANS))
    return build_report(read(TRANS), read(ATTACKS), read(TYPOLOGIES))


def _fingerprint_inputs(warehouse: Warehouse, data_dir: str) -> list[str]:
    input_paths = (
        kind.find(warehouse.spark, data_dir, warehouse.size)
        for kind in (LEDGERS, MASTERS, LOGS)
    )
    fs = HadoopFileSystem(warehouse.spark)
    return [fs.fingerprint(path) for paths in input_paths for path in paths.values()]


def _get_or_create_run(warehouse: Warehouse, fingerprints: list[str]) -> Batch:
    """Return the interrupted run if there is one with the same input fingerprints, otherwise a new run."""
    first_commit = warehouse.table(ALL_TABLES[0]).commit
    last_commit = warehouse.table(ALL_TABLES[-1]).commit
    started_run = first_commit.applied.get(_REFRESH_SOURCE, 0)
    finished_run = last_commit.applied.get(_REFRESH_SOURCE, 0)
    if started_run > finished_run and first_commit.notes.get("inputs") == fingerprints:
        return _REFRESH_SOURCE, started_run
    return _REFRESH_SOURCE, max(started_run, finished_run) + 1


def summarise_tables(warehouse: Warehouse, checks: DataFrame) -> DataFrame:
    """Return the row count and number of failed checks for each published table."""

    def build_table_stats(spec: TableSpec) -> DataFrame:
        table_name = lit(spec.name(warehouse.size)).alias("table_name")
        row_count_df = warehouse.read(spec).agg(
            table_name, count("*").alias("row_count")
        )
        failures_df = checks.filter(
            (col("table_name") == spec.short_name) & ~col("passed")
        ).select(table_name, "check_name")
        return row_count_df.unionByName(failures_df, allowMissingColumns=True)

    return (
        reduce(DataFrame.unionByName, map(build_table_stats, ALL_TABLES))
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("check_name").alias("failed_checks"),
        )
    )


def daily_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
    must_pass: bool = False,
) -> DataFrame:
    """Publish all six tables from the raw inputs, run data quality checks, and return a summary.

    Check results are logged and saved as a warehouse table; with ``must_pass``, a violation
    fails the job after everything is published. Rerunning in the same folder overwrites the
    tables, or resumes an interrupted refresh.
    """
    warehouse = Warehouse(spark, out_dir, size)
    refresh(warehouse, data_dir)
    checks = warehouse.publish(CHECK_RESULTS, warehouse.check())
    report_checks(checks, must_pass)
    return summarise_tables(warehouse, checks)


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Test recovery: stop a refresh after staging the ledger, resume it, and count report rows by month.

    The restart relies only on state persisted in the folder. Its tables match those of an uninterrupted refresh.
    """
    stopped_warehouse = Warehouse(spark, out_dir, size)
    refresh(stopped_warehouse, data_dir, stop_after=TRANS)
    resumed_warehouse = Warehouse(spark, stopped_warehouse.folder, size)
    refresh(resumed_warehouse, data_dir)
    return (
        resumed_warehouse.read(REPORT)
        .groupBy("txn_month", "risk_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("transaction_ids"),
            count("attack_id").alias("attack_rows"),
            count_if(col("status") == HIGH_ALERT).alias("alert_rows"),
        )
    )
