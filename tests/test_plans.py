"""Tests for physical plans: column pruning, shuffles and join fallback when tables are too large to broadcast."""

from __future__ import annotations

import pytest

from flowtrace import jobs
from flowtrace.model.labels import load_report_rows
from flowtrace.model.payments import load_rows, filter_transfers
from flowtrace.operators import joins
from flowtrace.sources import tables
from tests.support.compare import (
    assert_matches_sql,
    get_executed_plan,
    session_settings,
)


def test_ledger_is_shuffled_once_with_map_side_deduplication(spark, messy_dir):
    plan = get_executed_plan(load_report_rows(spark, messy_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "row_number(), 1, Partial" in plan.partition("Exchange hashpartitioning")[2]
    assert "Python" not in plan


def test_filters_do_not_reparse_raw_values(spark, messy_dir):
    plan = get_executed_plan(
        filter_transfers(load_rows(spark, messy_dir)).select(
            "sender", "receiver", "txn_time"
        )
    )
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("regexp" in line or "RLIKE" in line for line in filters)


def test_heavy_hitter_scans_prune_unused_columns(spark, messy_dir):
    scans = [
        line
        for line in get_executed_plan(
            jobs.heavy_hitter_accounts(spark, messy_dir)
        ).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2 and not any(
        "amount" in scan or "timestamp_text" in scan for scan in scans
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.high_risk_ledger,
        jobs.attack_drilldown,
        jobs.typology_rollup,
        jobs.duplicate_payments,
        jobs.shared_transaction_ids,
        jobs.failing_check_rows,
        jobs.unmatched_log_entries,
        jobs.account_master_upsert,
        jobs.case_statements,
        jobs.report_month_scan,
    ],
)
def test_results_are_unchanged_when_broadcast_joins_are_disabled(
    spark, faulty_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, faulty_dir)
        assert "BroadcastHashJoin" not in get_executed_plan(result_df)
        assert_matches_sql(result_df, job, faulty_dir)
