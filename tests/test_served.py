"""Tests for queries served from a published warehouse without access to its raw inputs."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from flowtrace.cli import main
from flowtrace.plans.dashboard import lookups, served
from flowtrace.plans.warehouse.published import ATTACKS, REPORT, Warehouse
from flowtrace.plans.warehouse.refresh import refresh
from tests.support.compare import bag, get_executed_plan
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("served")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh(warehouse, str(shutil.copytree(messy_dir, base_dir / "raw")))
    (base_dir / "raw").rename(base_dir / "out of reach")
    Path(warehouse.flat_log_folder).rename(base_dir / "also out of reach")
    return warehouse


def test_orphan_transactions_uses_single_scan_with_filter_pushdown(warehouse):
    plan = get_executed_plan(served.orphan_transactions(warehouse))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert (
        "EqualTo(is_laundering,1), IsNull(attack_id)]"
        in plan.partition("PushedFilters")[2]
    )


def test_account_history_reads_report_files_directly(warehouse):
    assert set(served.account_history(warehouse).inputFiles()) == set(
        warehouse.read(REPORT).inputFiles()
    )


def test_account_lookup_normalises_bank_id_and_account_number(warehouse, tmp_path):
    all_histories = bag(served.account_history(warehouse))
    bank_id, account_number = min(
        row[:2] for row in all_histories if row[0].isdigit() and row[1]
    )
    args = [
        "--warehouse",
        warehouse.folder,
        "--bank-id",
        f" 00{bank_id}",
        "--account-number",
        f"\t{account_number} ",
    ]
    assert main(["ask", "account", *args, "--save", str(tmp_path / "history")]) == 0
    expected = {
        row: count
        for row, count in all_histories.items()
        if row[:2] == (bank_id, account_number)
    }
    assert bag(pq.read_table(tmp_path / "history")) == expected


def test_transaction_lookup_returns_matching_attacks(warehouse):
    joined_df = warehouse.read(REPORT).join(
        warehouse.read(ATTACKS).select("attack_id", "attack_n"), "attack_id"
    )
    ids = bag(joined_df, "transaction_id", "risk_type", "attack_n")
    transaction_id = min(ids)[0]
    all_attacks = bag(served.attack_drilldown(warehouse))
    expected = {
        row: count
        for row, count in all_attacks.items()
        if (transaction_id, *row[:2]) in ids
    }
    assert bag(lookups.transaction_attacks(warehouse, transaction_id)) == expected
    assert lookups.transaction(warehouse, 12345).isEmpty()


def test_published_tables_can_be_queried_without_raw_tables(warehouse, capsys):
    assert (
        main(
            [
                "sql",
                "--warehouse",
                warehouse.folder,
                "SELECT DISTINCT status FROM all_transactions",
            ]
        )
        == 0
    )
    assert "High Alert" in capsys.readouterr().out


def test_control_figures(spark):
    df = make_df(
        spark,
        "name string, amount double, rows bigint",
        [("", -1.5, None), (None, 2.0, None)],
    )
    assert sorted(bag(served.control_figures("q", df))) == [
        ("q", "amount", 2, 2, 3.5),
        ("q", "name", 2, 1, None),
        ("q", "rows", 2, 0, 0.0),
    ]
