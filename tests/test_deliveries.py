"""Tests for landing delivered files and merging them into tables, including failure recovery and idempotency."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from flowtrace import jobs
from flowtrace.cli import main
from flowtrace.plans.warehouse.published import ACCOUNTS, REPORT, Warehouse
from flowtrace.plans.warehouse.refresh import refresh
from flowtrace.sources.files import HadoopFileSystem
from tests.support.compare import assert_matches_sql, bag, session_settings
from tests.support.failures import SimulatedFailure, stop_before_commit
from tests.support.tables import (
    as_line,
    make_log_block,
    number_lines,
    make_payment,
    write_inputs,
)


def write_deliveries(directory: Path, *files: tuple[str, list[str]], **tables) -> str:
    """Write an input directory with the given test files delivered on consecutive days and return its path."""
    deliveries = [
        (index, name, datetime(2025, 5, 1 + index))
        for index, (name, _) in enumerate(files)
    ]
    lines = [
        (index, *line)
        for index, (_, content) in enumerate(files)
        for line in number_lines(content)
    ]
    return write_inputs(
        directory, deliveries=deliveries, delivery_lines=lines[::-1], **tables
    )


def read_landed_text(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_lands_each_file_once_preserving_line_content_and_order(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    files = [
        ("Large.csv", ["header", "", ' "é" ']),
        ("Large.csv", ["again"]),
        ("Small.csv", ["x"]),
        ("../Large", []),
    ]
    outcomes_df = jobs.land_raw_files(
        spark,
        write_deliveries(tmp_path / "in", *files),
        str(landing_dir),
        keyword="Large",
    )
    assert sorted(
        bag(outcomes_df, "delivery_id", "outcome", "line_count", "char_count")
    ) == [
        (0, "landed", 3, 11),
        (1, "skipped", 0, 0),
        (2, "not_chosen", 0, 0),
        (3, "landed", 0, 0),
    ]
    assert not (tmp_path / "Large").exists()

    jobs.land_raw_files(
        spark,
        write_deliveries(tmp_path / "later", ("Large.csv", ["changed"])),
        str(landing_dir),
        keyword="Large",
    )
    assert read_landed_text(landing_dir / "Large.csv") == 'header\n\n "é" \n'


def test_failed_file_is_reported_and_retried_on_the_next_run(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    data_dir = write_deliveries(
        tmp_path / "in", ("Small-1", ["one"]), ("Small-2", ["two"])
    )
    original_move = HadoopFileSystem.move

    def fail_on_first_file(fs, source, target):
        if target.endswith("Small-1"):
            raise OSError("the store is unavailable")
        original_move(fs, source, target)

    with patch.object(HadoopFileSystem, "move", fail_on_first_file):
        outcomes_df = jobs.land_raw_files(spark, data_dir, str(landing_dir))
        assert (
            main(["land_raw_files", "--input", data_dir, "--output", str(landing_dir)])
            == 1
        )
    assert sorted(bag(outcomes_df, "file_name", "outcome")) == [
        ("Small-1", "failed"),
        ("Small-2", "landed"),
    ]
    assert not (landing_dir / "Small-1").exists()

    landed_parts = sorted((landing_dir / "Small-2").iterdir())
    assert bag(jobs.land_raw_files(spark, data_dir, str(landing_dir)), "outcome") == {
        ("landed",): 2
    }
    assert sorted((landing_dir / "Small-2").iterdir()) == landed_parts


def test_refresh_reads_all_lines_across_multiple_part_files(spark, tmp_path):
    rows = [make_payment(f"A{index}") for index in range(30)]
    contents = {
        "Trans.csv": ["header", *map(as_line, rows)],
        "accounts.csv": [
            "header",
            *(f"Bank,1,{row['account']},E1,Owner" for row in rows),
        ],
        "Patterns.txt": make_log_block("FAN-IN", *rows[:20])
        + make_log_block("SINGLE", rows[20]),
    }
    files = [
        (f"{group}-Small_{suffix}", lines)
        for group in ("HI", "LI")
        for suffix, lines in contents.items()
    ]
    landing_dir = tmp_path / "zone"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        jobs.land_raw_files(
            spark, write_deliveries(tmp_path / "in", *files), str(landing_dir)
        )
    assert len(list(landing_dir.glob("HI-Small_Trans.csv/part-*"))) > 1

    warehouse = Warehouse(spark)
    refresh(warehouse, str(landing_dir))
    assert bag(warehouse.read(REPORT), "pattern_name") == {
        ("FAN-IN",): 20,
        ("SINGLE",): 1,
        (None,): 9,
    }
    assert warehouse.read(ACCOUNTS).count() == 60


def test_each_malformed_record_is_quarantined_once_with_its_first_error(
    spark, tmp_path
):
    reason_by_line = {
        '"open,quote': "quoting",
        "cut,short": "field_count",
        as_line(make_payment(amount_paid="ten", from_bank="x")): "number",
        as_line(make_payment(to_bank="x")): "bank_id",
    }
    data_dir = write_deliveries(
        tmp_path / "in",
        (
            "HI-Small_Trans.csv",
            ['"header', *reason_by_line, " ", as_line(make_payment('"A,""1"'))],
        ),
    )
    assert bag(jobs.read_ledger_files(spark, data_dir, str(tmp_path)), "account") == {
        ('A,"1',): 1
    }
    quarantine_df = jobs.rejected_file_lines(spark, data_dir, str(tmp_path))
    assert bag(quarantine_df, "line_text", "reason") == dict.fromkeys(
        reason_by_line.items(), 1
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.monthly_batch_merge, "payments"),
        (jobs.account_totals_update, "account_totals"),
        (jobs.account_master_upsert, "account_master"),
    ],
)
def test_restart_applies_records_exactly_once_and_rerun_is_idempotent(
    spark, faulty_dir, tmp_path, job, table
):
    with stop_before_commit(table, commits_allowed=3), pytest.raises(SimulatedFailure):
        job(spark, faulty_dir, str(tmp_path))
    assert_matches_sql(job(spark, faulty_dir, str(tmp_path)), job, faulty_dir)

    files_before = set(tmp_path.rglob("*"))
    job(spark, faulty_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


def test_merge_writes_only_to_month_partitions_with_new_payments(spark, tmp_path):
    ledger = [
        make_payment(timestamp_text="2024/12/01 10:00"),
        make_payment(timestamp_text="2025/01/01 10:00"),
    ]
    output_dir = tmp_path / "store"
    jobs.monthly_batch_merge(
        spark, write_deliveries(tmp_path / "first", hi_trans=ledger), str(output_dir)
    )
    files_before = set(output_dir.glob("payments/**/*.parquet"))

    late_file = [
        "header",
        as_line(ledger[0] | {"is_laundering": 1}),
        as_line(ledger[1] | {"account": "new"}),
    ]
    data_dir = write_deliveries(
        tmp_path / "second", ("LI-Small_Trans_late.csv", late_file), hi_trans=ledger
    )
    merged_df = jobs.monthly_batch_merge(spark, data_dir, str(output_dir))
    assert bag(merged_df, "account", "is_laundering", "delivery_id") == {
        ("A", 0, None): 2,
        ("new", 0, 0): 1,
    }
    assert [
        part.parent.name
        for part in files_before ^ set(output_dir.glob("payments/**/*.parquet"))
    ] == ["txn_month=2025-01-01"]


def test_description_upsert_updates_report_and_ignores_stale_updates(spark, tmp_path):
    tables = {
        "hi_trans": [make_payment(), make_payment("C")],
        "hi_pattern_log": number_lines(make_log_block("CYCLE", make_payment())),
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for update in (
        (1, "CYCLE", "newer", datetime(2025, 2, 1)),
        (2, "CYCLE", "older", datetime(2025, 1, 1)),
    ):
        data_dir = write_inputs(tmp_path / update[2], typology_notes=[update], **tables)
        jobs.typology_description_upsert(spark, data_dir, warehouse.folder)
    assert bag(warehouse.read(REPORT), "account", "pattern_description") == {
        ("A", "newer"): 1,
        ("C", None): 1,
    }
