"""End-to-end tests for the full refresh from raw CSV and text files, including reruns and failure recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from flowtrace import jobs
from flowtrace.cli import main
from flowtrace.operators.materialise import stored
from flowtrace.plans.warehouse.changes import refresh_and_compare
from flowtrace.plans.warehouse.opening import open_warehouse
from flowtrace.plans.warehouse.published import (
    ALL_TABLES,
    ATTACKS,
    PATTERNS,
    REPORT,
    TRANS,
    TYPOLOGIES,
    Warehouse,
)
from flowtrace.plans.warehouse.raw_tables import create_raw_tables
from flowtrace.plans.warehouse.refresh import refresh
from flowtrace.plans.warehouse.report import build_report, read_account, read_report
from tests.support.compare import bag, get_executed_plan, session_settings
from tests.support.failures import SimulatedFailure, stop_before_commit
from tests.support.tables import as_line, make_log_block, make_payment

LOGGED_PAYMENT = make_payment(" A", from_bank="007", is_laundering=1)
LEDGER_ROWS = [
    LOGGED_PAYMENT,
    make_payment("Z", timestamp_text="2024/12/31 23:59"),
    make_payment("M", timestamp_text="2024/12/01 00:00"),
    make_payment("C", timestamp_text="2024/12/31 23:59"),
    make_payment("D", amount=-1.0, timestamp_text="2025/02/01 00:00"),
    make_payment("E", timestamp_text="unknown"),
]


def write_source_files(source_dir: Path, extra_ledger_line: str = "") -> str:
    """Write a synthetic Medium dataset using the source's file names and layout."""
    source_dir.mkdir(exist_ok=True)
    for risk_type, rows in (("HI", LEDGER_ROWS), ("LI", [make_payment("L")])):
        ledger_lines = [
            "Time,Bank,Account,Bank,Account,Got,Currency,Paid,Currency,Format,Flag",
            *map(as_line, rows),
        ]
        (source_dir / f"{risk_type}-Medium_Trans.csv").write_text(
            "\n".join([*ledger_lines, extra_ledger_line])
        )
        (source_dir / f"{risk_type}-Medium_accounts.csv").write_text(
            'a,b,c,d,e\n"First, ""Old"" Bank",07,A,E1,Owner\n'
        )
        (source_dir / f"{risk_type}-Medium_Patterns.txt").write_text(
            "\n".join(make_log_block("SINGLE:", rows[0]))
        )
    return str(source_dir)


def read_table_contents(warehouse: Warehouse) -> list:
    return [bag(warehouse.read(spec)) for spec in ALL_TABLES]


def get_table_versions(warehouse: Warehouse) -> list[int]:
    return [warehouse.table(spec).commit.version for spec in ALL_TABLES]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("refresh")
    source_dir = write_source_files(base_dir / "source")
    output_dir = str(base_dir / "warehouse")
    assert (
        main(
            [
                "daily_full_refresh",
                "--input",
                source_dir,
                "--output",
                output_dir,
                "--size",
                "Medium",
            ]
        )
        == 0
    )
    return Warehouse(spark, output_dir, "medium")


def test_tables_are_registered_in_catalog_with_column_descriptions(spark, published):
    published.declare_all()
    assert {name: spark.table(name).count() for name in published.published()} == {
        "stg_medium_patterns": 2,
        "stg_medium_attacks": 2,
        "ref_medium_attack_patterns": 1,
        "stg_medium_trans": 7,
        "stg_medium_accounts": 2,
        "all_transactions": 7,
    }
    assert bag(spark.table("stg_medium_accounts"), "bank_name", "used_in_attacks") == {
        ('First, "Old" Bank', 1): 2
    }
    descriptions = {
        column.name: column.description
        for column in spark.catalog.listColumns("stg_medium_trans")
    }
    assert all(
        descriptions[column.name] == column.description for column in TRANS.columns
    )


def test_ids_match_across_tables_and_differ_between_risk_types(published):
    pattern_ids, ledger_ids, report_ids = (
        bag(
            published.read(spec).filter("attack_id IS NOT NULL"),
            "risk_type",
            "attack_id",
            "transaction_id",
        )
        for spec in (PATTERNS, TRANS, REPORT)
    )
    assert pattern_ids == ledger_ids == report_ids
    assert {row[:2] for row in pattern_ids} == set(
        bag(published.read(ATTACKS), "risk_type", "attack_id")
    )
    assert len({attack_id for _, attack_id, _ in pattern_ids}) == 2


def test_report_is_partitioned_by_month_and_sorted_by_time_and_account(published):
    partition_dirs = {
        path.name: path
        for path in Path(published.folder).glob("all_transactions/data/*/txn_month=*")
    }
    assert len(partition_dirs) == 4
    files = sorted(partition_dirs["txn_month=2024-12-01"].glob("*.parquet"))
    assert [
        account
        for file in files
        for account in pq.read_table(file)["account"].to_pylist()
    ] == ["M", "C", "Z"]


def test_date_filter_prunes_month_partitions(published):
    report_df = read_report(published, "2024-12-15", "2025-02-01")
    assert bag(report_df, "txn_month") == {
        (date(2024, 12, 1),): 2,
        (date(2025, 1, 1),): 2,
    }
    partition_filters = (
        get_executed_plan(report_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert ">= 2024-12-01" in partition_filters and "<= 2025-01-01" in partition_filters


def test_account_lookup_pushes_down_filters(published):
    account_df = read_account(published, "7", "A")
    assert bag(account_df, "pattern_name") == {("SINGLE",): 1}
    assert (
        "PushedFilters: [Or(And(EqualTo(from_bank,7),EqualTo(account,A))"
        in get_executed_plan(account_df)
    )
    assert read_account(published, "1", "B").count() == 7


def test_jobs_without_size_argument_infer_size_from_input_dir(spark, tmp_path):
    metrics_df = jobs.ledger_reconciliation(spark, write_source_files(tmp_path))
    assert set(bag(metrics_df, "risk_type", "payments", "matched_payments")) == {
        ("HI", 6, 1),
        ("LI", 1, 1),
    }


def test_cli_commands_on_published_warehouse(published, capsys, caplog):
    args = ["--warehouse", published.folder, "--size", "medium"]
    assert (
        main(
            [
                "sql",
                *args,
                "SELECT pattern_name FROM all_transactions WHERE status = 'High Alert'",
            ]
        )
        == 0
    )
    assert "SINGLE" in capsys.readouterr().out
    assert main(["unused", *args]) == 0
    assert capsys.readouterr().out == ""
    assert main(["check", *args]) == 1
    assert "stg_trans.amount_paid non_negative: 1 violations in 7 rows" in caplog.text


def test_interrupted_refresh_resumes_and_next_refresh_overwrites(
    spark, published, tmp_path
):
    source_dir = write_source_files(tmp_path / "source")
    warehouse = Warehouse(spark, str(tmp_path / "out"), "medium")
    with stop_before_commit("all_transactions"), pytest.raises(SimulatedFailure):
        refresh(warehouse, source_dir)
    assert get_table_versions(warehouse) == [1, 1, 1, 1, 1, 0]
    assert list(tmp_path.glob("out/all_transactions/data/*/*/*.parquet"))

    refresh(warehouse, source_dir)
    assert get_table_versions(warehouse) == [1] * 6
    assert read_table_contents(warehouse) == read_table_contents(published)

    refresh(warehouse, source_dir)
    assert get_table_versions(warehouse) == [2] * 6
    assert read_table_contents(warehouse) == read_table_contents(published)


def test_failed_step_skips_downstream_steps_and_fixed_input_restarts_refresh(
    spark, tmp_path
):
    source_dir = write_source_files(
        tmp_path / "source", as_line(make_payment(from_bank="no number"))
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"), "medium")
    assert (
        main(
            [
                "daily_full_refresh",
                "--input",
                source_dir,
                "--output",
                warehouse.folder,
                "--size",
                "medium",
            ]
        )
        == 1
    )
    assert get_table_versions(warehouse) == [1, 1, 1, 0, 0, 0]

    refresh(warehouse, write_source_files(tmp_path / "source"), stop_after=TRANS)
    assert get_table_versions(warehouse) == [2, 2, 2, 1, 0, 0]


@pytest.mark.parametrize(
    "line",
    [
        "cut,short",
        as_line(make_payment()) + ",1",
        as_line(make_payment(amount_paid="ten")),
    ],
)
def test_read_fails_on_wrong_field_count_or_type(spark, published, tmp_path, line):
    create_raw_tables(
        spark,
        write_source_files(tmp_path, line),
        "medium",
        f"{published.folder}/flat_logs",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        spark.table("ext_hi_medium_trans").collect()


def test_deleting_pattern_log_removes_its_attacks_from_all_tables_and_views(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"), "medium")
    refresh(warehouse, write_source_files(tmp_path / "source"))
    assert len(open_warehouse(spark, warehouse.folder)) == 14
    updated_dir = write_source_files(tmp_path / "later")
    Path(updated_dir, "LI-Medium_Patterns.txt").unlink()

    changes = bag(
        refresh_and_compare(warehouse, updated_dir),
        "account",
        "pattern_name",
        "rows_before",
        "rows_after",
    )
    assert set(changes) == {("L", "SINGLE", 1, 0), ("L", None, 0, 1)}
    assert bag(
        spark.sql("SELECT risk_type FROM payment_attacks WHERE attack_count > 0")
    ) == {("HI",): 1}
    assert (
        bag(warehouse.read(PATTERNS), "risk_type")
        == bag(warehouse.read(ATTACKS), "risk_type")
        == {("HI",): 1}
    )
    fresh_warehouse = Warehouse(spark, str(tmp_path / "fresh"), "medium")
    refresh(fresh_warehouse, updated_dir)
    assert read_table_contents(warehouse) == read_table_contents(fresh_warehouse)


def test_raw_tables_registered_via_cli_are_available_to_later_commands(
    spark, tmp_path, capsys
):
    source_dir = write_source_files(tmp_path / "source")
    output_dir = str(tmp_path / "out")
    metrics_dir = str(tmp_path / "figures")
    assert (
        main(
            [
                "declare_raw_inputs",
                "--input",
                source_dir,
                "--output",
                output_dir,
                "--size",
                "medium",
                "--save",
                metrics_dir,
            ]
        )
        == 0
    )
    metrics = bag(pq.read_table(metrics_dir))
    assert len(metrics) == 60
    assert ("ext_hi_medium_trans", "account", 6, 6, 7) in metrics
    assert ("ext_li_medium_patterns", "attack_n", 1, 1, None) in metrics

    spark.sql("DROP TABLE ext_hi_medium_trans")
    table_names = "ext_hi_medium_trans", "payment_attacks", "smoke_test"
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})" for name in table_names
    )
    assert (
        main(
            [
                "sql",
                "--warehouse",
                output_dir,
                f"SELECT concat_ws('+', {count_subqueries}) AS counts",
            ]
        )
        == 0
    )
    assert "6+7+1" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_report_scans_ledger_once_and_handles_timestamp_skew(
    spark, published, broadcast_limit
):
    skewed_df = (
        published.read(TRANS)
        .filter("account = 'Z'")
        .selectExpr("*", "explode(sequence(1, 60000)) AS copy")
    )
    ledger_df = stored(skewed_df.withColumn("transaction_id", xxhash64("copy")))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        report_df = build_report(
            ledger_df, published.read(ATTACKS), published.read(TYPOLOGIES)
        )
        plan = get_executed_plan(report_df)
        partition_sizes = bag(report_df.select(spark_partition_id())).values()
    assert (
        sum("FileScan" in line and "amount_paid" in line for line in plan.splitlines())
        == 1
    )
    assert "rangepartitioning" not in plan
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 21_000
