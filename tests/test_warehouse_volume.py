"""Tests for warehouse file compression and column pruning in the payment_attacks view."""

from __future__ import annotations

import pyarrow.parquet as pq

from flowtrace.plans.warehouse.opening import open_warehouse
from flowtrace.plans.warehouse.published import REPORT, TRANS, Warehouse
from flowtrace.plans.warehouse.refresh import refresh
from tests.support.compare import bag, get_executed_plan, session_settings
from tests.support.tables import (
    make_log_block,
    number_lines,
    make_payment,
    write_inputs,
)


def test_tables_use_zstd_compression_and_view_prunes_unused_columns(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "raw",
        hi_trans=[make_payment(), make_payment(payment_format="Cash")],
        li_trans=[make_payment(amount_received=1.0), make_payment("C")],
        hi_pattern_log=number_lines(make_log_block("CYCLE", make_payment())),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh(warehouse, data_dir)
    files = [
        path.removeprefix("file://")
        for spec in (TRANS, REPORT)
        for path in warehouse.read(spec).inputFiles()
    ]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}

    open_warehouse(spark, warehouse.folder)
    view_df = spark.table("payment_attacks")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_executed_plan(view_df).splitlines()
            if "FileScan parquet" in line
        ]
    assert len(scans) == 2 and not any(
        "currency" in scan or "amount_received" in scan for scan in scans
    )
    assert bag(view_df, "account", "risk_type", "attack_count") == {
        ("A", "HI", 1): 1,
        ("C", "LI", 0): 1,
    }
