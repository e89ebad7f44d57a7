"""Tests for job outputs consumed downstream: the published report, views and exported files."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from flowtrace import jobs
from flowtrace.plans.dashboard.flows import account_flows, bank_flows
from flowtrace.plans.dashboard.ledgers import account_statements
from flowtrace.plans.dashboard.summaries import headline_figures, roll_up_typologies
from flowtrace.plans.warehouse.published import Warehouse
from flowtrace.plans.warehouse.report import publish_report, read_report
from tests.support.compare import assert_matches_sql, bag
from tests.support.tables import make_payment, write_inputs


@pytest.fixture(scope="module")
def warehouse(spark, messy_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    publish_report(warehouse, messy_dir)
    return warehouse


@pytest.mark.parametrize(
    ("view", "job"),
    [
        (account_flows, jobs.flow_edges),
        (bank_flows, jobs.bank_flow),
        (account_statements, jobs.account_history),
        (headline_figures, jobs.dashboard_summary),
        (roll_up_typologies, jobs.typology_rollup),
    ],
)
def test_dashboard_views_on_published_report_match_results_from_raw_tables(
    warehouse, messy_dir, view, job
):
    assert_matches_sql(view(read_report(warehouse)), job, messy_dir)


def test_views_can_be_queried_by_name(spark, tmp_path):
    jobs.payment_attacks_view(spark, write_inputs(tmp_path, hi_trans=[make_payment()]))
    assert bag(spark.sql("SELECT account, attack_ns FROM payment_attacks")) == {
        ("A", ()): 1
    }
    assert bag(spark.sql("SELECT test_col FROM smoke_test")) == {(1,): 1}


def test_graph_export_overwrites_previous_output_and_has_one_node_per_endpoint(
    spark, tmp_path
):
    def read_export(pattern: str) -> list[dict[str, str]]:
        parts = map(Path.read_text, (tmp_path / "account_graph").glob(pattern))
        return [row for part in parts for row in csv.DictReader(part.splitlines())]

    for sender in ("old", 'a,"b"'):
        tables = {
            "hi_trans": [make_payment(sender)],
            "li_accounts": [("Bank", "02", "C", "E1", "Owner")],
        }
        jobs.export_account_graph(
            spark, write_inputs(tmp_path / f"in{len(sender)}", **tables), str(tmp_path)
        )

    nodes = sorted(row["node"] for row in read_export("nodes/*/*.csv"))
    assert nodes == [
        "account:1:B",
        'account:1:a,"b"',
        "account:2:C",
        "bank:1",
        "bank:2",
        "entity:E1",
    ]
    assert {
        row[endpoint]
        for row in read_export("edges/*/*.csv")
        for endpoint in ("source_node", "target_node")
    } == set(nodes)
    assert [row["payments"] for row in read_export("edges/edge_type=pays/*.csv")] == [
        "1"
    ]
