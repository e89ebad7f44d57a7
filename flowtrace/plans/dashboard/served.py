"""Dashboard queries served from a published warehouse. Nothing is staged or written, and no raw input is read.

Each query returns the same result that the job of the same name computes from the raw inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructField

from flowtrace.functions.money import total
from flowtrace.model.accounts import load_leads, normalise_accounts
from flowtrace.model.payments import build_links
from flowtrace.plans.dashboard import flows, ledgers, summaries
from flowtrace.plans.tracing.funds import compute_min_hops
from flowtrace.plans.warehouse.published import ACCOUNTS, Warehouse
from flowtrace.plans.warehouse.refresh import refresh
from flowtrace.plans.warehouse.report import read_report, with_attack_numbers
from flowtrace.schemas import AMOUNT, DEFAULT_SIZE, INTEGER


def _read_alerts(warehouse: Warehouse) -> DataFrame:
    return read_report(warehouse).filter("is_laundering = 1")


def orphan_transactions(warehouse: Warehouse) -> DataFrame:
    """Return flagged payments that match no logged attack."""
    return ledgers.list_orphans(_read_alerts(warehouse).filter("attack_id IS NULL"))


def high_risk_ledger(warehouse: Warehouse) -> DataFrame:
    """Return every High Alert row with its typology and the owners of both accounts."""
    return ledgers.join_alerts_with_owners(
        _read_alerts(warehouse), normalise_accounts(warehouse.read(ACCOUNTS))
    )


def flow_edges(warehouse: Warehouse) -> DataFrame:
    """Aggregate payment flows by sending account, receiving account and currency."""
    return flows.account_flows(read_report(warehouse))


def bank_flow(warehouse: Warehouse) -> DataFrame:
    """Aggregate payment flows by sending bank, receiving bank and currency."""
    return flows.bank_flows(read_report(warehouse))


def account_history(warehouse: Warehouse) -> DataFrame:
    """Return every account's history, with a running balance per currency."""
    return ledgers.account_statements(read_report(warehouse), is_stored=True)


def attack_drilldown(warehouse: Warehouse) -> DataFrame:
    """Return every labelled payment with its typology and its position in the attack's timeline."""
    return ledgers.build_attack_timelines(
        with_attack_numbers(
            warehouse, read_report(warehouse).filter("attack_id IS NOT NULL")
        )
    )


def typology_rollup(warehouse: Warehouse) -> DataFrame:
    """Aggregate rows that are flagged or match a logged attack by typology and currency."""
    return summaries.roll_up_typologies(read_report(warehouse))


def report_month_scan(
    warehouse: Warehouse, start: str = summaries.START, end: str = summaries.END
) -> DataFrame:
    """Return daily totals from ``start`` (inclusive) to ``end`` (exclusive), scanning only the months in range."""
    return summaries.compute_daily_totals(warehouse, start, end)


def dashboard_summary(warehouse: Warehouse) -> DataFrame:
    """Return summary metrics by risk group and month, with subtotals and a grand total."""
    return summaries.headline_figures(read_report(warehouse))


def trace_funds(
    warehouse: Warehouse, data_dir: str, max_hops: int | None = 3
) -> DataFrame:
    """Trace funds along flagged payments, starting from the ``case_leads`` in ``data_dir``."""
    links = build_links(_read_alerts(warehouse)).select("src", "dst")
    return compute_min_hops(load_leads(warehouse.spark, data_dir), links, max_hops)


DASHBOARD_QUERIES = (
    orphan_transactions,
    high_risk_ledger,
    flow_edges,
    bank_flow,
    account_history,
    attack_drilldown,
    typology_rollup,
    report_month_scan,
    dashboard_summary,
    trace_funds,
)


def run_dashboard_queries(warehouse: Warehouse, leads_dir: str) -> dict[str, DataFrame]:
    return {
        query.__name__: (
            query(warehouse, leads_dir) if query is trace_funds else query(warehouse)
        )
        for query in DASHBOARD_QUERIES
    }


def control_figures(name: str, answer: DataFrame) -> DataFrame:
    """Compute control totals per column of a query result: row count, non-null count and, if numeric, sum of absolute values."""

    def build_column_stats(field: StructField) -> Column:
        is_numeric = field.dataType in (AMOUNT, INTEGER)
        abs_total = (
            total(F.abs(col(field.name).cast(AMOUNT)))
            if is_numeric
            else lit(None).cast(AMOUNT)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count(field.name).alias("filled_count"),
            abs_total.alias("abs_total"),
        )

    column_stats = answer.agg(
        array(*map(build_column_stats, answer.schema)).alias("columns")
    )
    return column_stats.select(lit(name).alias("query_name"), inline("columns"))


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Publish the warehouse, run all ten dashboard queries against it, and return control totals for each result."""
    warehouse = Warehouse(spark, out_dir, size)
    refresh(warehouse, data_dir)
    results = run_dashboard_queries(warehouse, data_dir)
    return reduce(
        DataFrame.unionByName, map(control_figures, results, results.values())
    )
