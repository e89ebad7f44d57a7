"""Summary aggregations of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnull,
    lit,
    to_date,
    when,
)

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.money import as_double, exact_sum, exact_total, total
from flowtrace.functions.times import month_start
from flowtrace.model.labels import (
    implicated_payments,
    load_labels,
    load_report_rows,
    join_labels,
)
from flowtrace.model.payments import explode_sides, by_direction, build_legs
from flowtrace.plans.warehouse.published import Warehouse
from flowtrace.plans.warehouse.report import publish_report, read_report
from flowtrace.sources.inputs import read_ledger

# The dashboard's default date range.
START, END = "2024-12-15", "2025-02-01"


def roll_up_typologies(report: DataFrame) -> DataFrame:
    """Compute typology metrics, pre-aggregating by account and attack because each distinct count replicates its input."""
    group_cols = ["risk_type", "pattern_name", "payment_currency"]
    per_account = (
        explode_sides(report.filter("flagged OR attack_id IS NOT NULL"))
        .groupBy(*group_cols, "attack_id", "holder")
        .agg(
            count_if("outgoing").alias("row_count"),
            exact_total("amount_paid", "outgoing").alias("total_paid"),
            F.max("amount_paid").alias("max_paid"),
        )
    )
    return per_account.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("attack_id").alias("attack_count"),
        count_distinct("holder").alias("account_count"),
        as_double(exact_sum("total_paid")).alias("total_paid"),
        F.max("max_paid").alias("max_paid"),
    )


def typology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows that are flagged or match a logged attack by typology and currency; orphans have a null typology."""
    labels = load_labels(spark, data_dir)
    return roll_up_typologies(
        join_labels(implicated_payments(read_ledger(spark, data_dir), labels), labels)
    )


def headline_figures(report: DataFrame) -> DataFrame:
    """Compute exact summary metrics at three grains: risk group and month, risk group, and overall.

    Three grains with three distinct counts each expand the input twelvefold, so the report is
    pre-aggregated to one row per month, account and attack.
    """
    is_outgoing = col("outgoing")
    is_flagged = col("flagged")
    count_conditions = {
        "row_count": is_outgoing,
        "alert_rows": is_outgoing & is_flagged,
        "orphan_rows": is_outgoing & is_flagged & isnull("attack_id"),
    }
    per_account = (
        explode_sides(report.withColumn("txn_month", month_start("txn_time")))
        .groupBy(
            "risk_type",
            "txn_month",
            "attack_id",
            "holder",
            by_direction("from_bank", "to_bank").alias("bank"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    grain = (
        when(grouping("risk_type") == 1, "all")
        .when(grouping("txn_month") == 1, "group")
        .otherwise("month")
    )
    metrics = per_account.rollup("risk_type", "txn_month").agg(
        grain.alias("grain"),
        *(F.sum(name).alias(name) for name in count_conditions),
        count_distinct("attack_id").alias("attack_count"),
        count_distinct("holder").alias("account_count"),
        count_distinct("bank").alias("bank_count"),
    )
    # rollup() emits no grand total for empty input, so add a placeholder row.
    group_cols = ["grain", "risk_type", "txn_month"]
    empty_total = report.sparkSession.sql("SELECT 'all' AS grain")
    return (
        metrics.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in metrics.columns
                if name not in group_cols
            )
        )
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics by risk group and month, with a subtotal per group and a grand total."""
    return headline_figures(load_report_rows(spark, data_dir))


def aggregate_legs(report: DataFrame) -> DataFrame:
    """Compute totals by account and direction in a single aggregation, so the report is read once."""
    leg_totals = (
        build_legs(report)
        .groupBy(
            "holder", when(col("outgoing"), "out").otherwise("in").alias("direction")
        )
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("total_amount"),
            count_distinct("attack_id").alias("attack_count"),
            total("amount", "flagged").alias("laundering_value"),
        )
    )
    return leg_totals.select(*split_account_key("holder"), *leg_totals.columns[1:])


def account_leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the staged account metrics by direction: sent ('out') and received ('in').

    Unlike the staged table, this includes accounts missing from the account masters. Amounts are summed across currencies.
    """
    return aggregate_legs(load_report_rows(spark, data_dir))


def compute_daily_totals(warehouse: Warehouse, start: str, end: str) -> DataFrame:
    """Aggregate the published report by day, status and currency, scanning only the months in the date range."""
    return (
        read_report(warehouse, start, end)
        .groupBy(to_date("txn_time").alias("txn_date"), "status", "payment_currency")
        .agg(
            count("*").alias("row_count"),
            count("attack_id").alias("attack_rows"),
            total("amount_paid").alias("total_paid"),
        )
    )


def report_month_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Publish the report and return daily totals from ``start`` (inclusive) to ``end`` (exclusive)."""
    warehouse = Warehouse(spark, out_dir)
    publish_report(warehouse, data_dir, strict=False)
    return compute_daily_totals(warehouse, start, end)
