"""Aggregated payment flows between accounts and between banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    when,
)

from flowtrace.functions.money import (
    as_double,
    exact_sum,
    exact_total,
    apply_sign,
    total,
)
from flowtrace.model.labels import load_report_rows
from flowtrace.model.payments import filter_between_accounts, load_flagged_payments
from flowtrace.operators.ranking import top_n_per_key
from flowtrace.schemas import PARTY_COLUMNS


def account_flows(report: DataFrame) -> DataFrame:
    """Aggregate report rows by sender, receiver and currency. Null keys form their own groups."""
    return report.groupBy(*PARTY_COLUMNS, "payment_currency").agg(
        count("*").alias("row_count"),
        count_if("flagged").alias("alert_rows"),
        count_distinct("attack_id").alias("attack_count"),
        total("amount_paid").alias("total_paid"),
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
    )


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the flow chart: account-to-account totals per currency."""
    return account_flows(load_report_rows(spark, data_dir))


def bank_flows(report: DataFrame) -> DataFrame:
    """Aggregate report rows by sending bank, receiving bank and currency."""
    flows = (
        report.filter("from_bank IS NOT NULL AND to_bank IS NOT NULL")
        .groupBy("from_bank", "to_bank", "payment_currency")
        .agg(
            count("*").alias("row_count"),
            count_distinct("account").alias("senders"),
            exact_total("amount_paid").alias("total_paid"),
            total("amount_paid", "flagged").alias("alert_paid"),
        )
    )
    # Net each flow against its reverse in a window of at most two rows to avoid a self-join.
    min_bank = least("from_bank", "to_bank")
    max_bank = greatest("from_bank", "to_bank")
    pair_window = Window.partitionBy(min_bank, max_bank, "payment_currency")
    sign = (
        when(min_bank == max_bank, 0)
        .when(col("from_bank") == min_bank, 1)
        .otherwise(-1)
    )
    net = apply_sign(exact_sum(apply_sign("total_paid", sign), pair_window), sign)
    return flows.withColumn("net_paid", as_double(net)).withColumn(
        "total_paid", as_double("total_paid")
    )


def bank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, flagged and net amounts for each ordered pair of banks, per currency."""
    return bank_flows(load_report_rows(spark, data_dir))


def get_top_flagged_flows(payments: DataFrame, per_currency: int) -> DataFrame:
    """Return the ``per_currency`` largest flagged flows in each currency.

    Each task keeps only its local top flows, so no single task sorts all the flows of a currency.
    """
    flows = (
        filter_between_accounts(payments)
        .filter("flagged AND amount_paid IS NOT NULL AND payment_currency IS NOT NULL")
        .groupBy("payment_currency", *PARTY_COLUMNS)
        .agg(
            count("*").alias("payments"), exact_total("amount_paid").alias("total_paid")
        )
    )
    return top_n_per_key(
        flows, ["payment_currency"], [desc("total_paid"), *PARTY_COLUMNS], per_currency
    ).select(
        "payment_currency",
        col("place").cast("bigint").alias("flow_rank"),
        *PARTY_COLUMNS,
        "payments",
        as_double("total_paid").alias("total_paid"),
    )


def top_flagged_flows(
    spark: SparkSession, data_dir: str, per_currency: int = 100
) -> DataFrame:
    """Return the largest flagged account-to-account flows per currency for the network chart."""
    return get_top_flagged_flows(load_flagged_payments(spark, data_dir), per_currency)
