"""Laundering rates by month, payment format and bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    count,
    count_if,
    explode,
    lag,
    try_divide,
    when,
)

from flowtrace.functions.times import month_start
from flowtrace.model.labels import load_labels, with_entry_count
from flowtrace.model.payments import load_payments, filter_valid_time
from flowtrace.operators.materialise import checkpointed
from flowtrace.operators.ranking import rank_by_share


def measure_orphan_gap(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the flagged rate and orphan share, counting each payment once even if it matches several log entries."""
    return (
        with_entry_count(payments, labels)
        .groupBy(
            "risk_type", month_start("txn_time").alias("txn_month"), "payment_format"
        )
        .agg(
            count("*").alias("payments"),
            count_if("flagged").alias("flagged_payments"),
            count_if("is_orphan").alias("orphans"),
        )
        .withColumn("flagged_rate", try_divide("flagged_payments", "payments"))
        .withColumn("orphan_share", try_divide("orphans", "flagged_payments"))
    )


def orphan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laundering rate and the share of flagged payments matching no attack, by risk group, month and format."""
    return measure_orphan_gap(
        load_payments(spark, data_dir), load_labels(spark, data_dir)
    )


def rank_banks(payments: DataFrame) -> DataFrame:
    """Rank banks by monthly flagged rate, counting a payment once per distinct sending or receiving bank."""
    bank_payments = (
        filter_valid_time(payments)
        .select(
            month_start("txn_time").alias("txn_month"),
            explode(array_distinct(array("from_bank", "to_bank"))).alias("bank_id"),
            "flagged",
        )
        .dropna()
    )
    bank_window = Window.partitionBy("bank_id").orderBy("txn_month")
    is_consecutive_month = lag("txn_month").over(bank_window) == add_months(
        "txn_month", -1
    )
    rates = checkpointed(
        bank_payments.groupBy("txn_month", "bank_id")
        .agg(
            count("*").alias("payments"), count_if("flagged").alias("flagged_payments")
        )
        .withColumn("flagged_rate", try_divide("flagged_payments", "payments"))
        .withColumn(
            "previous_rate",
            when(is_consecutive_month, lag("flagged_rate").over(bank_window)),
        )
    )
    return rank_by_share(rates, ["txn_month"], "flagged_rate", "risk_rank").select(
        "txn_month",
        "bank_id",
        "payments",
        "flagged_payments",
        "flagged_rate",
        "risk_rank",
        "previous_rate",
    )


def bank_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks each month by the share of their payments that are flagged, and include the previous month's rate."""
    return rank_banks(load_payments(spark, data_dir))
