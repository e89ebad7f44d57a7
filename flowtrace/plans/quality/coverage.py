"""Coverage of ledger accounts by the account master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from flowtrace.functions.keys import split_account_key
from flowtrace.model.accounts import load_masters
from flowtrace.model.payments import build_legs, load_payments


def compare_accounts(masters: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join master data with payment activity, aggregating both per account first to avoid skew from hubs."""
    master_stats = (
        masters.filter("holder IS NOT NULL")
        .groupBy("holder")
        .agg(
            count("*").alias("master_rows"), count_distinct("entity_id").alias("owners")
        )
    )
    payment_stats = (
        build_legs(payments)
        .groupBy("holder")
        .agg(
            count_if("outgoing").alias("sent_count"),
            count_if(~col("outgoing")).alias("received_count"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
        )
    )
    status = (
        when(isnull("master_rows"), "unlisted")
        .when(isnull("sent_count"), "idle")
        .otherwise("active")
    )
    count_columns = ["master_rows", "owners", "sent_count", "received_count"]
    return (
        master_stats.join(payment_stats, "holder", "full")
        .select(
            *split_account_key("holder"),
            status.alias("status"),
            *count_columns,
            "first_time",
            "last_time",
        )
        .fillna(0, count_columns)
    )


def account_master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all accounts in the master data or ledger, showing which are unlisted, idle or have multiple owners."""
    return compare_accounts(
        load_masters(spark, data_dir), load_payments(spark, data_dir)
    )
