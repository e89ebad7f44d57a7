"""Per-currency balances and exchange rates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.money import (
    as_double,
    exact_difference,
    exact_sum,
    exact_total,
)
from flowtrace.functions.times import month_start, week_start
from flowtrace.model.payments import build_legs, load_payments, filter_valid_time
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.operators.ranking import exact_quantile


def compute_month_end_balances(payments: DataFrame) -> DataFrame:
    """Compute closing balances from monthly totals, so the window sorts one row per month even for a hub account."""
    monthly_totals = (
        build_legs(
            filter_valid_time(payments).withColumn("txn_month", month_start("txn_time"))
        )
        .groupBy("holder", "currency", "txn_month")
        .agg(
            exact_total("amount", "outgoing").alias("debited"),
            exact_total("amount", ~col("outgoing")).alias("credited"),
        )
    )
    balance_window = Window.partitionBy("holder", "currency").orderBy("txn_month")
    return monthly_totals.select(
        *split_account_key("holder"),
        "currency",
        "txn_month",
        as_double("debited").alias("debited"),
        as_double("credited").alias("credited"),
        as_double(
            exact_sum(exact_difference("credited", "debited"), balance_window)
        ).alias("closing_balance"),
    )


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end balances per account and currency, unlike the staged balance, which sums across currencies."""
    return compute_month_end_balances(load_payments(spark, data_dir))


def compute_weekly_rates(payments: DataFrame, tolerance: float) -> DataFrame:
    """Compute exact weekly median rates and off-market counts without sorting a currency pair's payments in one task."""
    group_cols = ["week_start", "payment_currency", "receiving_currency"]
    fx_payments = checkpointed(
        filter_valid_time(payments)
        .filter(
            "payment_currency != receiving_currency AND amount_paid > 0 AND amount_received > 0"
        )
        .withColumns(
            {
                "week_start": week_start("txn_time"),
                "rate": col("amount_received") / col("amount_paid"),
            }
        )
        .select(*group_cols, "rate", "flagged")
    )
    medians = exact_quantile(
        fx_payments, group_cols, "rate", Fraction(1, 2)
    ).selectExpr(*group_cols, "size AS payments", "(lower + upper) / 2 AS median_rate")
    is_off_market = F.abs(col("rate") - col("median_rate")) > tolerance * col(
        "median_rate"
    )
    return (
        fx_payments.join(stored(medians), group_cols)
        .groupBy(*medians.columns)
        .agg(
            count_if(is_off_market).alias("off_market"),
            count_if(is_off_market & col("flagged")).alias("off_market_flagged"),
        )
    )


def implied_exchange_rates(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Derive weekly exchange rates from cross-currency payments, and count the off-market payments.

    The market rate is the exact median. A payment is off-market if its relative deviation from it exceeds ``tolerance``.
    """
    return compute_weekly_rates(load_payments(spark, data_dir), tolerance)
