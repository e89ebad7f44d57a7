"""Sketch-based estimates of distinct counterparties, amount quantiles, heavy hitters and reach."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    when,
)

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.times import month_start
from flowtrace.model.payments import (
    build_legs,
    build_links,
    load_payments,
    load_rows,
    normalise,
    filter_valid_time,
)
from flowtrace.operators.graph.diffusion import estimate_reach
from flowtrace.session import resolve_output_folder
from flowtrace.sources.inputs import read_ledger
from flowtrace.sources.tables import Table

# 2 ** 13 registers: a standard error of about 1.2% in at most 8 kB.
_DISTINCT_PRECISION = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Top-k sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def build_monthly_receiver_sketches(ledger: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of receivers per sending bank and month. Duplicate rows do not affect it."""
    df = filter_valid_time(normalise(ledger))
    paid = df.select(
        "from_bank", month_start("txn_time").alias("txn_month"), "receiver"
    ).dropna()
    return paid.groupBy("from_bank", "txn_month").agg(
        hll_sketch_agg("receiver", _DISTINCT_PRECISION).alias("sketch")
    )


def approx_bank_counterparties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct accounts each bank pays, per month and (with a null month) overall.

    The monthly sketches are stored, and the overall estimate comes from their union, so any other
    range of months can be queried later without rescanning the ledger.
    """
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/bank_receiver_sketches"
    )
    table.replace(build_monthly_receiver_sketches(read_ledger(spark, data_dir)))
    monthly = table.read()
    overall = monthly.groupBy("from_bank").agg(hll_union_agg("sketch").alias("sketch"))
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "from_bank", "txn_month", hll_sketch_estimate("sketch").alias("receivers")
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate amount percentiles, shuffling only quantile sketches. Each estimate is an observed amount."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        payments.filter("amount_paid IS NOT NULL")
        .groupBy("payment_currency", "payment_format", "flagged")
        .agg(
            count("*").alias("payments"),
            percentile_approx(
                "amount_paid", list(percentiles.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by currency, payment format and flag, for setting alert thresholds."""
    return estimate_amount_quantiles(load_payments(spark, data_dir))


def find_frequent_accounts(ledger: DataFrame, share: float) -> DataFrame:
    """Find heavy-hitter accounts in one scan, shuffling only top-k sketches.

    A sketch of m items has an error of at most 3.5 / m of all rows. It is sized for an error below
    ``share / 4``, so a ``0.75 * share`` threshold keeps all accounts above ``share`` and none below ``share / 2``.
    """
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    side = when(col("outgoing"), "sender").otherwise("receiver").alias("side")
    return (
        build_legs(normalise(ledger))
        .select(
            side, "holder", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("side", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(holder, {max_tracked}) AS summary"),
        )
        .groupBy("side")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        )
        .selectExpr(
            "side", "total_rows", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(col("count") >= 0.75 * share * col("total_rows"))
        .select(
            "side",
            *split_account_key("item"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def heavy_hitter_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the accounts that send or receive at least ``share`` of the raw rows, to detect hubs before staging."""
    return find_frequent_accounts(read_ledger(spark, data_dir), share)


def approx_account_reach(
    spark: SparkSession, data_dir: str, hops: int = 3
) -> DataFrame:
    """Estimate how many other accounts are reachable from each account within ``hops`` hops, with about 3% error."""
    return estimate_reach(build_links(load_rows(spark, data_dir)), hops).select(
        *split_account_key("node"), col("fan_out").alias("direct_receivers"), "reach"
    )
