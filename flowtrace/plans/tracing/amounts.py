"""Amount-based tracing of how much of a case's funds each account may have received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, length, to_json

from flowtrace.functions.keys import split_account_key, account_key
from flowtrace.functions.money import from_millionths, to_millionths, sum_millionths
from flowtrace.functions.times import from_epoch_minute, to_epoch_minute
from flowtrace.model.accounts import load_leads
from flowtrace.model.payments import load_flagged_payments, filter_transfers
from flowtrace.operators.graph.sweeps import (
    EDGES_PER_SLICE,
    FUND_TRACING_RULE,
    propagate_values,
)
from flowtrace.operators.joins import tiled_join
from flowtrace.operators.materialise import stored
from flowtrace.plans.tracing.funds import find_earliest_arrivals


def trace_transfer_amounts(
    leads: DataFrame, transfers: DataFrame, slice_edges: int = EDGES_PER_SLICE
) -> DataFrame:
    """Find the transfers reachable from each case's leads, then propagate amounts over only those transfers."""
    amounts = {
        "paid": to_millionths("amount_paid"),
        "received": to_millionths("amount_received"),
    }
    valid_transfers = stored(
        transfers.withColumns(amounts)
        .filter((from_millionths("paid") > 0) & (from_millionths("received") > 0))
        .filter("payment_currency IS NOT NULL AND receiving_currency IS NOT NULL")
        .select(
            "sender",
            "receiver",
            "txn_time",
            "payment_currency",
            "receiving_currency",
            *amounts,
        )
    )
    reached = find_earliest_arrivals(leads, valid_transfers).select(
        "case_id",
        account_key("bank_id", "account_number").alias("sender"),
        "reached_at",
    )
    lead_senders = leads.selectExpr(
        "case_id", "holder AS sender", "follow_from", "true AS is_lead"
    )
    edges = (
        tiled_join(
            valid_transfers,
            stored(lead_senders.join(reached, ["case_id", "sender"], "full")),
            ["sender"],
        )
        .withColumn(
            "from_lead",
            F.expr(
                "(is_lead AND (follow_from IS NULL OR txn_time >= follow_from)) IS TRUE"
            ),
        )
        .filter("from_lead OR txn_time > reached_at")
        .select(
            col("case_id").alias("graph"),
            _balance_key("sender", "payment_currency").alias("src"),
            _balance_key("receiver", "receiving_currency").alias("dst"),
            to_epoch_minute("txn_time").alias("time"),
            "from_lead",
            *valid_transfers.drop("txn_time", "sender", "payment_currency").columns,
        )
    )
    tie_breakers = [
        "receiver",
        length("paid"),
        "paid",
        "receiving_currency",
        length("received"),
        "received",
    ]
    traced_edges, balances = propagate_values(
        edges, FUND_TRACING_RULE, tie_breakers, slice_edges
    )
    key_parts = from_json("dst", "array<string>")
    aggregations = {
        "traced_in": sum_millionths("gives"),
        "still_held": sum_millionths("holds"),
        "reached_at": from_epoch_minute(F.min("time")),
    }
    return (
        traced_edges.filter("gives != '0'")
        .unionByName(balances, allowMissingColumns=True)
        .groupBy(col("graph").alias("case_id"), "dst")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns({"holder": key_parts[0], "currency": key_parts[1]})
        .select("case_id", *split_account_key("holder"), "currency", *aggregations)
    )


def _balance_key(account_column: str, currency_column: str) -> Column:
    return to_json(array(account_column, currency_column))


def trace_funds_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each case's funds forward in time by amount, capping each hop at the funds available to it.

    A lead's flagged transfers are traced in full. Other transfers are capped at the sender's traced balance
    in that currency, and the receiver is credited the same fraction of the amount received, available from
    the next minute. Returns each account's traced inflow, final balance and first arrival time, per currency.
    """
    return trace_transfer_amounts(
        load_leads(spark, data_dir),
        filter_transfers(load_flagged_payments(spark, data_dir)),
    )
