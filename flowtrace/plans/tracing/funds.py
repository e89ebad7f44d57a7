"""Downstream and upstream fund tracing from a case's lead accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, transform

from flowtrace.functions.keys import split_account_key, account_label
from flowtrace.model.accounts import load_leads
from flowtrace.model.payments import (
    load_flagged_links,
    load_flagged_payments,
    filter_transfers,
)
from flowtrace.operators.graph.paths import propagate_min_values, build_routes


def compute_min_hops(
    leads: DataFrame, links: DataFrame, max_hops: int | None
) -> DataFrame:
    """Compute minimum hop counts for all cases in one search, expanding each account at most once per case."""
    seeds = leads.selectExpr("case_id", "holder AS node", "0L AS value")
    with build_routes(links) as graph:
        reached = propagate_min_values(
            graph, seeds, col("value") + col("hops"), ["case_id"], max_hops
        )
    return reached.select(
        "case_id", *split_account_key("node"), col("value").alias("hop")
    )


def trace_funds(
    spark: SparkSession, data_dir: str, max_hops: int | None = 3
) -> DataFrame:
    """Trace funds from each case's leads along flagged payments, returning the minimum hops to each account reached.

    Leads are at hop 0. Timestamps are ignored.
    """
    return compute_min_hops(
        load_leads(spark, data_dir), load_flagged_links(spark, data_dir), max_hops
    )


def trace_fund_sources(
    spark: SparkSession, data_dir: str, max_hops: int | None = 3
) -> DataFrame:
    """Trace funds upstream from each case's leads, returning every account with a path of flagged payments to a lead.

    ``hop`` is the minimum hop count from the account to a lead, 0 for the leads themselves. Timestamps are ignored.
    """
    reversed_links = load_flagged_links(spark, data_dir).selectExpr(
        "dst AS src", "src AS dst"
    )
    return compute_min_hops(load_leads(spark, data_dir), reversed_links, max_hops)


def find_shortest_trails(
    leads: DataFrame, links: DataFrame, max_hops: int
) -> DataFrame:
    """Find shortest paths, keeping only the best path per account at each step to avoid enumerating all paths."""
    seeds = leads.selectExpr(
        "case_id",
        "holder AS node",
        "struct(0L AS hop, array(holder) AS stops) AS value",
    )
    extended_path = expr(
        "struct(value.hop + 1 AS hop, array_append(value.stops, node) AS stops)"
    )
    with build_routes(links) as graph:
        reached = propagate_min_values(
            graph, seeds, extended_path, ["case_id"], max_hops
        )
    formatted_path = array_join(transform("value.stops", account_label), ">")
    return reached.select(
        "case_id",
        *split_account_key("node"),
        "value.hop",
        formatted_path.alias("trail"),
    )


def fund_trails(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Return a shortest path from a lead to every account that a case's funds reach, as evidence for the trace.

    Accounts are formatted as ``BANK:NUMBER`` and joined by ``>``. Ties go to the path that sorts first.
    """
    return find_shortest_trails(
        load_leads(spark, data_dir), load_flagged_links(spark, data_dir), max_hops
    )


def find_earliest_arrivals(leads: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find the earliest arrival time per case and account. Funds can leave in the minute they arrive, or later."""
    edges = transfers.selectExpr(
        "sender AS src", "receiver AS dst", "txn_time"
    ).distinct()
    with build_routes(edges, time="txn_time") as graph:
        first_hops = (
            graph.follow(leads.withColumnRenamed("holder", "node"))
            .filter("follow_from IS NULL OR departs >= follow_from")
            .selectExpr("case_id", "node", "arrives AS value")
        )
        reached = propagate_min_values(
            graph, first_hops, expr("IF(departs >= value, arrives, NULL)"), ["case_id"]
        )
    return reached.select(
        "case_id", *split_account_key("node"), col("value").alias("reached_at")
    )


def trace_funds_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds forward in time along flagged transfers, to any depth, returning the earliest arrival per account.

    A lead itself appears only if funds return to it or reach it from another lead.
    """
    return find_earliest_arrivals(
        load_leads(spark, data_dir),
        filter_transfers(load_flagged_payments(spark, data_dir)),
    )
