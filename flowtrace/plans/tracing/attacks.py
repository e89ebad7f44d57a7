"""Layering depth of logged attacks and downstream propagation of their funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.times import to_epoch_minute
from flowtrace.model.labels import MATCH_KEY, find_orphans
from flowtrace.model.pattern_log import ATTACK_KEY, attack_members, load_entries
from flowtrace.model.payments import (
    build_links,
    load_flagged_payments,
    load_payments,
    filter_transfers,
)
from flowtrace.operators.graph.diffusion import propagate_shares
from flowtrace.operators.graph.paths import propagate_min_values, build_routes
from flowtrace.operators.graph.sweeps import EDGE_COLUMNS, compute_chain_layers
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed


def find_nearest_attacks(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Run a multi-source search from all attacks. Keeping only the nearest limits state to one row per account."""
    flagged = checkpointed(
        payments.filter("flagged").select(
            *MATCH_KEY, "raw", "sender", "receiver", "flagged"
        )
    )
    entries = checkpointed(
        entries.select(*MATCH_KEY, "attack_n", "pattern_name", "sender", "receiver")
    )

    initial_value = struct(
        lit(0).cast("bigint").alias("hops"), *ATTACK_KEY, "pattern_name"
    )
    seeds = attack_members(entries).select(
        col("holder").alias("node"), initial_value.alias("value")
    )
    with build_routes(build_links(flagged)) as graph:
        nearest = propagate_min_values(
            graph,
            seeds,
            col("value").withField("hops", col("value.hops") + col("hops")),
        )

    return lookup(
        find_orphans(flagged, entries), nearest.toDF("sender", "nearest"), ["sender"]
    ).selectExpr(
        "raw.*",
        "risk_type",
        "nearest.hops AS hops",
        "nearest.risk_type AS attack_risk_type",
        "nearest.attack_n AS attack_n",
        "nearest.pattern_name AS pattern_name",
    )


def orphan_distance_to_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan payment to the nearest logged attack upstream along flagged links, with no hop limit.

    Ties are broken by lowest group, then lowest attack number. Attack columns are null if none reaches the sender.
    """
    return find_nearest_attacks(
        load_flagged_payments(spark, data_dir), load_entries(spark, data_dir)
    )


def assign_entry_layers(entries: DataFrame) -> DataFrame:
    """Assign layers to entries, treating each attack as a separate graph of timestamped transfers between accounts."""
    edges = checkpointed(
        filter_transfers(entries)
        .withColumn("time", to_epoch_minute("txn_time"))
        .selectExpr(
            "line_no",
            *ATTACK_KEY,
            "attack_id AS graph",
            "sender AS src",
            "receiver AS dst",
            "time",
        )
    )
    layers = compute_chain_layers(edges)
    depths = layers.groupBy("graph").agg(F.max("layer").alias("attack_depth"))
    return lookup(edges.join(layers, EDGE_COLUMNS), depths, ["graph"]).select(
        "risk_type", "line_no", "attack_n", "layer", "attack_depth"
    )


def attack_layering_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layer of each payment in a logged attack: the length of the longest transfer chain ending at it."""
    return assign_entry_layers(load_entries(spark, data_dir))


def propagate_illicit_share(
    payments: DataFrame, entries: DataFrame, steps: int
) -> DataFrame:
    """Propagate the illicit share from the senders and receivers of all log entries, matched or not."""
    links = build_links(payments).withColumnRenamed("payments", "weight")
    shares = propagate_shares(
        links, attack_members(entries).withColumnRenamed("holder", "node"), steps
    )
    return shares.select(
        *split_account_key("node"), "is_source", col("share").alias("illicit_share")
    )


def illicit_share_spread(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Estimate the share of each account's inflow that originates from logged attacks, using iterative diffusion.

    Accounts in the logs have share 1. Others take the mean of their senders' shares, weighted by payment count.
    """
    return propagate_illicit_share(
        load_payments(spark, data_dir), load_entries(spark, data_dir), steps
    )
