"""Connected components and communities of accounts or owners, each identified by its minimum member key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from flowtrace.functions.keys import split_account_key, extract_bank
from flowtrace.model.accounts import load_masters, owned_accounts
from flowtrace.model.payments import load_flagged_links, load_rows
from flowtrace.operators.graph.communities import modularity_communities
from flowtrace.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from flowtrace.operators.graph.edges import degrees
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed


def find_ring_members(links: DataFrame) -> DataFrame:
    """Return ``ring``, ``fan_out`` and ``fan_in`` per account (``node``). The input must already be materialised."""
    rings = connected_components(links).selectExpr("node", "least AS ring")
    return checkpointed(rings.join(degrees(links), "node"))


def find_rings(links: DataFrame) -> DataFrame:
    """Return each linked account with its ring's identifier and account, bank and link counts."""
    members = find_ring_members(checkpointed(links))
    rings = members.groupBy("ring").agg(
        count("*").alias("ring_accounts"),
        count_distinct(extract_bank("node")).alias("ring_banks"),
        F.sum("fan_out").alias("ring_links"),
    )
    return lookup(members, rings, ["ring"]).select(
        *split_account_key("node"),
        *split_account_key("ring", "ring_bank", "ring_account"),
        *rings.columns[1:],
    )


def laundering_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings, the connected components of the flagged payment graph."""
    return find_rings(load_flagged_links(spark, data_dir))


def _format_memberships(members: DataFrame, prefix: str) -> DataFrame:
    return members.select(
        *split_account_key("node"),
        *split_account_key("least", f"{prefix}_bank", f"{prefix}_account"),
        col("size").alias(f"{prefix}_accounts"),
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of the flagged payment graph, capturing circular flows of any length."""
    return _format_memberships(
        strongly_connected_components(load_flagged_links(spark, data_dir)), "circle"
    )


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other, across the full payment network."""
    edges = load_rows(spark, data_dir).selectExpr("sender AS src", "receiver AS dst")
    return _format_memberships(modularity_communities(edges), "community")


def cluster_entities(masters: DataFrame) -> DataFrame:
    """Cluster entities that are connected through shared accounts.

    Each owner is linked to the account's minimum owner ID, forming a star graph to avoid generating all pairs.
    """
    ownership = checkpointed(
        owned_accounts(masters).select("holder", "entity_id").distinct()
    )
    min_owners = ownership.groupBy("holder").agg(F.min("entity_id").alias("dst"))
    edges = checkpointed(
        lookup(ownership, min_owners, ["holder"]).selectExpr("entity_id AS src", "dst")
    )

    # Attribute each account only to its minimum owner ID to avoid double counting within a cluster.
    entities = edges.groupBy(col("src").alias("node")).agg(
        expr("count_if(src = dst) AS accounts")
    )
    members = checkpointed(
        entities.join(
            connected_components(edges.filter("src != dst")), "node", "left"
        ).selectExpr(
            "node AS entity_id", "coalesce(least, node) AS cluster_id", "accounts"
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_entities"),
        F.sum("accounts").alias("cluster_accounts"),
    )
    return lookup(members.drop("accounts"), clusters, ["cluster_id"])


def linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve owners into clusters connected by shared accounts, directly or transitively."""
    return cluster_entities(load_masters(spark, data_dir))
