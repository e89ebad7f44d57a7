"""Attack profiles and overlaps, computed from the pattern log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from flowtrace.functions.keys import extract_bank
from flowtrace.functions.times import to_epoch_minute
from flowtrace.model.pattern_log import ATTACK_KEY, attack_members, load_entries
from flowtrace.model.payments import build_links
from flowtrace.operators.graph.edges import degrees
from flowtrace.operators.joins import lookup, generate_tiled_pairs
from flowtrace.operators.materialise import checkpointed


def profile_attacks(entries: DataFrame) -> DataFrame:
    """Compute each attack's size and duration from its entries, and its graph metrics from its account degrees."""
    entries = checkpointed(
        entries.select(*ATTACK_KEY, "pattern_name", "sender", "receiver", "txn_time")
    )
    entry_stats = entries.groupBy(*ATTACK_KEY, "pattern_name").agg(
        count("*").alias("entry_count"),
        F.min("txn_time").alias("first_time"),
        (to_epoch_minute(F.max("txn_time")) - to_epoch_minute(F.min("txn_time"))).alias(
            "duration_minutes"
        ),
    )
    graph_aggs = {
        "link_count": F.sum("fan_out"),
        "account_count": count("*"),
        "bank_count": count_distinct(extract_bank("node")),
        "source_count": count_if(col("fan_in") == 0),
        "sink_count": count_if(col("fan_out") == 0),
        "max_fan_out": F.max("fan_out"),
        "max_fan_in": F.max("fan_in"),
    }
    account_degrees = degrees(build_links(entries, within=ATTACK_KEY), ATTACK_KEY)
    graph_stats = account_degrees.groupBy(*ATTACK_KEY).agg(
        *(expr.alias(name) for name, expr in graph_aggs.items())
    )
    return (
        entry_stats.join(graph_stats, list(ATTACK_KEY), "left")
        .fillna(0, list(graph_aggs))
        .select(
            *ATTACK_KEY,
            "pattern_name",
            "entry_count",
            *graph_aggs,
            "first_time",
            "duration_minutes",
        )
    )


def attack_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each logged attack's size, graph structure and duration, for comparison with its labelled typology."""
    return profile_attacks(load_entries(spark, data_dir))


def find_overlaps(entries: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of attacks by self-joining on account, so every match contributes to a result row.

    An account used by many attacks skews the join; tiling spreads that work across tasks.
    """
    members = checkpointed(attack_members(entries))
    attack_sizes = members.groupBy(*ATTACK_KEY).agg(count("*").alias("accounts"))
    members_with_size = checkpointed(
        lookup(members, attack_sizes, ATTACK_KEY).select(
            "holder", struct(*ATTACK_KEY, "pattern_name", "accounts").alias("attack")
        )
    )
    return (
        generate_tiled_pairs(members_with_size, ["holder"], "attack")
        .groupBy("a", "b")
        .agg(count("*").alias("shared_accounts"))
        .selectExpr(
            "a.risk_type AS risk_type_a",
            "a.attack_n AS attack_n_a",
            "b.risk_type AS risk_type_b",
            "b.attack_n AS attack_n_b",
            "shared_accounts",
            "shared_accounts / (a.accounts + b.accounts - shared_accounts) AS overlap",
            "a.pattern_name = b.pattern_name AS same_typology",
        )
    )


def attack_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of logged attacks that share accounts, which may indicate common organisers."""
    return find_overlaps(load_entries(spark, data_dir))
