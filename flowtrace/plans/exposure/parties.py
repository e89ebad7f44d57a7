"""Laundering exposure of accounts and their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    sort_array,
    when,
)

from flowtrace.functions.keys import split_account_key
from flowtrace.model.accounts import load_masters, owned_accounts
from flowtrace.model.labels import MATCH_KEY, implicated_payments, load_labels
from flowtrace.model.payments import load_payments
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed
from flowtrace.sources.inputs import read_ledger


def _explode_parties(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct, non-null sender or receiver account (``holder``)."""
    parties = array_distinct(array("sender", "receiver"))
    return df.withColumn("holder", explode(parties)).filter("holder IS NOT NULL")


def compute_account_exposure(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each account's payments and attacks separately, so a payment matching several log entries counts once."""
    payments = implicated_payments(ledger, labels).select(
        *MATCH_KEY, "sender", "receiver", "flagged", "is_orphan"
    )
    parties = _explode_parties(checkpointed(payments))
    payment_counts = parties.groupBy("holder").agg(
        count_if("flagged").alias("flagged_payments"),
        count_if("is_orphan").alias("orphan_payments"),
    )
    attack_stats = (
        parties.join(labels, MATCH_KEY)
        .groupBy("holder", "attack_id", "pattern_name")
        .agg(
            expr("bool_or(holder = sender) AND bool_or(holder = receiver)").alias(
                "relays"
            )
        )
        .groupBy("holder")
        .agg(
            count("*").alias("attack_count"),
            count_if("relays").alias("relay_attacks"),
            sort_array(collect_set("pattern_name")).alias("pattern_names"),
        )
    )
    return (
        payment_counts.join(attack_stats, "holder", "left")
        .select(
            *split_account_key("holder"),
            "attack_count",
            "relay_attacks",
            coalesce("pattern_names", array()).alias("pattern_names"),
            "flagged_payments",
            "orphan_payments",
        )
        .fillna(0)
    )


def account_attack_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each implicated account's attacks, typologies and orphan payments, without double counting.

    ``relay_attacks`` counts the attacks in which the account both receives and sends.
    """
    return compute_account_exposure(
        read_ledger(spark, data_dir), load_labels(spark, data_dir)
    )


def compute_entity_exposure(masters: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payment counts over each owner's accounts, then subtract the double-counted payments between them.

    Payments are aggregated per account before the join to owners, which avoids fanning out the payments
    of a high-volume account with many owners.
    """
    holdings = checkpointed(
        owned_accounts(masters)
        .groupBy("entity_id", "holder", "bank_id")
        .agg(F.min("entity_name").alias("entity_name"))
    )
    pair_counts = checkpointed(
        payments.groupBy("sender", "receiver").agg(
            count("*").alias("total"), count_if("flagged").alias("flagged")
        )
    )
    per_account = (
        _explode_parties(pair_counts)
        .groupBy("holder")
        .agg(
            F.sum("total").alias("total"),
            F.sum("flagged").alias("flagged"),
            F.sum(when(col("sender") == col("receiver"), col("total"))).alias(
                "to_itself"
            ),
        )
    )
    per_entity = (
        lookup(holdings, per_account, ["holder"])
        .groupBy("entity_id")
        .agg(
            F.min("entity_name").alias("entity_name"),
            count("*").alias("account_count"),
            count_distinct("bank_id").alias("bank_count"),
            *(F.sum(name).alias(name) for name in ("total", "flagged", "to_itself")),
        )
    )
    double_counted = (
        _pairs_with_common_owner(pair_counts, holdings)
        .groupBy("entity_id")
        .agg(F.sum("total").alias("twice"), F.sum("flagged").alias("flagged_twice"))
    )
    return (
        per_entity.join(double_counted, "entity_id", "left")
        .fillna(0)
        .selectExpr(
            "entity_id",
            "entity_name",
            "account_count",
            "bank_count",
            "total - twice AS payments",
            "to_itself + twice AS internal_payments",
            "flagged - flagged_twice AS flagged_payments",
        )
    )


def _pairs_with_common_owner(pair_counts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return each pair of distinct accounts once per ``entity_id`` that owns both.

    To limit fan-out, join the side with fewer owners first, then semi-join those owners against the other side.
    """
    owners = holdings.select("holder", "entity_id")
    owner_counts = owners.groupBy("holder").count()
    pair_counts = pair_counts.filter("sender != receiver")
    for side in ("sender", "receiver"):
        pair_counts = lookup(
            pair_counts, owner_counts.toDF(side, f"{side}_owners"), [side], "inner"
        )
    oriented_pairs = pair_counts.selectExpr(
        "IF(sender_owners <= receiver_owners, sender, receiver) AS holder",
        "IF(sender_owners <= receiver_owners, receiver, sender) AS other",
        "total",
        "flagged",
    )
    return oriented_pairs.join(owners, "holder").join(
        owners.toDF("other", "entity_id"), ["other", "entity_id"], "left_semi"
    )


def entity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by owner, counting each entity's accounts, banks, and total, internal and flagged payments.

    A joint account counts fully for each of its owners.
    """
    return compute_entity_exposure(
        load_masters(spark, data_dir), load_payments(spark, data_dir)
    )
