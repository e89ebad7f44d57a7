"""Transformations and jobs for the five staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, when

from flowtrace.functions.money import total
from flowtrace.model.accounts import normalise_accounts
from flowtrace.model.labels import MATCH_KEY, join_labels
from flowtrace.model.pattern_log import (
    HEADER_COLUMNS,
    normalise_entries,
    parse_raw_entries,
)
from flowtrace.model.payments import (
    balance_change,
    build_legs,
    build_payments,
    with_parties,
)
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import stored
from flowtrace.plans.warehouse.published import (
    ACCOUNTS,
    ATTACKS,
    PATTERNS,
    TRANS,
    TYPOLOGIES,
    Warehouse,
)
from flowtrace.schemas import DEFAULT_SIZE, PAYMENT_COLUMNS
from flowtrace.sources.inputs import read_ledger, read_log_lines, read_masters

_STAGED_PAYMENT_COLUMNS = (
    "risk_type",
    "dataset_size",
    "transaction_id",
    "txn_time",
    *PAYMENT_COLUMNS,
    "attack_id",
    "attack_n",
)


def stage_patterns(
    entries: DataFrame, size: str = DEFAULT_SIZE, strict: bool = True
) -> DataFrame:
    """Normalise each raw log entry, adding transaction and attack ids and the hash used to verify matches."""
    normalised_df = normalise_entries(entries, size, strict).withColumn(
        "dataset_size", lit(size)
    )
    return normalised_df.select(
        *_STAGED_PAYMENT_COLUMNS, *HEADER_COLUMNS, "identity_check"
    )


def drop_identity_check(patterns: DataFrame) -> DataFrame:
    return patterns.drop("identity_check")


def stage_attacks(patterns: DataFrame) -> DataFrame:
    """Return the distinct attacks in the staged log entries."""
    return patterns.select(
        "attack_id", "risk_type", "attack_n", *HEADER_COLUMNS, "dataset_size"
    ).distinct()


def stage_typologies(attacks: DataFrame) -> DataFrame:
    """Return the distinct attack typologies, with null descriptions."""
    return (
        attacks.select("pattern_name")
        .distinct()
        .withColumn("pattern_description", lit(None).cast("string"))
    )


def stage_ledger(
    ledger: DataFrame,
    patterns: DataFrame,
    size: str = DEFAULT_SIZE,
    strict: bool = True,
) -> DataFrame:
    """Left join ledger payments to staged log entries: one row per match, or one with a null attack if unmatched."""
    labelled_df = join_labels(
        build_payments(ledger, strict),
        patterns.select(*MATCH_KEY, "attack_id", "attack_n"),
    )
    return labelled_df.withColumn("dataset_size", lit(size)).select(
        *_STAGED_PAYMENT_COLUMNS
    )


def stage_accounts(masters: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Enrich each account master row with metrics aggregated over the staged ledger of both groups.

    Both legs of a payment are aggregated together, so the ledger is read and shuffled once.
    An attack in which the account both sends and receives counts twice in ``used_in_attacks``.
    """
    metrics = {
        "current_balance": total(balance_change()),
        # Spark first groups by the count_distinct arguments. Nulling the direction of non-attack rows keeps them in one group.
        "used_in_attacks": count_distinct(
            "attack_id", when(isnotnull("attack_id"), col("outgoing"))
        ),
        "total_transactions": count("*"),
        "total_laundering_value": total("amount", "flagged"),
    }
    legs = build_legs(with_parties(staged_ledger))
    activity = legs.groupBy("holder").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        lookup(normalise_accounts(masters, strict=True), activity, ["holder"])
        .fillna(0, list(metrics))
        .select(
            "entity_name",
            "entity_id",
            "bank_name",
            "bank_id",
            "account_number",
            "risk_type",
            *metrics,
        )
    )


def load_patterns(
    spark: SparkSession, data_dir: str, size: str, strict: bool = True
) -> DataFrame:
    return stage_patterns(
        parse_raw_entries(read_log_lines(spark, data_dir, size), strict), size, strict
    )


def load_staged_ledger(spark: SparkSession, data_dir: str, size: str) -> DataFrame:
    return stage_ledger(
        read_ledger(spark, data_dir, size),
        stored(load_patterns(spark, data_dir, size)),
        size,
    )


def stg_patterns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Stage the laundering payments from both groups' logs: cast types, normalise values and assign ids.

    A malformed line inside a log block, or an invalid bank id in an entry, fails the job.
    """
    warehouse = Warehouse(spark, out_dir, size)
    return warehouse.publish_checked(
        PATTERNS, drop_identity_check(load_patterns(spark, data_dir, warehouse.size))
    )


def stg_attacks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Stage one row per attack (a log block with at least one entry), with its typology and details."""
    warehouse = Warehouse(spark, out_dir, size)
    patterns = load_patterns(spark, data_dir, warehouse.size, strict=False)
    return warehouse.publish_checked(ATTACKS, stage_attacks(patterns))


def ref_attack_patterns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Build the attack typology reference table, leaving descriptions to be filled in manually."""
    warehouse = Warehouse(spark, out_dir, size)
    patterns = load_patterns(spark, data_dir, warehouse.size, strict=False)
    return warehouse.publish_checked(
        TYPOLOGIES, stage_typologies(stage_attacks(patterns))
    )


def stg_trans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Stage the ledger: union the groups, deduplicate, normalise keys and join each payment to its attacks.

    An invalid bank id or a malformed line inside a log block fails the job.
    """
    warehouse = Warehouse(spark, out_dir, size)
    return warehouse.publish_checked(
        TRANS, load_staged_ledger(spark, data_dir, warehouse.size)
    )


def stg_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = DEFAULT_SIZE,
) -> DataFrame:
    """Stage the account masters with each account's balance, activity, attack count and laundered value.

    Amounts are summed without currency conversion. An invalid bank id or a malformed line inside a log block fails the job.
    """
    warehouse = Warehouse(spark, out_dir, size)
    staged_ledger = load_staged_ledger(spark, data_dir, warehouse.size)
    return warehouse.publish_checked(
        ACCOUNTS, stage_accounts(read_masters(spark, data_dir, size), staged_ledger)
    )
