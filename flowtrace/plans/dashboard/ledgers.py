"""Row-level views: orphan transactions, the high-risk ledger, account histories and attack drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.money import as_double, exact_from_parts, exact_parts
from flowtrace.functions.times import to_epoch_minute
from flowtrace.model.accounts import load_masters, owned_accounts
from flowtrace.model.labels import (
    MATCH_KEY,
    load_labels,
    load_orphans,
    load_report_rows,
    join_labels,
)
from flowtrace.model.pattern_log import ATTACK_KEY, HEADER_COLUMNS
from flowtrace.model.payments import (
    balance_change,
    by_direction,
    build_legs,
    load_flagged_payments,
    build_payments,
    prefilter_by_id,
)
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import stored
from flowtrace.operators.running import add_running_totals
from flowtrace.schemas import PARTY_COLUMNS, PAYMENT_COLUMNS
from flowtrace.sources.inputs import read_ledger


def list_orphans(orphans: DataFrame) -> DataFrame:
    timestamp_col = col("txn_time").alias("transaction_timestamp")
    return orphans.select("risk_type", timestamp_col, *PAYMENT_COLUMNS).drop(
        "is_laundering"
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments flagged as laundering that match no attack in their risk group's pattern log."""
    return list_orphans(load_orphans(spark, data_dir))


def join_alerts_with_owners(report: DataFrame, masters: DataFrame) -> DataFrame:
    """Join flagged report rows to each side's owner, using the minimum entity ID in the risk group's account master."""
    owners = (
        owned_accounts(masters)
        .groupBy("risk_type", "holder")
        .agg(F.min("entity_id").alias("entity_id"))
    )
    alerts = report.filter("flagged")
    for side in ("sender", "receiver"):
        alerts = lookup(
            alerts,
            owners.toDF("risk_type", side, f"{side}_entity_id"),
            ["risk_type", side],
        )
    return alerts.select(
        "risk_type",
        col("txn_time").alias("transaction_timestamp"),
        *PARTY_COLUMNS,
        "amount_paid",
        "payment_currency",
        "payment_format",
        *HEADER_COLUMNS,
        "sender_entity_id",
        "receiver_entity_id",
    )


def high_risk_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every High Alert row with its typology and the owners of both accounts."""
    alerts = join_labels(
        load_flagged_payments(spark, data_dir), load_labels(spark, data_dir)
    )
    return join_alerts_with_owners(alerts, load_masters(spark, data_dir))


def account_statements(report: DataFrame, is_stored: bool = False) -> DataFrame:
    """Return both legs of each report row, with the account's step number and running balance per currency.

    The legs are read more than once, so they are materialised first unless ``is_stored`` says the report already is.
    """
    legs = build_legs(report).select(
        "holder",
        "txn_time",
        when(col("outgoing"), "out").otherwise("in").alias("direction"),
        by_direction("to_bank", "from_bank").alias("other_bank"),
        by_direction("account_4", "account").alias("other_account"),
        balance_change().alias("amount"),
        "currency",
        "pattern_name",
    )
    amount_parts = exact_parts("amount")
    legs = legs if is_stored else stored(legs)
    return add_running_totals(
        legs, ["holder"], "txn_time", amount_parts, sums_by=["currency"]
    ).select(
        *split_account_key("holder"),
        *legs.columns[1:],
        "step",
        as_double(exact_from_parts(*amount_parts)).alias("running_balance"),
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's history: both legs of each report row, with a running balance per currency.

    Legs in the same minute share a step and balance. Both are null for legs without a timestamp.
    """
    return account_statements(load_report_rows(spark, data_dir))


def build_attack_timelines(labelled_payments: DataFrame) -> DataFrame:
    """Return one row per matched payment and log entry, with its position in the attack's timeline."""
    output_cols = (
        *ATTACK_KEY,
        *HEADER_COLUMNS,
        "txn_time",
        *PARTY_COLUMNS,
        "amount_paid",
        "payment_currency",
    )
    rows = stored(labelled_payments.select(*output_cols))
    attack_stats = rows.groupBy(*ATTACK_KEY).agg(
        count("*").alias("attack_rows"), F.min("txn_time").alias("start")
    )
    return lookup(
        add_running_totals(rows, ATTACK_KEY, "txn_time"), attack_stats, ATTACK_KEY
    ).select(
        *output_cols,
        "attack_rows",
        "step",
        (to_epoch_minute("txn_time") - to_epoch_minute("start")).alias(
            "minutes_since_start"
        ),
    )


def attack_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled payment with its typology and its position in the attack's timeline."""
    labels = load_labels(spark, data_dir)
    return build_attack_timelines(
        build_payments(prefilter_by_id(read_ledger(spark, data_dir), labels)).join(
            labels, MATCH_KEY
        )
    )
