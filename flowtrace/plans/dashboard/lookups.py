"""Point lookups of an account or a transaction in the published report.

Lookup predicates are pushed down to the Parquet scan, where Bloom filters let it skip most row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
)

from flowtrace.functions.keys import split_account_key, bank, payment_identity
from flowtrace.functions.text import trimmed
from flowtrace.model.pattern_log import HEADER_COLUMNS, load_entries
from flowtrace.model.payments import build_legs, load_rows
from flowtrace.operators.materialise import stored
from flowtrace.plans.dashboard.ledgers import account_statements, build_attack_timelines
from flowtrace.plans.warehouse.published import Warehouse
from flowtrace.plans.warehouse.report import (
    publish_report,
    read_account,
    read_accounts,
    read_report,
    with_attack_numbers,
)
from flowtrace.schemas import PAYMENT_COLUMNS


def account(warehouse: Warehouse, bank_id: str, account_number: str) -> DataFrame:
    """Return one account's history, with a running balance per currency. Leading zeros and padding are ignored."""
    matches_account = (col("bank_id") == bank(lit(bank_id))) & (
        col("account_number") == trimmed(lit(account_number))
    )
    return account_statements(read_account(warehouse, bank_id, account_number)).filter(
        matches_account
    )


def transaction_attacks(warehouse: Warehouse, transaction_id: int) -> DataFrame:
    """Return the full payment timeline of every attack that contains the given transaction."""
    return build_attack_timelines(
        with_attack_numbers(
            warehouse,
            _read_attack_rows(
                warehouse, _read_transaction_rows(warehouse, transaction_id)
            ),
        )
    )


def transaction(warehouse: Warehouse, transaction_id: int) -> DataFrame:
    """Look up one transaction, with its attacks and the full history of its sender and receiver.

    ``section`` is 'transaction', 'attack', 'sender' or 'receiver'; a report row may appear in several sections.
    An unknown ID returns no rows.
    """
    transaction_rows = _read_transaction_rows(warehouse, transaction_id)
    sections = {
        "transaction": transaction_rows,
        "attack": _read_attack_rows(warehouse, transaction_rows),
    }
    for side in ("sender", "receiver"):
        # Safe to collect: rows sharing an ID differ only in how one short string splits into bank IDs and account numbers.
        accounts = (
            transaction_rows.filter(isnotnull(side))
            .select(*split_account_key(side))
            .distinct()
            .collect()
        )
        sections[side] = read_accounts(warehouse, accounts)
    section_rows = reduce(
        DataFrame.unionByName,
        (df.withColumn("section", lit(name)) for name, df in sections.items()),
    )
    timestamp_col = col("txn_time").alias("transaction_timestamp")
    return with_attack_numbers(warehouse, section_rows).select(
        "section",
        "risk_type",
        timestamp_col,
        *PAYMENT_COLUMNS,
        *HEADER_COLUMNS,
        "attack_n",
        "status",
    )


def _read_transaction_rows(
    warehouse: Warehouse, transaction_id: int | None
) -> DataFrame:
    return stored(
        read_report(warehouse).filter(col("transaction_id") == lit(transaction_id))
    )


def _read_attack_rows(warehouse: Warehouse, transaction_rows: DataFrame) -> DataFrame:
    min_id, max_id = transaction_rows.agg(
        F.min("attack_id"), F.max("attack_id")
    ).first()
    candidates = read_report(warehouse).filter(
        col("attack_id").between(lit(min_id), lit(max_id))
    )
    return candidates.join(
        transaction_rows.select("attack_id"), "attack_id", "left_semi"
    )


def find_transaction_with_most_attacks(
    warehouse: Warehouse, entries: DataFrame
) -> int | None:
    """Return the transaction ID found in the most attacks, breaking ties by the lowest payment identity in ``entries``."""
    labelled_rows = read_report(warehouse).filter("attack_id IS NOT NULL")
    attack_counts = labelled_rows.groupBy("transaction_id").agg(
        count_distinct("attack_id").alias("attacks")
    )
    candidates = attack_counts.join(
        entries.select("transaction_id", payment_identity().alias("identity")),
        "transaction_id",
    )
    return candidates.agg(
        min_by("transaction_id", struct(-col("attacks"), "identity"))
    ).first()[0]


def investigate_transaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transaction_id: int | None = None,
) -> DataFrame:
    """Publish the report and look up one transaction, with its attacks and the history of its sender and receiver.

    Defaults to the transaction found in the most attacks, breaking ties by the lowest payment identity.
    """
    warehouse = Warehouse(spark, out_dir)
    publish_report(warehouse, data_dir)
    if transaction_id is None:
        transaction_id = find_transaction_with_most_attacks(
            warehouse, load_entries(spark, data_dir)
        )
    if transaction_id is None:
        transaction_id = (
            load_rows(spark, data_dir)
            .agg(min_by("transaction_id", payment_identity()))
            .first()[0]
        )
    return transaction(warehouse, transaction_id)


def investigate_account(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bank_id: str | None = None,
    account_number: str | None = None,
) -> DataFrame:
    """Publish the report and return one account's history, with a running balance per currency.

    Defaults to the account with the most High Alert legs, breaking ties by the lowest account key.
    """
    if (bank_id is None) != (account_number is None):
        raise ValueError("give both the bank id and the account number, or neither")
    warehouse = Warehouse(spark, out_dir)
    publish_report(warehouse, data_dir)
    if bank_id is None:
        alert_counts = (
            build_legs(read_report(warehouse).filter("is_laundering = 1"))
            .groupBy("holder")
            .count()
        )
        top_account = (
            alert_counts.orderBy(desc("count"), "holder")
            .select(*split_account_key("holder"))
            .first()
        )
        bank_id, account_number = top_account or ("", "")
    return account(warehouse, bank_id, account_number)
