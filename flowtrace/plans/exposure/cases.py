"""Payment statements for each investigation case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, every, explode, when, xxhash64

from flowtrace.functions.keys import raw_account_key
from flowtrace.model.accounts import load_leads
from flowtrace.model.payments import build_legs, build_payments
from flowtrace.operators.joins import prefilter_by_key_hash, tiled_join
from flowtrace.operators.materialise import stored
from flowtrace.schemas import PARTY_COLUMNS, RAW_KEY
from flowtrace.sources.inputs import read_ledger

_STATEMENT_COLUMNS = (
    "risk_type",
    "txn_time",
    *PARTY_COLUMNS,
    "amount_paid",
    "payment_currency",
    "is_laundering",
)


def build_case_statements(ledger: DataFrame, leads: DataFrame) -> DataFrame:
    """Build each case's statement, prefiltering by key hash so only lead accounts' payments are loaded and deduplicated.

    A high-volume account that is a lead in many cases fans out its payments once per case, so that join is tiled.
    """
    leads = stored(leads)
    hashed_ledger = ledger.withColumn("copy_set", xxhash64(*RAW_KEY))
    account_keys = array(
        raw_account_key("from_bank", "account"), raw_account_key("to_bank", "account_4")
    )
    candidate_hashes = prefilter_by_key_hash(
        hashed_ledger.select("copy_set", explode(account_keys).alias("holder")),
        leads,
        ["holder"],
    )
    legs = build_legs(
        build_payments(
            prefilter_by_key_hash(hashed_ledger, candidate_hashes, ["copy_set"])
        )
    ).select("holder", "outgoing", "raw", *_STATEMENT_COLUMNS)
    direction = (
        when(every("outgoing"), "out")
        .when(bool_or("outgoing"), "internal")
        .otherwise("in")
    )
    return (
        tiled_join(stored(legs), leads, ["holder"])
        .filter("follow_from IS NULL OR txn_time >= follow_from")
        .groupBy("case_id", "raw", *_STATEMENT_COLUMNS)
        .agg(direction.alias("direction"))
        .select("case_id", "direction", *_STATEMENT_COLUMNS)
    )


def case_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments sent or received by each case's lead accounts, starting at ``follow_from`` if it is set.

    ``direction`` is 'out' or 'in', or 'internal' if the case covers both the sender and the receiver.
    """
    return build_case_statements(
        read_ledger(spark, data_dir), load_leads(spark, data_dir)
    )
