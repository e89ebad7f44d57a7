"""Build payments from raw ledger rows, along with the derived views that jobs use as input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowtrace.functions.keys import account_key, bank, identity_hashes
from flowtrace.functions.text import parse_time, trimmed
from flowtrace.functions.times import to_epoch_minute
from flowtrace.operators.joins import prefilter_by_key_hash
from flowtrace.operators.materialise import add_pushdown_barrier
from flowtrace.schemas import DEDUP_ORDER, PARTY_COLUMNS, RAW_KEY
from flowtrace.sources.inputs import read_ledger


def deduplicate(df: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
    """Keep the first raw row of each duplicate group, ordered by ``prefer`` and then ``DEDUP_ORDER``.

    Spark also applies the row number limit before the shuffle, so even a heavily duplicated row is
    reduced to one per task. The leading hash lets the sorts compare a single number.
    """
    dedup_window = Window.partitionBy("_copy_set", *RAW_KEY).orderBy(
        *prefer, *map(asc_nulls_last, DEDUP_ORDER)
    )
    ranked = _with_dedup_hash(df).withColumn("_copy", row_number().over(dedup_window))
    return ranked.filter("_copy = 1").drop("_copy_set", "_copy")


def aggregate_duplicates(
    df: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return the raw row that ``deduplicate`` keeps for each duplicate group, with ``aggregates`` over the group."""
    aggregated = (
        _with_dedup_hash(df)
        .groupBy("_copy_set", *within, *RAW_KEY)
        .agg(_first_duplicate(), *aggregates)
    )
    return aggregated.select("*", *(f"_first.{name}" for name in DEDUP_ORDER)).drop(
        "_copy_set", "_first"
    )


def _with_dedup_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_copy_set", xxhash64(*RAW_KEY))


def normalise(df: DataFrame, strict: bool = False) -> DataFrame:
    """Normalise bank ids, trim account numbers and parse ``txn_time`` for rows with the ledger schema.

    Also adds the columns from ``identity_hashes`` and ``with_parties``, and ``raw``, a struct of the six
    raw values that identify a payment. With ``strict``, an invalid bank id fails the job.
    """
    normalised = add_pushdown_barrier(
        df.withColumns(_normalised_columns(strict)), *PARTY_COLUMNS
    )
    return with_parties(normalised).withColumns(identity_hashes())


def with_parties(df: DataFrame) -> DataFrame:
    """Add ``sender`` and ``receiver`` (account keys, null if the account is missing) and ``flagged``."""
    return df.withColumns(_party_columns())


def build_payments(ledger: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate and normalise the ledger, returning one row per payment."""
    return normalise(deduplicate(ledger), strict)


def build_flagged_payments(ledger: DataFrame) -> DataFrame:
    """Return the flagged payments. Only the few duplicate groups with a flagged row need deduplicating."""
    return build_payments(
        prefilter_by_key_hash(ledger, ledger.filter("is_laundering = 1"), RAW_KEY)
    ).filter("flagged")


def prefilter_by_id(ledger: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Prefilter raw rows by ``transaction_id`` hash. Duplicates share an id, so are kept or dropped together."""
    return prefilter_by_key_hash(
        normalise(ledger), target_ids, ["transaction_id"]
    ).select("raw.*", *DEDUP_ORDER)


def filter_between_accounts(payments: DataFrame) -> DataFrame:
    """Keep rows whose sender and receiver are different accounts."""
    return payments.filter("sender != receiver")


def filter_valid_time(payments: DataFrame) -> DataFrame:
    """Keep rows whose timestamp was parsed successfully."""
    return add_pushdown_barrier(payments, "txn_time").filter("txn_time IS NOT NULL")


def filter_transfers(payments: DataFrame) -> DataFrame:
    """Keep payments that are between two different accounts and have a valid timestamp."""
    return filter_valid_time(filter_between_accounts(payments))


def build_links(payments: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build graph edges (``src``, ``dst``) between different accounts, with their ``payments`` count."""
    pairs = filter_between_accounts(payments).selectExpr(
        *within, "sender AS src", "receiver AS dst"
    )
    return pairs.groupBy(*within, "src", "dst").agg(count("*").alias("payments"))


def build_timed_links(transfers: DataFrame, period: Column) -> DataFrame:
    """Collect the distinct transfer ``minutes``, in ascending order, per ``period`` and link (``src``, ``dst``).

    Array size is bounded by the number of minutes in the period, regardless of transfer volume.
    """
    transfer_minutes = transfers.select(
        period.alias("period"),
        "sender",
        "receiver",
        to_epoch_minute("txn_time").alias("minute"),
    )
    links = transfer_minutes.toDF("period", "src", "dst", "minute").groupBy(
        "period", "src", "dst"
    )
    return links.agg(sort_array(collect_set("minute")).alias("minutes"))


def explode_sides(payments: DataFrame) -> DataFrame:
    """Explode each payment into a sender row (``outgoing``) and a receiver row.

    ``holder`` is that side's account or null; ``amount`` and ``currency`` are what it paid or received.
    """
    sides = payments.withColumn("outgoing", explode(lit([True, False])))
    return sides.withColumns(
        {
            "holder": by_direction("sender", "receiver"),
            "amount": by_direction("amount_paid", "amount_received"),
            "currency": by_direction("payment_currency", "receiving_currency"),
        }
    )


def build_legs(payments: DataFrame) -> DataFrame:
    """Return one row per payment side that has an account key."""
    return explode_sides(payments).filter("holder IS NOT NULL")


def by_direction(outgoing_col: str, incoming_col: str) -> Column:
    """Select one of two columns based on the direction of an ``explode_sides`` row."""
    return when(col("outgoing"), col(outgoing_col)).otherwise(col(incoming_col))


def balance_change() -> Column:
    """Return the signed change to the holder's balance for an ``explode_sides`` row."""
    return when(col("outgoing"), 0 - col("amount")).otherwise(col("amount"))


def load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalised ledger rows without deduplicating, saving a shuffle for jobs unaffected by duplicates."""
    return normalise(read_ledger(spark, data_dir))


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_payments(read_ledger(spark, data_dir))


def load_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_flagged_payments(read_ledger(spark, data_dir))


def load_flagged_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_links(load_flagged_payments(spark, data_dir)).select("src", "dst")


def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_transfers(load_payments(spark, data_dir))


# The expressions below are cached because nearly every job uses them and each takes many JVM calls to build.


@cache
def _first_duplicate() -> Column:
    nulls_last = (
        field
        for name in DEDUP_ORDER
        for field in (isnull(name).alias(f"no_{name}"), name)
    )
    return F.min(struct(*nulls_last)).alias("_first")


@cache
def _normalised_columns(strict: bool) -> dict[str, Column]:
    return {
        "raw": struct(*RAW_KEY),
        "txn_time": parse_time("timestamp_text"),
        "from_bank": bank("from_bank", strict),
        "account": trimmed("account"),
        "to_bank": bank("to_bank", strict),
        "account_4": trimmed("account_4"),
    }


@cache
def _party_columns() -> dict[str, Column]:
    return {
        "sender": account_key("from_bank", "account"),
        "receiver": account_key("to_bank", "account_4"),
        "flagged": col("is_laundering").eqNullSafe(1),
    }
