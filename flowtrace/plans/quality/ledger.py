"""Profiling, duplicate detection and staging reconciliation for the raw ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from flowtrace.functions.keys import bank, payment_identity
from flowtrace.functions.text import is_bad_integer, parse_time, trimmed
from flowtrace.model.labels import load_labels, with_entry_count
from flowtrace.model.payments import (
    normalise,
    build_payments,
    prefilter_by_id,
    aggregate_duplicates,
)
from flowtrace.operators.joins import lookup, prefilter_by_key_hash
from flowtrace.operators.materialise import checkpointed
from flowtrace.schemas import DEDUP_ORDER, PARTY_COLUMNS, GROUPS, LEDGER, RAW_KEY
from flowtrace.sources.inputs import read_ledger


def _build_groups_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(GROUPS))).alias("risk_type")
    )


def profile_columns(ledger: DataFrame) -> DataFrame:
    """Profile the raw columns by computing value counts in one scan, then validating each distinct value once."""
    string_df = ledger.select(
        "risk_type", *(col(name).cast("string") for name in LEDGER.names)
    )
    values = string_df.unpivot("risk_type", None, "column_name", "value").groupBy(
        "risk_type", "column_name", "value"
    )

    name, value = col("column_name"), col("value")
    is_bank = name.isin("from_bank", "to_bank")
    is_account = name.isin("account", "account_4")
    needs_normalising = when(is_bank, bank(value) != value).when(
        is_account, trimmed(value) != value
    )
    is_unparseable = when(is_bank, is_bad_integer(value)).when(
        name == "timestamp_text", parse_time(value).isNull()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    profile = (
        values.count()
        .groupBy("risk_type", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            count_rows_where(needs_normalising).alias("respelled_count"),
            count_rows_where(value.isNotNull() & is_unparseable).alias(
                "unreadable_count"
            ),
        )
    )
    all_columns = _build_groups_df(ledger.sparkSession).withColumn(
        "column_name", explode(lit(LEDGER.names))
    )
    return all_columns.join(profile, ["risk_type", "column_name"], "left").fillna(0)


def raw_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct, non-normalised and unparseable values in every raw ledger column."""
    return profile_columns(read_ledger(spark, data_dir))


def find_duplicates(ledger: DataFrame) -> DataFrame:
    """Find duplicates by shuffling only key hashes, then group them by variant to avoid a distinct count."""
    hashed = ledger.withColumn("copy_set", xxhash64(*RAW_KEY))
    candidates = prefilter_by_key_hash(
        hashed, hashed.groupBy("copy_set").count().filter("count > 1"), ["copy_set"]
    )
    variants = candidates.groupBy("copy_set", *RAW_KEY, *DEDUP_ORDER[1:]).agg(
        F.min("risk_type").alias("risk_type"),
        count_if(col("risk_type") == "HI").alias("hi_rows"),
        count_if(col("risk_type") == "LI").alias("li_rows"),
    )
    is_flagged = col("is_laundering").eqNullSafe(1)
    payments = aggregate_duplicates(
        variants,
        F.sum("hi_rows").alias("hi_rows"),
        F.sum("li_rows").alias("li_rows"),
        count("*").alias("variants"),
        bool_or(is_flagged).alias("any_flagged"),
    )
    return payments.filter("hi_rows + li_rows > 1").select(
        *RAW_KEY,
        "hi_rows",
        "li_rows",
        "variants",
        col("risk_type").alias("kept_group"),
        (col("any_flagged") & ~is_flagged).alias("flag_lost"),
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw rows that staging deduplicates, and where the duplicates differ in group, values or label.

    ``flag_lost`` marks payments where a dropped duplicate was flagged but the retained row is not.
    """
    return find_duplicates(read_ledger(spark, data_dir))


def find_id_collisions(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to duplicate ids by shuffling only the ids, then compare those payments' identity strings."""
    duplicate_ids = (
        normalise(ledger).groupBy("transaction_id").count().filter("count > 1")
    )
    candidates = checkpointed(
        build_payments(prefilter_by_id(ledger, duplicate_ids)).select(
            "raw",
            "risk_type",
            payment_identity().alias("identity"),
            struct("timestamp_text", *PARTY_COLUMNS, "amount_paid").alias("reading"),
        )
    )
    identity_stats = candidates.groupBy("identity").agg(
        count("*").alias("sharing"),
        when(F.min("reading") == F.max("reading"), "respelled")
        .otherwise("collision")
        .alias("kind"),
    )
    return lookup(
        candidates, identity_stats.filter("sharing > 1"), ["identity"], "inner"
    ).select("raw.*", "risk_type", "sharing", "kind")


def shared_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that share a transaction id and classify the cause.

    ``kind`` is 'respelled' for the same payment formatted differently, such as bank 007 and bank 7,
    and 'collision' for different payments whose values concatenate to the same string.
    """
    return find_id_collisions(read_ledger(spark, data_dir))


def reconcile(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts per group, including empty groups."""
    is_matched = col("entry_count") > 0
    raw = ledger.groupBy("risk_type").agg(count("*").alias("raw_rows"))
    staged = (
        with_entry_count(build_payments(ledger), labels)
        .groupBy("risk_type")
        .agg(
            count("*").alias("payments"),
            count_if(is_matched).alias("matched_payments"),
            (F.sum("entry_count") - count_if(is_matched)).alias("extra_label_rows"),
            F.sum(greatest("entry_count", lit(1))).alias("report_rows"),
            count_if("flagged").alias("flagged_payments"),
            count_if("is_orphan").alias("orphans"),
            count_if(is_matched & ~col("flagged")).alias("logged_not_flagged"),
        )
    )
    counts = (
        _build_groups_df(ledger.sparkSession)
        .join(raw, "risk_type", "left")
        .join(staged, "risk_type", "left")
    )
    dropped_count = (col("raw_rows") - col("payments")).alias("dropped_copies")
    return counts.fillna(0).select(
        "risk_type", "raw_rows", dropped_count, *staged.columns[1:]
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw ledger and the report for each group.

    ``raw_rows - dropped_copies = payments`` and ``payments + extra_label_rows = report_rows``,
    where the extra rows come from payments that match multiple log entries.
    """
    return reconcile(read_ledger(spark, data_dir), load_labels(spark, data_dir))
