"""Audits of the pattern logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from flowtrace.functions.keys import IDENTITY_HASHES
from flowtrace.model.pattern_log import (
    ATTACK_KEY,
    HEADER_COLUMNS,
    load_entries,
    scan_lines,
)
from flowtrace.model.payments import normalise
from flowtrace.operators.joins import lookup, prefilter_by_key_hash
from flowtrace.operators.materialise import checkpointed, stored
from flowtrace.schemas import GROUPS
from flowtrace.sources.inputs import read_ledger, read_log_lines


def audit_blocks(lines: DataFrame) -> DataFrame:
    """Summarise the log lines from each block header up to the next."""
    in_block = col("in_block")
    well_formed = col("well_formed")
    blocks = checkpointed(
        scan_lines(lines)
        .filter("attack_n > 0")
        .groupBy(*ATTACK_KEY, *HEADER_COLUMNS)
        .agg(
            F.min("line_no").alias("begin_line_no"),
            count_if(in_block & well_formed).alias("entry_count"),
            count_if(in_block & ~well_formed).alias("malformed_count"),
            count_if(~in_block & ~col("is_begin")).alias("lines_from_end"),
        )
    )
    # One row per log, so it is safe to broadcast.
    last_blocks = broadcast(
        blocks.groupBy("risk_type").agg(F.max("attack_n").alias("last_n"))
    )
    closed_by = (
        when(col("lines_from_end") > 0, "end")
        .when(col("attack_n") < col("last_n"), "begin")
        .otherwise("eof")
    )
    return blocks.join(last_blocks, "risk_type").select(
        *ATTACK_KEY,
        "begin_line_no",
        *HEADER_COLUMNS,
        "entry_count",
        "malformed_count",
        closed_by.alias("closed_by"),
        greatest(col("lines_from_end") - 1, lit(0)).alias("stray_count"),
    )


def pattern_log_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log structure: each block's header, entry counts, terminator and unexpected trailing lines."""
    return audit_blocks(read_log_lines(spark, data_dir))


def find_unmatched_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify unmatched entries by which groups contain their id before and after deduplication.

    Sets of groups are bitmasks in deduplication order, so the lowest set bit is the group that retains the payment.
    """
    entries = stored(
        entries.select(
            *IDENTITY_HASHES, "risk_type", "line_no", "attack_n", "pattern_name"
        )
    )
    group_bit = coalesce(
        *(
            when(col("risk_type") == group, 1 << index)
            for index, group in enumerate(GROUPS)
        )
    )
    seen_in = col("seen_in")
    group_masks = (
        prefilter_by_key_hash(normalise(ledger), entries, ["transaction_id"])
        .groupBy(*IDENTITY_HASHES, "raw")
        .agg(bit_or(group_bit).alias("seen_in"))
        .groupBy(*IDENTITY_HASHES)
        .agg(
            bit_or(seen_in.bitwiseAND(-seen_in)).alias("kept_by"),
            bit_or(seen_in).alias("seen_in"),
        )
    )
    reason = (
        when(seen_in.isNull(), "not_in_ledger")
        .when(seen_in.bitwiseAND(group_bit) == 0, "other_group_only")
        .when(col("kept_by").bitwiseAND(group_bit) == 0, "lost_to_copy")
    )
    return (
        lookup(entries, group_masks, IDENTITY_HASHES)
        .select(
            "risk_type", "line_no", "attack_n", "pattern_name", reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def unmatched_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log entries that match no report row, with the reason.

    'lost_to_copy': the row is in the entry's ledger, but a duplicate in the other group was retained.
    'other_group_only': it is only in the other ledger. 'not_in_ledger': it is in neither ledger.
    """
    return find_unmatched_entries(
        load_entries(spark, data_dir), read_ledger(spark, data_dir)
    )
