"""Read, classify and deduplicate the live feed of ledger messages.

Messages that differ only in id and arrival time are duplicates of one *event*. A message is *on time* if it
arrived 0 to 24 hours after its transaction time. An event is on time if any of its messages is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod, to_date, when, xxhash64

from flowtrace.functions.keys import IDENTITY_HASHES
from flowtrace.functions.text import parse_time
from flowtrace.model.payments import normalise
from flowtrace.operators.materialise import add_pushdown_barrier
from flowtrace.schemas import DEDUP_ORDER, FEED, PAYMENT_COLUMNS, RAW_KEY
from flowtrace.sources.inputs import with_finite_amounts
from flowtrace.sources.tables import Batch, Table
from flowtrace.streaming.runner import TriggerConfig, read_stream

EVENT_KEY = ("raw", *DEDUP_ORDER)
MAX_DELAY_HOURS = 24
UNTIMED = "untimed"
EARLY = "early"
LATE = "late"
ON_TIME = "on_time"

_NUM_SALTS = 1024


def read_feed(spark: SparkSession, data_dir: str, pace: TriggerConfig) -> DataFrame:
    """Read the raw ``trans_feed`` messages as a stream."""
    return with_finite_amounts(
        read_stream(spark, f"{data_dir}/trans_feed.parquet", FEED, pace)
    )


def arrival_status() -> Column:
    """Classify a normalised message as 'untimed', 'early', 'late' or 'on_time'."""
    txn_time = col("txn_time")
    arrived_at = col("arrived_at")
    deadline = txn_time + expr(f"INTERVAL {MAX_DELAY_HOURS} HOURS")
    return (
        when(txn_time.isNull(), UNTIMED)
        .when(arrived_at < txn_time, EARLY)
        .when(arrived_at > deadline, LATE)
        .otherwise(ON_TIME)
    )


def with_arrival_status(feed: DataFrame) -> DataFrame:
    """Add the ``txn_time`` and ``punctuality`` (arrival status) columns to raw messages."""
    parsed = add_pushdown_barrier(
        feed.withColumn("txn_time", parse_time("timestamp_text")), "txn_time"
    )
    return parsed.withColumn("punctuality", arrival_status())


def filter_on_time_messages(feed: DataFrame) -> DataFrame:
    """Return the normalised on-time messages, with a ``txn_time`` watermark long enough to retain all of them.

    Other messages are filtered out first so that a future timestamp cannot advance the watermark. The
    extra hour allows for messages delayed by exactly 24 hours and for slightly overlapping files.
    """
    messages = add_pushdown_barrier(normalise(feed), "txn_time").filter(
        arrival_status() == ON_TIME
    )
    return messages.withWatermark("txn_time", f"{MAX_DELAY_HOURS + 1} hours")


def deduplicate_stream(messages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``. State is evicted only if the key includes a watermarked event-time column.

    Streaming deduplication has no partial aggregation before the shuffle, so a retry storm would land in
    a single task. A salted first pass mitigates this skew, leaving at most one row per key and salt.
    """
    salted = messages.withColumn("_salt", pmod(xxhash64("message_id"), _NUM_SALTS))
    return (
        salted.dropDuplicates([*key, "_salt"]).dropDuplicates(list(key)).drop("_salt")
    )


def drop_retries(messages: DataFrame) -> DataFrame:
    """Deduplicate the output of ``filter_on_time_messages`` to one row per event."""
    return deduplicate_stream(messages, ["txn_time", *EVENT_KEY])


def prepare_for_storage(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalise raw rows and add ``txn_day``. Duplicates share that day, so lookups can prune other partitions."""
    txn_day = to_date("txn_time").alias("txn_day")
    return normalise(df).select(
        *IDENTITY_HASHES,
        "raw",
        "risk_type",
        "txn_time",
        *PAYMENT_COLUMNS,
        *extra_columns,
        txn_day,
    )


def get_distinct_events(messages: DataFrame) -> DataFrame:
    """Return the distinct events in a batch of raw messages, in the ``event_table`` schema."""
    return prepare_for_storage(messages.select(*RAW_KEY, *DEDUP_ORDER).distinct())


def event_table(spark: SparkSession, folder: str) -> Table:
    """Return a table with at most one row per event, partitioned by transaction date."""
    return Table(
        spark, folder, key=("transaction_id", *EVENT_KEY), partition_by="txn_day"
    )


def insert_new_events(
    seen_events: Table, messages: DataFrame, batch: Batch
) -> DataFrame:
    """Insert the batch's events that are not yet in the table, and return them.

    This is idempotent: a batch replayed after a restart returns the same events as its first run.
    """
    if not seen_events.has_applied(batch):
        seen_events.append_missing(get_distinct_events(messages), batch)
    return seen_events.read_last_append()
