"""Streaming payments, account totals and alerts, computed from all messages regardless of lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.money import total
from flowtrace.model.labels import MATCH_KEY
from flowtrace.model.pattern_log import load_entries
from flowtrace.model.payments import (
    balance_change,
    build_legs,
    normalise,
    aggregate_duplicates,
)
from flowtrace.operators.materialise import stored
from flowtrace.schemas import DEDUP_ORDER, PARTY_COLUMNS, PAYMENT_COLUMNS, RAW_KEY
from flowtrace.session import resolve_output_folder
from flowtrace.sources.tables import Batch, Table
from flowtrace.streaming.feed import (
    event_table,
    get_distinct_events,
    deduplicate_stream,
    read_feed,
    prepare_for_storage,
)
from flowtrace.streaming.runner import CATCH_UP, TriggerConfig, Sink, run

_ARRIVAL_COLUMNS = ("messages", "first_arrived_at")


def stream_payments(
    feed: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Upsert payments, deduplicating first within each micro-batch and then against existing rows."""
    table = Table(
        feed.sparkSession,
        f"{out_dir}/live_payments",
        key=("transaction_id", "raw"),
        partition_by="txn_day",
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        arrival_aggs = F.sum("messages").alias("messages"), F.min(
            "first_arrived_at"
        ).alias("first_arrived_at")
        return prepare_for_storage(
            aggregate_duplicates(df, *arrival_aggs), *_ARRIVAL_COLUMNS
        )

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        payments = deduplicate(
            messages.selectExpr("*", "1L AS messages", "arrived_at AS first_arrived_at")
        )
        table.merge(
            payments,
            lambda df: deduplicate(df.select("raw.*", *DEDUP_ORDER, *_ARRIVAL_COLUMNS)),
            batch,
        )

    run(pace, Sink(feed, table, process_batch))
    return table


def stream_stage_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream the feed into a normalised staging ledger with one row per payment, handling retries and late data.

    As in the batch ledger, a duplicate that sorts before the existing row replaces it.
    """
    table = stream_payments(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    )
    return table.read().select(
        "risk_type", "txn_time", *PAYMENT_COLUMNS, *_ARRIVAL_COLUMNS
    )


def keep_account_totals(
    feed: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Deduplicate and aggregate in the state store, so each batch reads no table and upserts only changed accounts.

    Retries can arrive arbitrarily late, so there is no watermark and deduplication state is never evicted.
    """
    totals = (
        build_legs(normalise(deduplicate_stream(feed, [*RAW_KEY, *DEDUP_ORDER])))
        .groupBy("holder")
        .agg(
            count("*").alias("total_transactions"),
            total(balance_change()).alias("current_balance"),
            total("amount", "flagged").alias("total_laundering_value"),
            F.max("txn_time").alias("last_time"),
        )
    )
    table = Table(feed.sparkSession, f"{out_dir}/live_account_totals", key=("holder",))
    run(pace, Sink(totals, table, table.upsert, "update"))
    return table


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update each account's balance, activity and laundered value from the live feed, deduplicating retries."""
    totals = keep_account_totals(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    )
    return totals.read().select(*split_account_key("holder"), "*").drop("holder")


def keep_high_alerts(
    feed: DataFrame, entries: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Append alerts for flagged events, deduplicating against the alert table. The logs are parsed once per run."""
    alerts = event_table(feed.sparkSession, f"{out_dir}/high_alerts")
    first_attack = F.min(struct("attack_n", "pattern_name")).alias("attack")
    attacks = stored(
        entries.groupBy(*MATCH_KEY).agg(first_attack).select(*MATCH_KEY, "attack.*")
    )

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        enriched_events = get_distinct_events(messages).join(attacks, MATCH_KEY, "left")
        alerts.append_missing(
            enriched_events.withColumn("is_orphan", isnull("attack_n")), batch
        )

    run(pace, Sink(feed.filter("is_laundering = 1"), alerts, process_batch))
    return alerts


def stream_high_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Emit one alert per flagged payment with its first logged attack, setting ``is_orphan`` if none matches."""
    feed = read_feed(spark, data_dir, pace)
    entries = load_entries(spark, data_dir)
    alerts = keep_high_alerts(
        feed, entries, resolve_output_folder(spark, out_dir), pace
    ).read()
    return alerts.select(
        "risk_type",
        "txn_time",
        *PARTY_COLUMNS,
        "amount_paid",
        "payment_currency",
        "attack_n",
        "pattern_name",
        "is_orphan",
    )
