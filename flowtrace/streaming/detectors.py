"""Streaming detection of laundering patterns in on-time events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    ln,
    sequence,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from flowtrace.functions.keys import split_account_key
from flowtrace.functions.money import is_pass_through
from flowtrace.functions.times import from_epoch_minute, period_index, to_epoch_minute
from flowtrace.model.payments import filter_between_accounts, build_legs, with_parties
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import (
    checkpointed,
    materialise_with_metrics,
    stored,
)
from flowtrace.operators.timelines import extremes_in_span
from flowtrace.schemas import PARTY_COLUMNS
from flowtrace.session import resolve_output_folder
from flowtrace.sources.tables import Batch, Table
from flowtrace.streaming.feed import (
    ON_TIME,
    drop_retries,
    event_table,
    deduplicate_stream,
    filter_on_time_messages,
    read_feed,
    insert_new_events,
    with_arrival_status,
)
from flowtrace.streaming.runner import CATCH_UP, TriggerConfig, Sink, run


def keep_fan_out_alerts(
    feed: DataFrame,
    out_dir: str,
    pace: TriggerConfig = CATCH_UP,
    min_receivers: int = 4,
) -> Table:
    """Upsert fan-out alerts. Receivers are deduplicated per window, so no state row holds all of a hub's receivers."""
    messages = filter_between_accounts(filter_on_time_messages(feed))
    window = F.window("txn_time", "24 hours", "6 hours")
    events = drop_retries(messages).select(
        window, "sender", lit(False).alias("new_receiver")
    )
    windowed_messages = messages.select(window, "sender", "receiver", "message_id")
    distinct_receivers = deduplicate_stream(
        windowed_messages, ["window", "sender", "receiver"]
    ).select("window", "sender", lit(True).alias("new_receiver"))
    alerts = (
        events.unionByName(distinct_receivers)
        .groupBy("window", "sender")
        .agg(
            count_if("new_receiver").alias("receivers"),
            count_if(~col("new_receiver")).alias("event_count"),
        )
        .filter(col("receivers") >= min_receivers)
        .select(
            col("window.start").alias("window_start"),
            *split_account_key("sender"),
            "receivers",
            "event_count",
        )
    )
    table = Table(
        feed.sparkSession,
        f"{out_dir}/fan_out_alerts",
        key=("window_start", "bank_id", "account_number"),
    )
    run(pace, Sink(alerts, table, table.upsert, "update"))
    return table


def stream_fan_out_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Alert when an account pays four or more distinct accounts in a 24-hour window that slides every six hours."""
    return keep_fan_out_alerts(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    ).read()


def find_pass_through_transfers(
    payments: DataFrame, receipts: DataFrame, hours: int, min_percent: int
) -> DataFrame:
    """Return the distinct ``payments`` that forward ``min_percent`` to 100% of one of the sender's recent receipts.

    Amounts are bucketed on a log scale, with buckets slightly narrower than the range of receipts that can fund
    a payment. That range therefore includes a boundary of every bucket it overlaps, so only each bucket's minimum
    and maximum recent receipt need checking. This avoids a many-to-many join of a hub's payments and receipts.
    """
    bucket_width = 0.99 * math.log(100 / min_percent)
    txn_minute = to_epoch_minute("txn_time").alias("time")
    paid = col("amount_paid")

    def to_bucket(amount: Column) -> Column:
        return floor(ln(amount) / bucket_width)

    bucketed_receipts = receipts.filter("amount_received > 0").select(
        col("receiver").alias("sender"),
        col("receiving_currency").alias("payment_currency"),
        to_bucket(col("amount_received")).alias("band"),
        txn_minute,
        col("amount_received").alias("fact"),
    )
    buckets = explode(
        sequence(to_bucket(paid), to_bucket(paid * (100.001 / min_percent)))
    ).alias("band")
    bucketed_payments = payments.filter(
        "amount_paid > 0 AND payment_currency IS NOT NULL"
    ).select("*", txn_minute, buckets)
    return (
        extremes_in_span(
            bucketed_payments,
            bucketed_receipts,
            ["sender", "payment_currency", "band"],
            hours * 60,
        )
        .filter(
            is_pass_through(paid, "least_fact", min_percent)
            | is_pass_through(paid, "greatest_fact", min_percent)
        )
        .select(*payments.columns)
        .distinct()
    )


def stream_pass_through_alerts(
    feed: DataFrame,
    out_dir: str,
    pace: TriggerConfig = CATCH_UP,
    hours: int = 24,
    min_percent: int = 90,
) -> Table:
    """Store each micro-batch, then check its payments and the existing payments that its receipts could fund.

    This detects a pass-through whether the payment arrives before or after the receipt that funds it. A
    stream-stream join would do the same, but would compare every payment of a hub with each of its receipts.
    """
    seen_events = event_table(feed.sparkSession, f"{out_dir}/on_time_events")
    alerts = event_table(feed.sparkSession, f"{out_dir}/pass_through_alerts")
    txn_minute = to_epoch_minute("txn_time")
    outgoing = col("outgoing")
    join_keys = ["holder", "currency", "outgoing"]

    def to_legs(events: DataFrame) -> DataFrame:
        return build_legs(filter_between_accounts(with_parties(events)))

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        new_events = insert_new_events(seen_events, messages, batch)
        # Look back from new payments for receipts, and forward from new receipts for payments.
        range_start = txn_minute - when(outgoing, hours * 60).otherwise(0)
        lookups = to_legs(new_events).select(
            "holder",
            "currency",
            (~outgoing).alias("outgoing"),
            range_start.alias("since"),
        )
        ranges = lookups.groupBy(*join_keys).agg(
            F.min("since").alias("since"), (F.max("since") + hours * 60).alias("until")
        )
        ranges, start, end = materialise_with_metrics(
            ranges, F.min("since"), F.max("until"), keep=stored
        )
        day_filter = col("txn_day").between(
            *(to_date(from_epoch_minute(lit(t).cast("bigint"))) for t in (start, end))
        )
        history = (
            to_legs(seen_events.read(day_filter))
            .join(ranges, join_keys)
            .filter(txn_minute.between(col("since"), col("until")))
        )
        candidates = checkpointed(
            history.drop("since", "until").unionByName(to_legs(new_events))
        )
        matches = find_pass_through_transfers(
            candidates.filter(outgoing),
            candidates.filter(~outgoing),
            hours,
            min_percent,
        )
        alerts.append_missing(matches.select(*new_events.columns), batch)

    run(
        pace,
        Sink(
            with_arrival_status(feed).filter(col("punctuality") == ON_TIME),
            alerts,
            process_batch,
        ),
    )
    return alerts


def stream_pass_through(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Alert when a payment forwards 90% to 100% of any receipt from the previous 24 hours, in the same currency."""
    alerts = stream_pass_through_alerts(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    ).read()
    return alerts.select(
        "risk_type", "txn_time", *PARTY_COLUMNS, "amount_paid", "payment_currency"
    )


def stream_bursts(
    feed: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP, gap_minutes: int = 60
) -> Table:
    """Sessionise events into bursts by merging each micro-batch with adjacent existing bursts.

    Spark's session windows emit a session only after it closes, so burst state is stored in the table.
    The table is partitioned by end date, so a batch scans only the bursts that it could extend.
    Events in the same ``gap_minutes`` time bucket always belong to one burst. They are pre-aggregated,
    which leaves only a few rows per day to sort, even for a hub account.
    """
    table = Table(
        feed.sparkSession,
        f"{out_dir}/activity_bursts",
        ("sender", "first_time", "last_day"),
        "last_day",
    )
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")

    def process_batch(events: DataFrame, batch: Batch) -> None:
        event_intervals = events.selectExpr(
            "sender",
            "txn_time AS first_time",
            "txn_time AS last_time",
            "1L AS event_count",
            "bigint(flagged) AS flagged_count",
        )
        buckets = event_intervals.groupBy(
            "sender", period_index("first_time", gap_minutes).alias("period")
        ).agg(*_burst_aggregates())
        intervals, min_epoch_seconds = materialise_with_metrics(
            buckets.drop("period"), unix_seconds(F.min("first_time"))
        )
        if not table.exists:
            table.upsert(_merge_intervals(intervals, gap), batch)
            return
        cutoff = timestamp_seconds(lit(min_epoch_seconds)) - gap
        recent_bursts = table.read(col("last_day") >= to_date(cutoff)).filter(
            col("last_time") >= cutoff
        )
        candidates = checkpointed(
            lookup(recent_bursts, intervals.select("sender"), ["sender"], "left_semi")
        )
        merged_bursts = checkpointed(
            _merge_intervals(intervals.unionByName(candidates.drop("last_day")), gap)
        )
        table.upsert(
            merged_bursts,
            batch,
            delete=candidates.select(*table.key).join(
                merged_bursts, table.key, "left_anti"
            ),
        )

    run(
        pace,
        Sink(
            drop_retries(filter_on_time_messages(feed).filter("sender IS NOT NULL")),
            table,
            process_batch,
        ),
    )
    return table


def _burst_aggregates() -> list[Column]:
    agg_funcs = {
        "first_time": F.min,
        "last_time": F.max,
        "event_count": F.sum,
        "flagged_count": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _merge_intervals(intervals: DataFrame, gap: Column) -> DataFrame:
    """Merge each sender's activity intervals that overlap or are at most ``gap`` apart."""
    sender_window = Window.partitionBy("sender").orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_pause", col("first_time") > previous_max_end + gap)
        .withColumn("burst", count_if("after_pause").over(sender_window))
        .groupBy("sender", "burst")
        .agg(*_burst_aggregates())
        .drop("burst")
        .withColumn("last_day", to_date("last_time"))
    )


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Sessionise each account's outgoing payments into bursts separated by more than an hour of inactivity."""
    bursts = stream_bursts(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    ).read()
    return bursts.select(*split_account_key("sender"), "*").drop("sender", "last_day")
