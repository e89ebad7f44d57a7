"""Streaming metrics for payment flows and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    to_date,
    unix_micros,
    window,
)

from flowtrace.functions.money import total
from flowtrace.session import resolve_output_folder
from flowtrace.sources.tables import Table
from flowtrace.streaming.feed import (
    EARLY,
    LATE,
    ON_TIME,
    UNTIMED,
    drop_retries,
    filter_on_time_messages,
    read_feed,
    with_arrival_status,
)
from flowtrace.streaming.runner import CATCH_UP, TriggerConfig, Sink, run


def keep_hourly_bank_flow(
    feed: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Upsert hourly aggregates in update mode, so open windows are visible without waiting for the watermark."""
    hourly_flows = (
        drop_retries(filter_on_time_messages(feed))
        .groupBy(window("txn_time", "1 hour"), "from_bank", "payment_currency")
        .agg(
            count("*").alias("event_count"),
            count_if("flagged").alias("flagged_count"),
            total("amount_paid").alias("total_paid"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    rejected = with_arrival_status(feed).filter(col("punctuality") != ON_TIME)

    flow_table = Table(
        feed.sparkSession,
        f"{out_dir}/hourly_bank_flow",
        key=("hour_start", "from_bank", "payment_currency"),
    )
    quarantine = Table(feed.sparkSession, f"{out_dir}/off_time_messages")
    run(
        pace,
        Sink(hourly_flows, flow_table, flow_table.upsert, "update"),
        Sink(rejected, quarantine, quarantine.append),
    )
    return flow_table


def stream_hourly_bank_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Aggregate hourly outflow per bank and currency by event time, accepting messages delayed by up to 24 hours.

    Other messages are quarantined in the ``off_time_messages`` table with their arrival status.
    """
    return keep_hourly_bank_flow(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    ).read()


def keep_feed_lateness(
    feed: DataFrame, out_dir: str, pace: TriggerConfig = CATCH_UP
) -> Table:
    """Upsert lateness metrics over all messages. State is one row per day and group, so no watermark is needed."""
    delay_seconds = floor(
        (unix_micros("arrived_at") - unix_micros("txn_time")).cast("decimal(20)")
        / 1_000_000
    )
    daily_metrics = (
        with_arrival_status(feed)
        .groupBy(to_date("arrived_at").alias("arrival_date"), "risk_type")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(col("punctuality") == status).alias(status)
                for status in (UNTIMED, EARLY, LATE, ON_TIME)
            ),
            F.max(delay_seconds).cast("bigint").alias("max_delay_seconds"),
        )
    )
    table = Table(
        feed.sparkSession, f"{out_dir}/feed_lateness", key=("arrival_date", "risk_type")
    )
    run(pace, Sink(daily_metrics, table, table.upsert, "update"))
    return table


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Monitor feed health by counting on-time, late, early and untimed messages per arrival date and group."""
    return keep_feed_lateness(
        read_feed(spark, data_dir, pace), resolve_output_folder(spark, out_dir), pace
    ).read()
