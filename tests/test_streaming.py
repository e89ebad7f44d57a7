"""Tests that streaming jobs match their reference SQL regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowtrace import jobs
from flowtrace.sources.tables import Table
from flowtrace.streaming.runner import TriggerConfig
from tests.support.compare import assert_matches_sql, bag
from tests.support.failures import stop_before_commit
from tests.support.tables import make_payment, write_inputs

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
BASE_TIME = datetime(2025, 3, 10)


def split_inputs_into_files(data_dir: str, output_dir: Path, parts: int) -> str:
    """Split the feed and pattern logs into `parts` files each, with modification times following row order."""
    for table, sort_column in (
        ("trans_feed", "arrived_at"),
        ("hi_pattern_log", "line_no"),
        ("li_pattern_log", "line_no"),
    ):
        rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(sort_column)
        (output_dir / f"{table}.parquet").mkdir(parents=True)
        for part in range(parts):
            path = output_dir / f"{table}.parquet" / f"{part}.parquet"
            pq.write_table(
                rows[len(rows) * part // parts : len(rows) * (part + 1) // parts], path
            )
            os.utime(path, (time.time() - parts + part,) * 2)
    return str(output_dir)


def write_one_file_per_message(base_dir: Path, *messages: dict) -> str:
    feed = [
        message | {"message_id": message_id}
        for message_id, message in enumerate(messages)
    ]
    return split_inputs_into_files(
        write_inputs(base_dir / "whole", trans_feed=feed), base_dir / "cut", len(feed)
    )


def make_message(event_minute: int, arrival_minute: int, *payment_args) -> dict:
    """Build a test message with event and arrival times given as minute offsets from BASE_TIME."""
    row = make_payment(
        *payment_args,
        timestamp_text=f"{BASE_TIME + timedelta(minutes=event_minute):%Y/%m/%d %H:%M}",
    )
    return row | {
        "risk_type": "HI",
        "arrived_at": BASE_TIME + timedelta(minutes=arrival_minute),
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_stage_payments, "live_payments"),
        (jobs.stream_account_totals, "live_account_totals"),
        (jobs.stream_high_alerts, "high_alerts"),
        (jobs.stream_hourly_bank_flow, "hourly_bank_flow"),
        (jobs.stream_feed_lateness, "feed_lateness"),
        (jobs.stream_fan_out_alerts, "fan_out_alerts"),
        (jobs.stream_pass_through, "pass_through_alerts"),
        (jobs.stream_activity_bursts, "activity_bursts"),
        (jobs.stream_pattern_log, "live_attacks"),
    ],
)
def test_stream_recovers_from_failure_in_second_of_three_batches(
    spark, faulty_dir, tmp_path, job, table
):
    job_args = (
        spark,
        split_inputs_into_files(faulty_dir, tmp_path / "in", parts=3),
        str(tmp_path / "out"),
        ONE_FILE_PER_BATCH,
    )
    with stop_before_commit(table, commits_allowed=1), pytest.raises(
        Exception, match="stopped before a commit"
    ):
        job(*job_args)
    assert_matches_sql(job(*job_args), job, faulty_dir)


def test_batch_replay_is_idempotent_after_checkpoint_commit_loss(
    spark, faulty_dir, tmp_path
):
    job = jobs.stream_stage_payments
    job(spark, faulty_dir, str(tmp_path))
    for commit_file in (tmp_path / "live_payments" / "stream" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_sql(job(spark, faulty_dir, str(tmp_path)), job, faulty_dir)


def test_future_event_time_does_not_drop_messages_one_day_late(spark, tmp_path):
    day_minutes = 24 * 60
    messages = (
        make_message(30 * day_minutes, 0),
        make_message(day_minutes, day_minutes),
        make_message(0, day_minutes),
        make_message(0, day_minutes + 1, "too late"),
    )
    output_dir = str(tmp_path / "out")
    flows_df = jobs.stream_hourly_bank_flow(
        spark,
        write_one_file_per_message(tmp_path, *messages),
        output_dir,
        ONE_FILE_PER_BATCH,
    )
    assert set(bag(flows_df, "hour_start", "event_count")) == {
        (BASE_TIME, 1),
        (BASE_TIME + timedelta(days=1), 1),
    }
    assert bag(
        Table(spark, f"{output_dir}/off_time_messages").read(), "punctuality"
    ) == {("early",): 1, ("late",): 1}


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.stream_hourly_bank_flow, 2),
        (jobs.stream_fan_out_alerts, 0),
        (jobs.stream_activity_bursts, 2),
    ],
)
def test_out_of_order_files_fail_on_every_restart_but_succeed_in_single_batch(
    spark, tmp_path, job, rows
):
    week_minutes = 7 * 24 * 60
    data_dir = write_one_file_per_message(
        tmp_path,
        make_message(0, 0),
        make_message(week_minutes, week_minutes),
        make_message(week_minutes, week_minutes),
    )
    Path(data_dir, "trans_feed.parquet", "0.parquet").touch()
    for _ in range(2):
        with pytest.raises(Exception, match="out of order"):
            job(spark, data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH)
    assert job(spark, data_dir).count() == rows


def test_late_event_merges_adjacent_bursts(spark, tmp_path):
    data_dir = write_one_file_per_message(
        tmp_path, make_message(0, 0), make_message(120, 120), make_message(60, 500)
    )
    bursts_df = jobs.stream_activity_bursts(spark, data_dir, pace=ONE_FILE_PER_BATCH)
    assert bag(bursts_df, "first_time", "last_time", "event_count") == {
        (BASE_TIME, BASE_TIME + timedelta(hours=2), 3): 1
    }


def test_pass_through_alerts_once_when_incoming_payments_arrive_late(spark, tmp_path):
    messages = (
        make_message(10, 10, "B", "C", 90.0),
        make_message(-5, 20, "A", "B", 100.0),
        make_message(5, 30, "A", "B", 95.0),
    )
    alerts_df = jobs.stream_pass_through(
        spark, write_one_file_per_message(tmp_path, *messages), pace=ONE_FILE_PER_BATCH
    )
    assert bag(alerts_df, "account", "amount_paid") == {("B", 90.0): 1}
