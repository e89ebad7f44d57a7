"""Tests for staging rules, using small inputs with hand-written expected results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from flowtrace import jobs
from flowtrace.model.labels import build_labels, join_labels
from flowtrace.model.pattern_log import load_entries
from flowtrace.model.payments import load_payments
from tests.support.compare import bag
from tests.support.tables import (
    make_log_block,
    number_lines,
    make_payment,
    write_inputs,
)


def test_deduplication_keeps_first_ranked_payment_across_risk_types(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[
            make_payment(amount_received=None),
            make_payment(amount_received=9.0),
            make_payment(amount_received=9.0),
        ],
        li_trans=[
            make_payment(amount_received=1.0, is_laundering=1),
            *[make_payment(None, amount=None)] * 2,
        ],
        li_pattern_log=number_lines(make_log_block("SINGLE", make_payment())),
    )
    columns = ("risk_type", "account", "amount_received", "is_laundering", "attack_n")
    staged_rows = bag(jobs.stg_trans(spark, data_dir), *columns)
    assert staged_rows == Counter(
        [("HI", "A", 9.0, 0, None), ("LI", None, None, 0, None)]
    )


def test_format_variants_are_retained_and_share_id_unless_timestamp_text_differs(
    spark, tmp_path
):
    rows = [
        make_payment("23", from_bank="1", payment_format="plain"),
        make_payment(" 23\t", from_bank="001", payment_format="padded"),
        make_payment("3", from_bank="12", payment_format="run together"),
        make_payment(
            "23",
            from_bank="1",
            timestamp_text="2025/1/6 10:00",
            payment_format="short time",
        ),
    ]
    staged_df = jobs.stg_trans(spark, write_inputs(tmp_path, hi_trans=rows))
    ids = dict(bag(staged_df, "payment_format", "transaction_id").keys())
    assert ids["plain"] == ids["padded"] == ids["run together"] != ids["short time"]
    txn_time = datetime(2025, 1, 6, 10)
    assert bag(staged_df, "txn_time", "from_bank", "account") == {
        (txn_time, "1", "23"): 3,
        (txn_time, "12", "3"): 1,
    }


def test_payment_appears_once_per_log_entry_of_same_risk_type(spark, tmp_path):
    logged = make_payment(timestamp_text="soon", is_laundering=None)
    unlabelled = make_payment("C", is_laundering=1)
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[logged, unlabelled],
        hi_pattern_log=number_lines(
            make_log_block("CYCLE", logged, logged | {"to_bank": "01"})
            + make_log_block("FAN-IN", logged)
        ),
        li_pattern_log=number_lines(make_log_block("SINGLE", unlabelled)),
    )
    assert bag(
        jobs.all_transactions(spark, data_dir),
        "transaction_timestamp",
        "pattern_name",
        "status",
    ) == {
        (None, "CYCLE", "Normal"): 2,
        (None, "FAN-IN", "Normal"): 1,
        (datetime(2025, 1, 6, 10), None, "High Alert"): 1,
    }


def test_account_metrics_aggregate_both_legs_across_risk_types_and_currencies(
    spark, tmp_path
):
    outgoing = make_payment("A", "B", 10.0, is_laundering=1)
    incoming = make_payment("B", "A", 4.0, receiving_currency="Ducat")
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[outgoing, incoming],
        li_trans=[make_payment("A", "A", 1.0, amount_received=0.5)],
        hi_pattern_log=number_lines(make_log_block("CYCLE", outgoing, incoming)),
        hi_accounts=[
            ("Bank", "001", " A", "E1", "Owner"),
            ("Bank", "2", "A", "E2", "Idle"),
        ],
        li_accounts=[
            ("Bank", "1", "A", "E1", "Owner"),
            ("Bank", None, "A", "E3", "No bank"),
        ],
    )
    metric_columns = (
        "current_balance",
        "used_in_attacks",
        "total_transactions",
        "total_laundering_value",
    )
    assert bag(jobs.stg_accounts(spark, data_dir), "entity_id", *metric_columns) == {
        ("E1", -6.5, 2, 4, 10.0): 2,
        ("E2", 0.0, 0, 0, 0.0): 1,
        ("E3", 0.0, 0, 0, 0.0): 1,
    }


# These invalid records are synthetic.
@pytest.mark.parametrize(
    ("job", "inputs", "message"),
    [
        (jobs.stg_trans, {"li_trans": [make_payment(to_bank="x7")]}, "bad bank id: x7"),
        (
            jobs.stg_accounts,
            {"hi_trans": [make_payment(from_bank="x7")]},
            "bad bank id: x7",
        ),
        (
            jobs.stg_accounts,
            {"hi_accounts": [("Bank", "7.5", None, "E1", "Owner")]},
            "bad bank id: 7.5",
        ),
        (
            jobs.stg_patterns,
            {
                "hi_pattern_log": number_lines(
                    make_log_block("X", make_payment(from_bank="x7"))
                )
            },
            "bad bank id: x7",
        ),
        (
            jobs.all_transactions,
            {"li_pattern_log": number_lines(make_log_block("X", make_payment("a,b")))},
            "malformed line 2 in the LI",
        ),
    ],
)
def test_job_fails_on_invalid_input(spark, tmp_path, job, inputs, message):
    with pytest.raises(Exception, match=message):
        job(spark, write_inputs(tmp_path, **inputs))


def test_transaction_id_collision_does_not_label_unrelated_payment(spark, tmp_path):
    log_lines = number_lines(make_log_block("T", make_payment("A")))
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[make_payment("A"), make_payment("Z")],
        hi_pattern_log=log_lines,
    )
    payments_df = load_payments(spark, data_dir).withColumn("transaction_id", lit(0))
    entries_df = load_entries(spark, data_dir).withColumn("transaction_id", lit(0))
    assert set(
        bag(
            join_labels(payments_df, build_labels(entries_df)),
            "account",
            "pattern_name",
        )
    ) == {("A", "T"), ("Z", None)}


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (jobs.flow_edges, "total_paid", {1e33, 0.3}),
        (jobs.bank_flow, "total_paid", {1e33}),
        (jobs.stg_accounts, "current_balance", {-1e33}),
        (jobs.account_history, "running_balance", {1e33, -1e33, 0.3, -0.3}),
        (jobs.monthly_account_balances, "closing_balance", {1e33, -1e33, 0.3, -0.3}),
    ],
)
def test_sums_include_amount_overflowing_decimal_and_keep_other_totals_exact(
    spark, tmp_path, job, column, expected
):
    rows = [
        make_payment("A", "B", 1e33),
        make_payment("C", "D", 0.1),
        make_payment("C", "D", 0.2),
    ]
    data_dir = write_inputs(
        tmp_path, hi_trans=rows, hi_accounts=[("Bank", "1", "A", "E", "Owner")]
    )
    assert {value for (value,) in bag(job(spark, data_dir), column)} == expected
