from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import groupby

from flowtrace import jobs
from flowtrace.model.accounts import load_leads
from flowtrace.model.payments import load_flagged_payments, filter_transfers
from flowtrace.plans.tracing.amounts import trace_transfer_amounts
from tests.support.compare import bag, query
from tests.support.tables import make_payment, write_inputs


def make_flagged_payment(
    sender: str, receiver: str, amount: float, minute: int, **overrides
) -> dict:
    return make_payment(
        sender,
        receiver,
        amount,
        timestamp_text=f"2025/01/06 10:{minute}",
        is_laundering=1,
        **overrides,
    )


def at_minute(minute: int) -> datetime:
    return datetime(2025, 1, 6, 10, minute)


def replay_transfers(data_dir: str) -> Counter:
    """Compute the expected traced amounts by replaying transfers sequentially for each case."""
    sql = """
        SELECT txn_time, receiver, (paid * 1000000)::HUGEINT, receiving_currency, (received * 1000000)::HUGEINT,
            sender, payment_currency
        FROM transfers
        WHERE flagged AND paid > 0 AND received > 0 AND payment_currency || receiving_currency IS NOT NULL"""
    transfers, leads, expected = (
        sorted(query(sql, data_dir)),
        query("FROM leads", data_dir),
        Counter(),
    )
    for case_id in {lead[0] for lead in leads}:
        balances = Counter()
        total_inflows = Counter()
        first_seen = {}
        for txn_time, batch in groupby(transfers, key=lambda transfer: transfer[0]):
            inflows = Counter()
            for (
                _,
                receiver,
                paid,
                receiving_currency,
                received,
                sender,
                payment_currency,
            ) in batch:
                debit = min(int(paid), balances[sender, payment_currency])
                balances[sender, payment_currency] -= debit
                from_lead = any(
                    lead[:2] == (case_id, sender) and (lead[2] or txn_time) <= txn_time
                    for lead in leads
                )
                inflows[receiver, receiving_currency] += (
                    int(received) * (int(paid) if from_lead else debit) // int(paid)
                )
            balances = balances + inflows
            total_inflows = total_inflows + inflows
            first_seen = dict.fromkeys(+inflows, txn_time) | first_seen
        for key, txn_time in first_seen.items():
            expected[
                case_id,
                *key[0].split(" ", 1),
                key[1],
                total_inflows[key] / 10**6,
                balances[key] / 10**6,
                txn_time,
            ] += 1
    return expected


def test_traced_funds_propagate_pro_rata_and_only_to_later_transfers(spark, tmp_path):
    rows = [
        make_flagged_payment("L", "A", 5.0, 0),
        make_flagged_payment("L", "A", 100.0, 1),
        make_flagged_payment("A", "too soon", 50.0, 1),
        make_flagged_payment("A", "B", 70.0, 2),
        make_flagged_payment(
            "A", "C", 90.0, 2, amount_received=10.0, receiving_currency="Mark"
        ),
        make_flagged_payment("A", "too late", 50.0, 3),
    ]
    data_dir = write_inputs(
        tmp_path, hi_trans=rows, case_leads=[(1, "01", "L", at_minute(1))]
    )
    assert sorted(bag(jobs.trace_funds_by_amount(spark, data_dir))) == [
        (1, "1", "A", "Crown", 100.0, 0.0, at_minute(1)),
        (1, "1", "B", "Crown", 70.0, 70.0, at_minute(2)),
        (1, "1", "C", "Mark", 3.333333, 3.333333, at_minute(2)),
    ]


def test_traces_oversized_amounts_without_losing_precision_on_small_amounts(
    spark, tmp_path
):
    rows = [
        make_flagged_payment("L", "A", 1e33, 0),
        make_flagged_payment("L", "A", 12.000001, 0),
        make_flagged_payment("A", "B", 1e33, 1, amount_received=1e300),
        make_flagged_payment("A", "C", 10.0, 2, amount_received=20.0),
        make_flagged_payment("A", "C", 9.0, 2),
        make_flagged_payment("B", "D", 0.5, 3),
    ]
    data_dir = write_inputs(tmp_path, hi_trans=rows, case_leads=[(1, "1", "L", None)])
    assert sorted(bag(jobs.trace_funds_by_amount(spark, data_dir))) == [
        (1, "1", "A", "Crown", 1e33, 0.0, at_minute(0)),
        (1, "1", "B", "Crown", 1e300, 1e300, at_minute(1)),
        (1, "1", "C", "Crown", 15.000002, 15.000002, at_minute(2)),
        (1, "1", "D", "Crown", 0.5, 0.5, at_minute(3)),
    ]


def test_matches_replay_when_slice_boundaries_fall_within_a_minute(spark, tmp_path):
    rng = random.Random(0)

    def make_random_transfer() -> dict:
        currencies = {
            name: rng.choice(["Crown", "Crown", "Mark"])
            for name in ("payment_currency", "receiving_currency")
        }
        accounts = rng.sample("ABCDE", 2)
        return make_flagged_payment(
            *accounts,
            rng.randrange(9),
            rng.randrange(6),
            amount_received=rng.randrange(9),
            **currencies,
        )

    leads = [
        (1, "1", "A", None),
        (2, "1", "B", at_minute(2)),
        (2, "1", "B", at_minute(4)),
        (2, "1", "C", at_minute(3)),
    ]
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[make_random_transfer() for _ in range(100)],
        case_leads=leads,
    )
    transfers_df = filter_transfers(load_flagged_payments(spark, data_dir))
    assert bag(
        trace_transfer_amounts(
            load_leads(spark, data_dir), transfers_df, slice_edges=20
        )
    ) == replay_transfers(data_dir)


def test_matches_replay_on_dirty_data(spark, faulty_dir):
    assert (
        bag(jobs.trace_funds_by_amount(spark, faulty_dir))
        == replay_transfers(faulty_dir)
        != {}
    )
