"""Test the shuffle volume of the staged account metrics."""

from __future__ import annotations

from flowtrace.operators.materialise import stored
from flowtrace.plans.warehouse.staging import load_staged_ledger, stage_accounts
from flowtrace.schemas import DEFAULT_SIZE
from flowtrace.sources.inputs import read_masters
from tests.support.compare import session_settings
from tests.support.tables import make_payment, write_inputs


def max_shuffle_rows(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_maxima = [max_shuffle_rows(children.apply(i)) for i in range(children.size())]
    return max(
        [
            records_written.get().value() if records_written.isDefined() else 0,
            *child_maxima,
        ]
    )


def test_non_attack_accounts_are_preaggregated_to_one_row_before_shuffle(
    spark, tmp_path
):
    cycle_payments = [make_payment(f"A{i}", f"A{(i + 1) % 10}") for i in range(10)]
    data_dir = write_inputs(
        tmp_path,
        hi_trans=cycle_payments,
        hi_accounts=[{"bank_id": "1", "account_number": "A0"}],
    )
    ledger_df = stored(load_staged_ledger(spark, data_dir, DEFAULT_SIZE).repartition(1))
    masters_df = read_masters(spark, data_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        accounts_df = stage_accounts(masters_df, ledger_df)
        assert [
            (row.total_transactions, row.used_in_attacks)
            for row in accounts_df.collect()
        ] == [(2, 0)]
    assert max_shuffle_rows(accounts_df._jdf.queryExecution().executedPlan()) == 10
