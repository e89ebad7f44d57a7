"""Tests that compare approximate results with exact values and evaluate communities by modularity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from flowtrace import jobs
from tests.support.compare import bag, query
from tests.support.graphs import add_reverse_edges, distances, modularity, successors
from tests.support.tables import make_payment, write_inputs


@pytest.fixture(params=["faulty_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_links(data_dir: str) -> list[tuple]:
    edges = query("SELECT sender, receiver FROM links", data_dir)
    return [tuple(tuple(account.split(" ", 1)) for account in edge) for edge in edges]


def fraction_within_tolerance(
    estimates: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimates.keys() == exact.keys()
    return sum(
        abs(estimates[key] - n) <= max(rel_tol * n, abs_tol) for key, n in exact.items()
    ) / len(exact)


def test_approx_bank_counterparties_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT from_bank, txn_month, count(DISTINCT receiver) FROM payments
        WHERE from_bank IS NOT NULL AND txn_month IS NOT NULL AND receiver IS NOT NULL
        GROUP BY from_bank, ROLLUP (txn_month)
    """
    exact = {row[:2]: row[2] for row in query(sql, data_dir)}
    estimates = {
        row[:2]: row[2] for row in bag(jobs.approx_bank_counterparties(spark, data_dir))
    }
    assert fraction_within_tolerance(estimates, exact, 0.05, 2) == 1


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT payment_currency, payment_format, flagged, list(amount_paid ORDER BY amount_paid)
        FROM payments WHERE amount_paid IS NOT NULL GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in query(sql, data_dir)}
    estimates = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.payments for row in estimates} == {
        key: len(amounts) for key, amounts in exact.items()
    }
    for row in estimates:
        amounts, tolerance = exact[row[:3]], 0.005 * row.payments + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.payments <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_accounts_and_exclude_infrequent_ones(
    spark, data_dir
):
    min_share = 0.01
    heavy_hitters = jobs.heavy_hitter_accounts(spark, data_dir, min_share).collect()
    for side in ("sender", "receiver"):
        sql = f"SELECT {side} FROM normal_rows WHERE origin = 'ledger' AND {side} IS NOT NULL"
        exact = Counter(account for (account,) in query(sql, data_dir))
        threshold = min_share * exact.total()
        estimates = {
            f"{row.bank_id} {row.account_number}": row
            for row in heavy_hitters
            if row.side == side
        }
        assert (
            estimates
            and {account for account, count in exact.items() if count >= threshold}
            <= estimates.keys()
        )
        for account, row in estimates.items():
            assert row.total_rows == exact.total()
            assert (
                exact[account]
                >= threshold / 2
                >= abs(row.estimated_rows - exact[account])
            )


def test_approx_account_reach_is_within_tolerance(spark, data_dir):
    graph = successors(read_links(data_dir))
    rows = bag(jobs.approx_account_reach(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        account: len(payees) for account, payees in graph.items()
    }
    assert all(
        reach >= out_degree and (out_degree or not reach)
        for *_, out_degree, reach in rows
    )

    exact = {
        account: len(distances(graph, account, max_hops=3)) - 1 for account in graph
    }
    estimates = {row[:2]: row[3] for row in rows}
    assert fraction_within_tolerance(estimates, exact, 0.15, 2) >= 0.95
    assert fraction_within_tolerance(estimates, exact, 0.5, 5) == 1


def test_communities_are_connected_and_meet_modularity_threshold(spark, sample_dir):
    edges = read_links(sample_dir)
    rows = list(bag(jobs.account_communities(spark, sample_dir)).elements())
    membership = {row[:2]: row[2:4] for row in rows}
    assert len(rows) == len(membership) == len(successors(edges))
    assert modularity(edges, membership) >= 0.25

    intra_community_graph = successors(
        add_reverse_edges(
            edge for edge in edges if membership[edge[0]] == membership[edge[1]]
        )
    )
    for min_account, size in {(row[2:4], row[4]) for row in rows}:
        members = distances(intra_community_graph, min_account)
        assert (min(members), len(members)) == (min_account, size)


def test_communities_ignore_direction_duplicate_edges_self_loops_and_null_accounts(
    spark, tmp_path
):
    rows = [
        make_payment("A", "B"),
        make_payment("B", " A"),
        make_payment("C", "D"),
        make_payment("E", "E"),
        make_payment("F", None),
    ]
    communities_df = jobs.account_communities(
        spark, write_inputs(tmp_path, li_trans=rows)
    )
    assert dict(
        bag(communities_df, "account_number", "community_account").keys()
    ) == dict(zip("ABCD", "AACC"))
