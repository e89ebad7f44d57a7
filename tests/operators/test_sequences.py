"""Test running aggregates and ranking against brute-force results, using random rows with one hot key."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, floor

from flowtrace.operators.ranking import exact_quantile, rank_by_share
from flowtrace.operators.running import add_running_totals, running
from tests.support.compare import bag
from tests.support.tables import make_df

SPAN = 10


def random_rows(seed: int, num_rows: int = 150) -> list[tuple[str, int, int]]:
    """Generate (key, time, value) rows with both negative and positive times."""
    rng = random.Random(seed)
    return [
        (rng.choice("aaaaabbc"), rng.randrange(-45, 45), rng.randrange(12))
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("chunk_length", [1, 7, 1000])
def test_running_aggregates_are_independent_of_chunk_length(spark, chunk_length):
    rows = random_rows(1)
    window_values = [
        [v for k, t, v in rows if k == key and t <= time] for key, time, _ in rows
    ]
    result_df = running(
        make_df(spark, "key string, time bigint, value bigint", rows),
        ["key"],
        "time",
        floor(col("time") / chunk_length),
        sums={"total": col("value")},
        maxima={"peak": col("value")},
    )
    assert bag(result_df, "key", "time", "value", "total", "peak") == Counter(
        (*row, sum(values), max(values))
        for row, values in zip(rows, window_values, strict=True)
    )


@pytest.mark.parametrize(
    "max_rows_in_window", [0, 60, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_ranks_and_running_totals_match_for_hot_and_regular_keys(
    spark, max_rows_in_window
):
    rows = [
        (
            key,
            datetime(2025, 1, 1) + timedelta(hours=3 * time) if time % 9 else None,
            ("x", None)[value % 2],
            value,
        )
        for key, time, value in random_rows(2)
    ]

    def compute_rank_and_total(key, time, unit, _):
        if time is None:
            return None, None
        timestamped_rows = [row[1:] for row in rows if row[0] == key and row[1]]
        return 1 + sum(t < time for t, _, _ in timestamped_rows), sum(
            v for t, u, v in timestamped_rows if t <= time and u == unit
        )

    input_df = make_df(
        spark, "key string, time timestamp, unit string, value bigint", rows
    )
    totals_df = add_running_totals(
        input_df, ["key"], "time", {"total": col("value")}, ["unit"], max_rows_in_window
    )
    assert bag(totals_df) == Counter(
        (*row, *compute_rank_and_total(*row)) for row in rows
    )
    rank_only_df = add_running_totals(
        input_df, ["key"], "time", max_rows_in_window=max_rows_in_window
    )
    assert bag(rank_only_df) == Counter(
        (*row, compute_rank_and_total(*row)[0]) for row in rows
    )


def get_facts_in_window(facts, key, time):
    return [(t, fact) for k, t, fact in facts if k == key and time - SPAN <= t < time]


@pytest.fixture
def look_back(spark):
    rows, facts = random_rows(3), random_rows(4, 70)
    input_dfs = (
        make_df(spark, "key string, time bigint, value bigint", rows),
        make_df(spark, "key string, time bigint, fact bigint", facts),
    )
    return input_dfs, [
        (row, matches)
        for row in rows
        if (matches := get_facts_in_window(facts, *row[:2]))
    ]


@pytest.mark.parametrize("fraction", [Fraction(1, 2), Fraction(99, 100)])
def test_quantiles_are_exact_for_any_group_size(spark, fraction):
    rng = random.Random(7)
    values = {
        str(n): [round(rng.lognormvariate(0, 3), 4) for _ in range(n)]
        for n in (1, 2, 101, 2002, 30_000)
    }
    values["mostly equal"] = [5.0] * 9000 + [1.0, 9.0] * 50
    input_df = make_df(
        spark,
        "key string, value double",
        [(key, value) for key in values for value in values[key]],
    )

    def build_expected_row(key):
        sorted_values = sorted(values[key])
        position = fraction * len(values[key])
        return (
            key,
            len(sorted_values),
            sorted_values[math.ceil(position) - 1],
            sorted_values[math.floor(position)],
        )

    assert bag(exact_quantile(input_df, ["key"], "value", fraction)) == Counter(
        map(build_expected_row, values)
    )


def test_equal_shares_have_equal_ranks(spark):
    rows = [
        (key, value / 16 if time % 5 else 1.0) for key, time, value in random_rows(8)
    ]
    ranked_df = rank_by_share(
        make_df(spark, "key string, share double", rows), ["key"], "share", "rank"
    )
    assert bag(ranked_df) == Counter(
        (*row, 1 + sum(k == row[0] and s > row[1] for k, s in rows)) for row in rows
    )
