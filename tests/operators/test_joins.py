from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from flowtrace.operators import joins
from flowtrace.operators.joins import (
    skewed_left_join,
    lookup,
    prefilter_by_key_hash,
    split_hot_keys,
    tiled_join,
)
from tests.support.compare import bag, get_executed_plan, session_settings
from tests.support.tables import make_df

# Simulate a table that is too large to broadcast and has a skewed partition, using only a few megabytes.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
}


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = bag(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_is_null_safe(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("b",)])
    lookup_df = make_df(spark, "key string, value bigint", [("a", 1), (None, 2)])
    assert bag(lookup(df, lookup_df, ["key"])) == Counter(
        [("a", 1), (None, 2), ("b", None)]
    )


def test_lookup_against_unmaterialised_aggregate_uses_skew_join(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    with session_settings(spark, LARGE_JOIN_SETTINGS):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(400).selectExpr(
        "IF(id < 300, 0, id % 7) AS key", "id % 350 AS a"
    )
    right_df = spark.range(250).selectExpr("IF(id < 200, 0, id % 11) AS key", "id AS b")
    with session_settings(spark, LARGE_JOIN_SETTINGS):
        joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=25)
        assert bag(joined_df) == bag(left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.2


def test_skewed_left_join_distributes_duplicate_right_rows(spark):
    left_df = spark.range(40).selectExpr("id % 30 AS key", "id AS a")
    right_df = spark.range(30_000).selectExpr(
        "IF(id < 20, id, 5) AS key", "IF(id < 20, id, NULL) AS b"
    )
    with session_settings(
        spark,
        LARGE_JOIN_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined_df = skewed_left_join(left_df, right_df, ["key"], slice_rows=500)
        assert bag(joined_df) == bag(left_df.join(right_df, "key", "left"))
        assert largest_task_share(joined_df) < 0.2


def test_skewed_left_join_adds_no_rows_for_empty_slices(spark):
    one_row_per_partition_df = spark.range(6, numPartitions=6).selectExpr(
        "0L AS key", "'x' AS b"
    )
    joined_df = skewed_left_join(
        spark.range(2).toDF("key"), one_row_per_partition_df, ["key"], slice_rows=2
    )
    assert bag(joined_df) == {(0, "x"): 6, (1, None): 1}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (999, False)])
def test_prefilter_keeps_matching_rows_and_broadcasts_only_within_key_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 1000")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = prefilter_by_key_hash(df, keys_df, ["key"])
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == is_broadcast
        assert bag(filtered_df) == bag(keys_df)


def test_generate_tiled_pairs_emits_each_pair_once(spark):
    groups = {"large": range(23), "small": range(3), "single": range(1)}
    df = make_df(
        spark,
        "key string, item bigint",
        [(key, item) for key, items in groups.items() for item in items],
    )
    expected = Counter(
        (key, *pair) for key, items in groups.items() for pair in combinations(items, 2)
    )
    assert bag(joins.generate_tiled_pairs(df, ["key"], "item", tile_rows=2)) == expected


def test_split_hot_keys_preserves_rows_and_assigns_each_key_to_one_output(spark):
    df = make_df(spark, "key string", [(key,) for key in "aaabbc"])
    regular_df, hot_df = split_hot_keys(df, ["key"], max_rows=2)
    assert (bag(regular_df), bag(hot_df)) == ({("b",): 2, ("c",): 1}, {("a",): 3})
    assert split_hot_keys(df, ["key"], max_rows=3)[1] is None
