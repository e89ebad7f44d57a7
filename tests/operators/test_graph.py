"""Test the graph algorithms against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, spark_partition_id

from flowtrace.operators.graph import communities, components, paths, sweeps
from flowtrace.operators.graph.adjacency import Adjacency
from flowtrace.operators.graph.communities import modularity_communities
from flowtrace.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from flowtrace.operators.graph.sweeps import compute_chain_layers
from tests.support.compare import bag, session_settings
from tests.support.graphs import add_reverse_edges, distances, successors
from tests.support.tables import make_df

EDGE_SCHEMA = "src bigint, dst bigint"
ARRIVAL_TIME_EXPR = "IF(departs >= value, arrives, NULL)"


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.fixture
def steps_taken(monkeypatch):
    """Return a list that records one entry per traversal iteration (``Adjacency.follow`` call)."""
    calls, original_follow = [], Adjacency.follow
    monkeypatch.setattr(
        Adjacency,
        "follow",
        lambda graph, values_df: calls.append(1) or original_follow(graph, values_df),
    )
    return calls


def test_connected_components_when_chain_spans_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 20)
    edges = random_edges(1, 200, 120) + list(pairwise(range(1000, 3000)))
    graph = successors(add_reverse_edges(edges))
    members = {
        node: distances(graph, node) if node < 1000 else range(1000, 3000)
        for node in graph
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = bag(
            connected_components(make_df(spark, EDGE_SCHEMA, edges)),
            "node",
            "least",
            "size",
        )
    assert actual == Counter(
        (node, min(members[node]), len(members[node])) for node in graph
    )


def test_node_ids_differing_after_nul_character_are_distinct(spark):
    edges_df = make_df(spark, "src string, dst string", [("A\0x", "B"), ("A\0y", "C")])
    assert set(bag(connected_components(edges_df), "least", "size")) == {
        ("A\0x", 2),
        ("A\0y", 2),
    }
    assert strongly_connected_components(
        make_df(spark, "src string, dst string", [("A\0x", "B"), ("B", "A\0y")])
    ).isEmpty()


def test_scc_converges_quickly_on_long_cycle_with_chord_and_tail(spark, steps_taken):
    edges = [*pairwise(range(600)), (299, 0), (10, 200)]
    result_df = strongly_connected_components(make_df(spark, EDGE_SCHEMA, edges))
    assert bag(result_df, "node", "least", "size") == Counter(
        (node, 0, 300) for node in range(300)
    )
    assert len(steps_taken) < 40


def test_scc_matches_brute_force(spark):
    edges = random_edges(2, 40, 70) + [
        (50, 51),
        (51, 50),
        (51, 0),
        (60, 60),
        (70, 71),
        (71, 70),
    ]
    graph = successors(edges)
    reachable = {node: distances(graph, node) for node in graph}
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in graph
    }
    result_df = strongly_connected_components(make_df(spark, EDGE_SCHEMA, edges))
    assert bag(result_df, "node", "least", "size") == Counter(
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    )


def test_search_converges_quickly_on_long_chain_with_branches(spark, steps_taken):
    chain = list(pairwise(range(600)))
    edges = (
        chain
        + [(n, 1000 + n) for n in range(600)]
        + [(2000 + n, n) for n in range(600)]
        + [(100, 150)]
    )
    start_df = make_df(spark, "node bigint, value bigint", [(0, 0)])
    with paths.build_routes(make_df(spark, EDGE_SCHEMA, edges)) as graph:
        result_df = paths.propagate_min_values(
            graph, start_df, expr("value + hops"), steps_before_shortcuts=1
        )
    assert dict(bag(result_df).keys()) == distances(successors(edges), 0)
    assert len(steps_taken) < 30


@pytest.mark.parametrize(
    "max_idle_rows", [0, 1000], ids=["state set aside", "state carried"]
)
def test_search_follows_only_time_respecting_paths(spark, monkeypatch, max_idle_rows):
    monkeypatch.setattr(paths, "MAX_IDLE_ROWS", max_idle_rows)
    rng = random.Random(3)
    edges = [(*edge, rng.randrange(30)) for edge in random_edges(3, 40, 160)]
    earliest_arrival = {0: 5}
    for _ in edges:
        for src, dst, time in edges:
            if earliest_arrival.get(src, 99) <= time < earliest_arrival.get(dst, 99):
                earliest_arrival[dst] = time
    start_df = make_df(spark, "node bigint, value bigint", [(0, 5)])
    with paths.build_routes(
        make_df(spark, f"{EDGE_SCHEMA}, time bigint", edges), "time"
    ) as graph:
        result_df = paths.propagate_min_values(
            graph, start_df, expr(ARRIVAL_TIME_EXPR), steps_before_shortcuts=0
        )
    assert len(earliest_arrival) > 10
    assert dict(bag(result_df).keys()) == earliest_arrival


def test_search_updates_offloaded_state_without_duplicates(spark, monkeypatch):
    monkeypatch.setattr(paths, "MAX_IDLE_ROWS", 0)
    late_fan_out_edges = [(0, n, 50) for n in range(10, 40)]
    early_path_edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (3, 10, 2),
        (10, 99, 3),
    ]
    start_df = make_df(spark, "node bigint, value bigint", [(0, 0)])
    with paths.build_routes(
        make_df(
            spark, f"{EDGE_SCHEMA}, time bigint", late_fan_out_edges + early_path_edges
        ),
        "time",
    ) as graph:
        result_df = paths.propagate_min_values(graph, start_df, expr(ARRIVAL_TIME_EXPR))
    expected = dict.fromkeys(range(11, 40), 50) | {0: 0, 1: 1, 2: 1, 3: 1, 10: 2, 99: 3}
    assert bag(result_df) == Counter(expected.items())


def test_search_converges_quickly_on_chain_with_parallel_temporal_edges(
    spark, steps_taken
):
    edges = [(n, n + 1, 1000 * batch + n) for n in range(100) for batch in range(8)]
    start_df = make_df(spark, "node bigint, value bigint", [(0, 4500)])
    with paths.build_routes(
        make_df(spark, f"{EDGE_SCHEMA}, time bigint", edges), "time"
    ) as graph:
        result_df = paths.propagate_min_values(
            graph, start_df, expr(ARRIVAL_TIME_EXPR), steps_before_shortcuts=0
        )
    assert dict(bag(result_df).keys()) == {0: 4500} | {
        n + 1: 5000 + n for n in range(100)
    }
    assert len(steps_taken) < 12


def test_search_recovers_from_cache_eviction_at_every_iteration(spark, monkeypatch):
    original_follow = Adjacency.follow
    evicted_rdds = []

    def evict_cache_and_follow(graph, values_df):
        evicted_rdds.extend(
            rdd.unpersist(True)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        )
        return original_follow(graph, values_df)

    monkeypatch.setattr(Adjacency, "follow", evict_cache_and_follow)
    with paths.build_routes(make_df(spark, EDGE_SCHEMA, pairwise(range(5)))) as graph:
        result_df = paths.propagate_min_values(
            graph,
            make_df(spark, "node bigint, value bigint", [(0, 0)]),
            expr("value + hops"),
        )
    assert evicted_rdds
    assert bag(result_df) == Counter((node, node) for node in range(5))


def test_hub_edges_are_split_across_partitions_and_traversed_once(spark):
    edges = [(0, n) for n in range(1, 300)] + [(1, 2)]
    values_df = make_df(spark, "node bigint, value string", [(0, "hub"), (1, "other")])
    with Adjacency(make_df(spark, EDGE_SCHEMA, edges), min_edges_per_slice=10) as graph:
        assert bag(graph.follow(values_df), "node", "value") == Counter(
            (dst, ("hub", "other")[src]) for src, dst in edges
        )
        assert len(bag(graph.edges.filter("src = 0").select(spark_partition_id()))) > 1


@pytest.mark.parametrize("slice_edges", [14, 1000])
def test_layer_is_length_of_longest_strictly_time_ordered_path(spark, slice_edges):
    rng = random.Random(4)
    edges = [
        (rng.choice((1, 1, 1, 2)), *edge, rng.randrange(6))
        for edge in random_edges(4, 7, 70)
    ]

    @cache
    def compute_layer(graph_id, src, _, time):
        return 1 + max(
            (
                compute_layer(*e)
                for e in edges
                if (e[0], e[2]) == (graph_id, src) and e[3] < time
            ),
            default=0,
        )

    result_df = compute_chain_layers(
        make_df(spark, f"graph bigint, {EDGE_SCHEMA}, time bigint", edges), slice_edges
    )
    assert bag(result_df, "graph", "src", "dst", "time", "layer") == Counter(
        (*edge, compute_layer(*edge)) for edge in set(edges)
    )


def test_independent_edges_of_one_graph_are_distributed_across_tasks(spark):
    """Use 90 otherwise disjoint paths that share one source and one sink."""
    edges = [
        (1, *edge, time)
        for n in range(90)
        for time, edge in enumerate(pairwise([0, 100 + n, 200 + n, 1]))
    ]
    partition_id_rule = sweeps.PropagationRule(
        lambda edge, value: (TaskContext.get().partitionId(), 0), max
    )
    propagated_df, _ = sweeps.propagate_values(
        make_df(spark, f"graph bigint, {EDGE_SCHEMA}, time bigint", edges),
        partition_id_rule,
    )
    counts_by_hop_and_partition = bag(propagated_df, "time", "gives")
    assert (
        counts_by_hop_and_partition.total() == 270
        and max(counts_by_hop_and_partition.values()) < 60
    )


def test_each_disjoint_clique_forms_one_community(spark):
    edges = [
        pair
        for start in range(0, 24, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    result_df = modularity_communities(make_df(spark, EDGE_SCHEMA, edges), min_gain=0)
    assert bag(result_df, "node", "least", "size") == Counter(
        (node, node - node % 4, 4) for node in range(24)
    )


def test_communities_merge_on_numeric_ids_and_are_independent_of_id_assignment(
    spark, monkeypatch
):
    seen_dtypes = set()
    original_choose_hosts = communities._choose_hosts

    def choose_hosts_spy(edges_df, *args, **kwargs):
        seen_dtypes.update(dict(edges_df.dtypes).values())
        return original_choose_hosts(edges_df, *args, **kwargs)

    monkeypatch.setattr(communities, "_choose_hosts", choose_hosts_spy)
    edges_df = make_df(
        spark,
        "src string, dst string",
        [(f"n{src}", f"n{dst}") for src, dst in random_edges(5, 30, 60)],
    )
    single_task_result = bag(modularity_communities(edges_df, min_gain=0.15))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            bag(modularity_communities(edges_df, min_gain=0.15)) == single_task_result
        )
    assert max(size for _, _, size in single_task_result) > 1
    assert seen_dtypes and "string" not in seen_dtypes
