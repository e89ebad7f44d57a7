"""Connected and strongly connected components."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    xxhash64,
)

from flowtrace.operators.graph import in_task
from flowtrace.operators.graph.edges import (
    with_reverse_edges,
    degrees,
    resolve_labels,
    relabel_by_min_node,
    to_undirected,
    with_endpoint_values,
)
from flowtrace.operators.graph.paths import propagate_min_values, build_routes
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import (
    materialise_with_count,
    make_rolling_materialiser,
    stored,
)

EDGES_AT_ONCE = 200_000
# Trimming continues while each pass removes at least this fraction of the edges.
_MIN_TRIMMED_FRACTION = 0.2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``least``) and ``size``, ignoring edge direction."""
    return relabel_by_min_node(
        component_labels(*materialise_with_count(edges.select("src", "dst"), stored))
    )


def component_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign each ``node`` of the materialised edges a ``label``: some node of its weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the lowest random priority that a task finds connected to it, considering at least
    all its neighbours. The graph shrinks by a constant factor per iteration, so the iteration count is
    logarithmic regardless of diameter. It stops when the remaining edges fit in a single task.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    edges = edges.select("src", "dst")
    merges = []
    materialise = make_rolling_materialiser()

    def label_within_partitions(partitioned_edges: DataFrame) -> DataFrame:
        priorities = {
            f"{end}_priority": xxhash64(end, lit(len(merges))) for end in ("src", "dst")
        }
        schema = f"node {node_type}, label {node_type}, priority bigint"
        return partitioned_edges.withColumns(priorities).mapInArrow(
            partial(in_task.label_connected, most=EDGES_AT_ONCE), schema
        )

    while edge_count > EDGES_AT_ONCE:
        # Rebalancing groups edges by source, but splits any partition skewed by a hub.
        local_labels = label_within_partitions(
            with_reverse_edges(edges).hint("rebalance", "src")
        )
        merges.append(
            stored(
                local_labels.groupBy("node").agg(
                    min_by("label", "priority").alias("label")
                )
            )
        )
        contracted = with_endpoint_values(edges, merges[-1]).selectExpr(
            "src_value AS src", "dst_value AS dst"
        )
        edges, edge_count = materialise_with_count(
            to_undirected(contracted), materialise
        )
    return resolve_labels(
        [*merges, stored(label_within_partitions(edges.coalesce(1)).drop("priority"))]
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a directed cycle with its strongly connected component's ``least`` node and ``size``.

    Every cycle lies within one weakly connected component, and degrees alone resolve two cases of any
    size: a tree has no cycle, and a component where every node's in-degree equals its out-degree is
    strongly connected. The rest are split by a reachability search, and the process repeats on the subgraphs.
    """
    edges, edge_count = materialise_with_count(
        edges.filter("src != dst").select("src", "dst"), stored
    )
    resolved = [edges.selectExpr("src AS node", "src AS label").limit(0)]
    while edge_count:
        edges, edge_count = _trim_sources_and_sinks(edges, edge_count)
        nodes = stored(degrees(edges).join(component_labels(edges, edge_count), "node"))
        weak_components = nodes.groupBy("label").agg(
            expr("every(fan_in = fan_out) AS balanced"),
            expr("sum(fan_out) < count(*) AS is_tree"),
        )
        nodes = stored(
            lookup(nodes, weak_components.filter("NOT is_tree"), ["label"], "inner")
        )
        resolved.append(nodes.filter("balanced").select("node", "label"))
        unresolved = nodes.filter("NOT balanced").selectExpr(
            "node", "fan_in = 1 AND fan_out = 1 AS is_relay"
        )
        edges, edge_count = materialise_with_count(
            edges.join(unresolved.selectExpr("node AS src"), "src", "left_semi"), stored
        )
        if edge_count:
            members, remaining_edges = _split_components(
                edges, unresolved, seed=len(resolved)
            )
            resolved.append(members)
            edges, edge_count = materialise_with_count(remaining_edges, stored)
    return relabel_by_min_node(reduce(DataFrame.unionByName, resolved)).filter(
        "size > 1"
    )


def _trim_sources_and_sinks(edges: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Iteratively drop edges out of source nodes and into sink nodes; return the remaining edges and their count."""
    materialise = make_rolling_materialiser()
    while True:
        nodes_with_incoming = edges.selectExpr("dst AS src").distinct()
        nodes_with_outgoing = edges.selectExpr("src AS dst").distinct()
        trimmed_edges = lookup(
            lookup(edges, nodes_with_incoming, ["src"], "left_semi"),
            nodes_with_outgoing,
            ["dst"],
            "left_semi",
        )
        (edges, count), previous_count = (
            materialise_with_count(trimmed_edges, materialise),
            count,
        )
        if not count or count > (1 - _MIN_TRIMMED_FRACTION) * previous_count:
            return edges, count


def _chain_representatives(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each ``node`` to its relay chain's representative (``stand_in``), or to itself if not in a chain."""
    chain_edges = (
        with_endpoint_values(edges, nodes)
        .filter("src_value AND dst_value")
        .select("src", "dst")
    )
    chain_labels = component_labels(*materialise_with_count(chain_edges, stored))
    return stored(
        nodes.join(chain_labels, "node", "left").selectExpr(
            "node", "coalesce(label, node) AS stand_in"
        )
    )


def _split_components(
    edges: DataFrame, nodes: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the components resolved by a forward-backward search, and the edges that may lie within others.

    A relay has in-degree and out-degree 1; all other nodes are junctions. For each node, find the junction
    with the lowest random priority upstream, and likewise downstream. If the two match, the node is in
    that junction's component. Nodes that differ in either cannot share a component.
    Both searches run together, on a forward and a reversed copy of the graph with relay chains contracted.
    """

    def tag_direction(forward: bool, node_col: str) -> Column:
        return struct(lit(forward).alias("forward"), col(node_col).alias("id"))

    representatives = _chain_representatives(edges, nodes)
    contracted = (
        with_endpoint_values(edges, representatives)
        .selectExpr("src_value AS src", "dst_value AS dst")
        .filter("src != dst")
    )
    endpoints = [
        tag_direction(True, "src"),
        tag_direction(True, "dst"),
        tag_direction(False, "dst"),
        tag_direction(False, "src"),
    ]
    initial_values = nodes.filter("NOT is_relay").select(
        explode(array(tag_direction(True, "node"), tag_direction(False, "node"))).alias(
            "node"
        ),
        struct(xxhash64("node", lit(seed)).alias("priority"), "node").alias("value"),
    )
    with build_routes(
        contracted.select(stack(lit(2), *endpoints).alias("src", "dst"))
    ) as graph:
        min_values = propagate_min_values(graph, initial_values, col("value"))
    labels = stored(
        min_values.groupBy(col("node.id").alias("stand_in")).agg(
            max_by("value", "node.forward").alias("upstream"),
            min_by("value", "node.forward").alias("downstream"),
        )
    )
    labels = stored(representatives.join(labels, "stand_in"))

    members = labels.filter("upstream = downstream").selectExpr(
        "node", "upstream.node AS label"
    )
    unresolved = labels.filter("upstream != downstream").select(
        "node", struct("upstream", "downstream")
    )
    return members, with_endpoint_values(edges, unresolved).filter(
        "src_value = dst_value"
    ).select("src", "dst")
