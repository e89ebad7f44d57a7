"""Algorithms that propagate values along edges for a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from flowtrace.operators.graph.adjacency import Adjacency
from flowtrace.operators.graph.edges import degrees, index_nodes, with_endpoint_values
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import (
    checkpointed,
    materialise_with_metrics,
    make_rolling_materialiser,
)


def _with_normalised_weights(edges: DataFrame, end: str) -> DataFrame:
    """Compute ``portion``: each edge's fraction of the total ``weight`` of edges sharing the endpoint ``end``."""
    totals = edges.groupBy(end).agg(F.sum("weight").alias("total"))
    return lookup(edges, totals, [end]).selectExpr(
        "src", "dst", "weight / total AS portion"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after ``iterations`` passes over edges with a ``weight``.

    Scores sum to 1, so any mass not received over an edge is redistributed uniformly. The received total
    is measured while each iteration is materialised, so dangling nodes need no separate pass.

    Iterations use only numeric node ids, and each releases the previous iteration's data.
    """
    materialise = make_rolling_materialiser()
    edges = materialise(edges)
    nodes = index_nodes(edges)
    node_ids = nodes.selectExpr("node AS name", "number AS node")
    edges = materialise(
        with_endpoint_values(edges, node_ids).selectExpr(
            "src_value AS src", "dst_value AS dst", "weight"
        )
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.filter("fan_in = 0").selectExpr(
        "number AS src", "number AS dst", "0D AS portion"
    )
    inflows, node_count, total_inflow = (
        node_ids.selectExpr("node", "0D AS inflow"),
        nodes.count(),
        0.0,
    )

    def compute_scores() -> DataFrame:
        base_score = (1 - damping * total_inflow) / (node_count or 1)
        return inflows.select(
            "node", (base_score + damping * col("inflow")).alias("score")
        )

    with Adjacency(
        _with_normalised_weights(edges, "src").unionByName(self_loops)
    ) as graph:
        for _ in range(iterations if node_count else 0):
            received = (
                graph.follow(compute_scores())
                .groupBy("node")
                .agg(expr("sum(score * portion) AS inflow"))
            )
            inflows, total_inflow = materialise_with_metrics(
                received, F.sum("inflow"), keep=materialise
            )
    return compute_scores().join(node_ids, "node").selectExpr("name AS node", "score")


def propagate_shares(
    edges: DataFrame, sources: DataFrame, iterations: int
) -> DataFrame:
    """Return each ``node`` with ``is_source`` and its ``share`` after ``iterations`` propagation passes.

    Nodes in ``sources`` are fixed at 1. The others start at 0 and, at each iteration, take the
    mean of their predecessors' shares, weighted by edge ``weight``.
    """
    edges = checkpointed(edges)
    source_flags = sources.select("node").distinct().withColumn("is_source", lit(True))
    nodes = checkpointed(
        degrees(edges).select("node").join(source_flags, "node", "left").fillna(False)
    )
    source_shares = nodes.filter("is_source").selectExpr("node", "1D AS share")
    edges_to_non_sources = edges.join(
        source_shares.selectExpr("node AS dst"), "dst", "left_anti"
    )

    # Track only the nodes reached so far.
    shares = source_shares
    with Adjacency(_with_normalised_weights(edges_to_non_sources, "dst")) as graph:
        for _ in range(iterations):
            reached = (
                graph.follow(shares)
                .groupBy("node")
                .agg(expr("least(sum(share * portion), 1D) AS share"))
            )
            shares = source_shares.unionByName(checkpointed(reached))
    return nodes.join(shares, "node", "left").fillna({"share": 0.0})


def estimate_reach(edges: DataFrame, hops: int, precision: int = 10) -> DataFrame:
    """Return each ``node`` with ``fan_out`` and ``reach``, the estimated number of other nodes within ``hops``.

    Edges must be distinct. Uses HyperANF (Boldi, Rosa and Vigna, 2011): a node's HyperLogLog sketch is the
    union of its successors' sketches and never exceeds ``2 ** precision`` bytes, so no paths are enumerated.
    """
    with Adjacency(edges.selectExpr("dst AS src", "src AS dst")) as reversed_graph:
        edges = reversed_graph.edges.selectExpr("dst AS src", "src AS dst")
        nodes = checkpointed(degrees(edges).select("node", "fan_out"))
        # Include each node in its own sketch, so subtracting 1 is correct whether or not it lies on a cycle.
        members = edges.unionAll(
            nodes.filter("fan_out > 0").select("node", "node")
        ).toDF("node", "member")
        one_hop_sketches = checkpointed(
            members.groupBy("node").agg(
                hll_sketch_agg("member", precision).alias("sketch")
            )
        )
        sketches = one_hop_sketches
        for _ in range(hops - 1):
            grouped = (
                reversed_graph.follow(sketches)
                .unionByName(one_hop_sketches)
                .groupBy("node")
            )
            sketches = checkpointed(
                grouped.agg(hll_union_agg("sketch").alias("sketch"))
            )
    reach = greatest(hll_sketch_estimate("sketch") - 1, "fan_out")
    return nodes.join(sketches, "node", "left").select(
        "node", "fan_out", reach.alias("reach")
    )
