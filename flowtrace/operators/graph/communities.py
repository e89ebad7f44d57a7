"""Modularity-based community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct, when, xxhash64

from flowtrace.operators.graph.edges import (
    resolve_labels,
    relabel_by_min_node,
    index_nodes,
    to_undirected,
)
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import (
    materialise_with_count,
    materialise_with_metrics,
    make_rolling_materialiser,
    stored,
)

# Community attributes stored on an edge for each of its endpoints.
_ENDPOINT_FIELDS = ("label", "volume", "is_host")


def modularity_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with its community's minimum node (``least``) and ``size``.

    Uses greedy agglomeration (Clauset, Newman and Moore, 2004) with many merges per iteration, ignoring
    edge direction and duplicate edges. Every node starts as a singleton, and each iteration contracts the
    graph, making the next one cheaper. It stops when the remaining merges would together add less than
    ``min_gain`` to the modularity. Communities only merge along edges, so each is connected.

    Communities have numeric ids, and edges store their endpoints' volumes, so choosing merges needs no join.
    """
    materialise_edges = make_rolling_materialiser()
    materialise_members = make_rolling_materialiser()
    edges, edge_count = materialise_with_count(to_undirected(edges), materialise_edges)
    edge_ends = 2 * (edge_count or 1)
    nodes = index_nodes(edges).selectExpr(
        "node AS name", "number AS label", "fan_in + fan_out AS volume"
    )
    node_names = nodes.drop("volume")
    singletons = _with_coin_flip(nodes, seed=0).withColumnRenamed("name", "node")
    edges = materialise_edges(
        _join_communities(edges, singletons).withColumn("weight", lit(1))
    )
    merges = []
    while True:
        assignments, remaining_gain = materialise_with_metrics(
            _choose_hosts(edges, edge_ends), F.sum("best"), keep=stored
        )
        merges.append(assignments.select("node", "label"))
        if (remaining_gain or 0) <= min_gain * edge_ends:
            labels = resolve_labels(merges).join(
                node_names.toDF("name", "node"), "node"
            )
            return relabel_by_min_node(labels.selectExpr("name AS node", "label"))
        merged = (
            assignments.groupBy("label")
            .agg(F.sum("volume").alias("volume"))
            .join(node_names, "label")
        )
        members = materialise_members(
            lookup(
                merges[-1],
                _with_coin_flip(merged, seed=len(merges)).drop("name"),
                ["label"],
            )
        )
        edges = materialise_edges(_contract_edges(edges, members))


def _with_coin_flip(communities: DataFrame, seed: int) -> DataFrame:
    """Add a pseudo-random ``is_host`` flag, hashing ``name`` because numeric ids depend on partitioning."""
    return communities.withColumn("is_host", xxhash64("name", lit(seed)) < 0)


def _endpoint_columns(end: str) -> list[str]:
    return [f"{end}_{name}" for name in _ENDPOINT_FIELDS]


def _join_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with their community attributes from the materialised ``members``."""
    for end in ("src", "dst"):
        edges = edges.join(
            members.select("node", *_ENDPOINT_FIELDS).toDF(
                end, *_endpoint_columns(end)
            ),
            end,
        ).drop(end)
    return edges


def _contract_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Contract the graph to one edge per pair of new communities, summing the edge weights."""
    relabelled = _join_communities(
        edges.selectExpr("src_label AS src", "dst_label AS dst", "weight"), members
    )
    endpoint_cols = _endpoint_columns("src") + _endpoint_columns("dst")
    swapped_cols = _endpoint_columns("dst") + _endpoint_columns("src")
    canonical_exprs = (
        f"IF(src_label < dst_label, {col}, {swapped_col}) AS {col}"
        for col, swapped_col in zip(endpoint_cols, swapped_cols, strict=True)
    )
    inter_community_edges = relabelled.filter("src_label != dst_label").selectExpr(
        *canonical_exprs, "weight"
    )
    return inter_community_edges.groupBy(*endpoint_cols).agg(
        F.sum("weight").alias("weight")
    )


def _choose_hosts(edges: DataFrame, edge_ends: int) -> DataFrame:
    """Return each community's merge target as ``label`` (itself if none), its ``volume`` and its ``best`` gain.

    A random half of the communities are hosts, which keep their label so that merges cannot chain. The
    others merge into their best host unless another merge offers more than twice the gain.
    """
    src_cols, dst_cols = (", ".join(_endpoint_columns(end)) for end in ("src", "dst"))
    neighbours = edges.selectExpr(
        f"stack(2, {src_cols}, {dst_cols}, {dst_cols}, {src_cols}) AS ({src_cols}, {dst_cols})",
        "weight",
    )
    gain = (
        F.col("weight")
        - F.col("src_volume").cast("double") * F.col("dst_volume") / edge_ends
    )
    can_merge = ~F.col("src_is_host") & F.col("dst_is_host") & (gain > 0)
    candidates = neighbours.groupBy("src_label", "src_volume").agg(
        greatest(F.max(gain), lit(0)).alias("best"),
        F.max(when(can_merge, struct(gain.alias("gain"), "dst_label"))).alias("host"),
    )
    label = when(
        2 * F.col("host.gain") >= F.col("best"), F.col("host.dst_label")
    ).otherwise(F.col("src_label"))
    return candidates.select("src_label", label, "src_volume", "best").toDF(
        "node", "label", "volume", "best"
    )
