"""Brute-force reference implementations of graph metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

Edge = tuple[Hashable, Hashable]


def successors(edges: Iterable[Edge]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return adjacency


def add_reverse_edges(edges: Iterable[Edge]) -> list[Edge]:
    return [edge for src, dst in edges for edge in ((src, dst), (dst, src))]


def distances(
    graph: Mapping[Hashable, set], start: Hashable, max_hops: int | None = None
) -> dict[Hashable, int]:
    hops_by_node, frontier, hops = {start: 0}, {start}, 0
    while frontier and hops != max_hops:
        frontier = {dst for src in frontier for dst in graph[src]} - hops_by_node.keys()
        hops += 1
        hops_by_node |= dict.fromkeys(frontier, hops)
    return hops_by_node


def modularity(
    edges: Iterable[Edge], community_by_node: Mapping[Hashable, Hashable]
) -> float:
    undirected_edges = {frozenset(edge) for edge in edges}
    internal_edge_count = sum(
        community_by_node[a] == community_by_node[b] for a, b in undirected_edges
    )
    degree_sums = Counter(
        community_by_node[node] for edge in undirected_edges for node in edge
    )
    return internal_edge_count / len(undirected_edges) - sum(
        (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
    )
