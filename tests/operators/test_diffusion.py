"""Test PageRank against a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from flowtrace.operators.graph.diffusion import page_rank
from flowtrace.session import get_shared_folder
from tests.support.tables import make_df


def test_page_rank_on_skewed_graph_matches_reference_and_cleans_up_checkpoints(spark):
    def list_checkpoint_dirs() -> set[Path]:
        return {
            part_file.parent
            for part_file in Path(get_shared_folder(spark)).rglob("part-*")
        }

    edges = [("hub", f"n{i}", 1 + i % 3) for i in range(2500)]
    edges += [
        ("unpaid", "hub", 2),
        ("unpaid", "n0", 1),
        ("n0", "n1", 1),
        ("n1", "hub", 5),
    ]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    iterations = 5
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    existing_dirs = list_checkpoint_dirs()
    result_df = page_rank(
        make_df(spark, "src string, dst string, weight bigint", edges), iterations, 0.85
    )
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-9)
    assert len(list_checkpoint_dirs() - existing_dirs) < iterations
